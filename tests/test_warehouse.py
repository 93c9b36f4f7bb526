"""The clean trip table and the live station stock, on made-up lines and messages."""

import json
import random
from datetime import datetime

from spokeline.plans.warehouse import load_trip_warehouse
from spokeline.schemas import TRIP_COLUMNS


def test_last_lines_and_most_frequent_names(spark, scratch):
    # Made-up CSV files, one with its columns in another order and lines that correct the first file.
    line = lambda trip, start, a, name_a, b, name_b, gender="": [trip, start, "2020-01-01 09:00:00", "5", "60.0", a, name_a, b, name_b, "", gender, ""]
    first = [line("1", "2020-01-01 08:00:00", "1", "Old", "2", "Two"), line("2", "junk", "1", " New ", "", " Own "),
             line("3", "2020-01-01 08:00:00", "1", "New", "4", ""), line("x", "", "1", "Old", "1", "Old"), line("", "", "1", "Old", "1", "Old")]
    second = [line("1", "2020-01-01 08:30:00", "2", "Two", "9", "b", "Male"), line("4", "2020-01-01 08:00:00", "9", "a", "1", "New")]
    spark.createDataFrame([(",".join(r),) for r in [TRIP_COLUMNS, *first]], "value string").coalesce(1).write.text(f"{scratch}/in/file_name=a")
    spark.createDataFrame([(",".join(r[::-1]),) for r in [TRIP_COLUMNS, *second]], "value string").coalesce(1).write.text(f"{scratch}/in/file_name=b")
    for _ in range(2):
        got = {r["trip_id"]: r for r in load_trip_warehouse(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    names = {k: (r["from_station_name"], r["to_station_name"]) for k, r in got.items()}
    assert names == {1: ("Two", "a"), 2: ("New", "Own"), 3: ("New", None), 4: ("a", "New")}
    assert got[1]["start_time"] == datetime(2020, 1, 1, 8, 30) and got[2]["start_time"] is None
    assert got[1]["gender"] == "Male" and got[3]["gender"] is None
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out/stations").collect()} == {(1, "New"), (2, "Two"), (9, "a")}
    assert [r["bad_field"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["trip_id"]
