"""Batch jobs end to end on small inputs written by the tests."""

import json
import os
from datetime import date, datetime

import pyarrow.parquet as pq
from spokeline.plans.report_job import  run_trip_reports
from spokeline.streaming.documents import incremental_document_etl

HEADER = "trip_id,start_time,end_time,bikeid,tripduration,from_station_id,from_station_name,to_station_id,to_station_name,usertype,gender,birthyear"
# Trip lines made up for the test; the last two carry deliberately malformed cells.
ROWS = [
    "1,2019-10-01 08:00:00,2019-10-01 08:10:00,5,600.0,1,A,2,B,Subscriber,Male,1980",
    '2,2019-10-01 09:00:00,2019-10-01 09:30:00,6,"1,800.0",1,A,3,C,Customer,,',
    "3,2019-10-02 10:00:00,2019-10-02 10:05:00,abc,300.0,2,B,1,A,Subscriber,Female,1990",
    "4,junk,,7,100.0,3,C,1,A,Subscriber,Female,1987.0",
]


def _csv(folder, name, rows, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(header + "\n" + "\n".join(rows) + "\n")


def _row_groups(file):
    """Rows of each row group of a Parquet file."""
    meta = pq.ParquetFile(file).metadata
    return [meta.row_group(k).num_rows for k in range(meta.num_row_groups)]


def test_report_job(spark, scratch):
    _csv(f"{scratch}/in", "trips.csv", ROWS)
    for _ in range(2):
        counts = {r["report"]: r["row_count"] for r in run_trip_reports(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert counts == {"avg_duration_per_day": 3, "trips_per_day": 3, "popular_station_per_month": 2,
                      "top3_stations_per_day": 3, "avg_duration_by_gender": 3}
    daily = spark.read.option("header", "true").csv(f"{scratch}/out/trips_per_day")
    assert sorted(((r["start_date"], r["trip_count"]) for r in daily.collect()), key=str) == \
        sorted([("2019-10-01", "2"), ("2019-10-02", "1"), (None, "1")], key=str)


def _doc(path, at, gen, records):
    return (path, datetime.fromisoformat(at), ("s", "1", gen), records)
