"""Property checks: generated cells against the plain-Python rules, and invariants."""

import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokeline.functions.numbers import decimal_or_nan, grouped_double, strict_long, truncated_long, whole_number
from spokeline.operators import documents, reports, trips
from tests import brute
from tests.compare import assert_same_rows, spark_rows

CELL = st.text(alphabet=" \t0123456789+-.,eEaN_", max_size=8)


def _strict_long(s):
    if s is None or s == "":
        return None
    t = brute.strip(s)
    if brute.INTEGER.fullmatch(t):
        n = int(t)
        return n if brute.LONG_MIN <= n <= brute.LONG_MAX else None
    return None


def _grouped_double(s):
    if s is None or s == "":
        return None
    t = brute.strip(s.replace(",", ""))
    return float(t) if brute.DECIMAL.fullmatch(t) else None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CELL, min_size=1, max_size=40))
def test_number_parsing_matches_rules(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(
        "c", strict_long(F.col("c")).alias("l"), grouped_double(F.col("c")).alias("d"),
        whole_number(F.col("c")).alias("w"), truncated_long(F.col("c")).alias("t"),
        decimal_or_nan(F.col("c")).alias("s"),
    ).collect()
    for r in got:
        c = r["c"]
        assert r["l"] == _strict_long(c), c
        assert r["d"] == _grouped_double(c), c
        assert r["w"] == brute.whole(c), c
        assert r["t"] == brute.truncated(c), c
        want_s = brute.score(c)
        assert (r["s"] is None and want_s is None) or (r["s"] != r["s"] and want_s != want_s) or r["s"] == want_s, c


def _dir(data_root):
    d = f"{data_root}/sf0.01"
    if not os.path.isdir(d):
        pytest.skip("no sf0.01 tables")
    return d


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = spark.read.parquet(f"{_dir(data_root)}/trip_rows.parquet")
    one = reports.top3_stations_per_day(trips.prepare_trips(raw.coalesce(1)))
    many = reports.top3_stations_per_day(trips.prepare_trips(raw.repartition(13)))
    assert_same_rows(spark_rows(one), spark_rows(many))
    assert_same_rows(spark_rows(trips.rejected_trips(raw.coalesce(1))), spark_rows(trips.rejected_trips(raw.repartition(7))))


def test_counting_invariants(spark, data_root):
    d = _dir(data_root)
    raw = spark.read.parquet(f"{d}/trip_rows.parquet")
    n = raw.count()
    assert reports.trips_per_day(trips.prepare_trips(raw)).agg(F.sum("trip_count")).first()[0] == n
    assert trips.parse_trips(raw).count() + trips.rejected_trips(raw).count() == n
    assert trips.reject_reasons(raw).agg(F.sum("rows")).first()[0] == trips.ingest_counts(raw).first()["errors"]
    docs = spark.read.parquet(f"{d}/sensor_documents.parquet")
    present = docs.select(F.size(F.filter("records", lambda r: r.isNotNull())).alias("n")).where("n > 0")
    assert documents.flatten_records(docs).count() == present.agg(F.sum("n")).first()[0]


def test_whitespace_rule_is_ascii(spark):
    # White space the number rules trim: space, tab, newline, carriage return, form feed, vertical tab.
    cells = [" 12 ", "\t12\n", "\x0b12\x0c", "\r12"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cells], "c string")
           .select(strict_long(F.col("c"))).collect()]
    assert got == [12, 12, 12, 12]
    assert all(re.fullmatch(r"\s*12\s*", c) for c in cells)
