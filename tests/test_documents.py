"""Nested document flattening and summaries on hand-built documents."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spokeline.operators import documents
from spokeline.schemas import SENSOR_DOCUMENT_SCHEMA
from tests.compare import assert_same_rows, spark_rows

MD = ("roof", "v2", "2022-07-09T05:06:07")
# Made-up readings: levels that tie, a level and a score that are missing, and a word for a number.
READINGS = [(30, ("p", "8"), ("2.5", "low")), (10, ("q", "9.9"), ("4", "high")), (20, (None, "old"), ("", "high")),
            (20, ("r", None), ("0.25", "low")), (None, ("s", "0"), ("NaN", None)), (40, ("t", "7"), ("1e1", "dry"))]


def _docs(spark, docs):
    return spark.createDataFrame(docs, SENSOR_DOCUMENT_SCHEMA)


def _doc(path, records, md=MD, at="2024-01-01 00:05:00"):
    return (path, datetime.fromisoformat(at), md, records)


def test_flat_table_and_its_summaries(spark):
    flat = documents.flatten_records(_docs(spark, [_doc("d1", READINGS)]))
    assert flat.columns == ["id", "name", "age", "score", "level", "source", "generated_at"]
    assert flat.count() == 6
    avg = documents.average_score(flat).first()
    assert avg["avg_score_text"] == "4.19"  # 16.75 over four scores
    assert spark_rows(documents.level_distribution(flat)) == [("high", 2), ("low", 2), ("dry", 1)]
    shape = documents.table_shape(flat).first()
    assert (shape["n_rows"], shape["n_columns"], list(shape["column_names"])) == (6, 7, flat.columns)
    sample = documents.sample_records(_docs(spark, [_doc("d1", READINGS)])).first()
    assert sample["id"] == 30 and sample["name"] == "p"


def test_edge_cases(spark):
    docs = _docs(spark, [
        _doc("empty", []),
        _doc("null-records", None),
        _doc("odd", [(1, None, ("1.5", "a")), (2, ("x", "30.9"), ("NaN", None)), None,
                     (3, ("y", " 41 "), (None, "B")), (4, ("z", "unknown"), ("", "B")), (None, ("w", "-2.7"), ("1e1", "A"))]),
        _doc("no-meta", [(9, ("q", "30"), ("50", "C"))], md=None),
    ])
    flat = spark_rows(documents.flatten_records(docs))
    nan = float("nan")
    assert_same_rows(flat, [
        (1, None, None, 1.5, "a", *MD[::2]), (2, "x", 30, nan, None, *MD[::2]), (3, "y", 41, None, "B", *MD[::2]),
        (4, "z", None, None, "B", *MD[::2]), (None, "w", -2, 10.0, "A", *MD[::2]), (9, "q", 30, 50.0, "C", None, None),
    ])
    counts = {r["doc_path"]: r["n_records"] for r in documents.record_counts(docs).collect()}
    assert counts == {"empty": 0, "null-records": None, "odd": 6, "no-meta": 1}
    rejects = spark_rows(documents.record_cast_rejects(docs))
    assert sorted((r[2], r[3], r[4]) for r in rejects) == [(4, "age", "unknown")]
    avg = documents.average_score(documents.flatten_records(docs)).first()["avg_score"]
    assert avg == pytest.approx((1.5 + 10.0 + 50.0) / 3)
    summary = {r["doc_path"]: r for r in documents.per_document_summary(docs).collect()}
    assert summary["empty"]["n_rows"] == 0 and summary["empty"]["level_counts"] == {}
    assert summary["null-records"]["n_rows"] == 0 and summary["null-records"]["avg_score"] is None
    assert summary["odd"]["n_rows"] == 5
    assert summary["odd"]["avg_score"] == pytest.approx(5.75)
    assert summary["odd"]["level_counts"] == {"a": 1, "B": 2, "A": 1}
    samples = {r["doc_path"] for r in documents.sample_records(docs).collect()}
    assert samples == {"odd", "no-meta"}


def test_stamp_documents(spark):
    docs = _docs(spark, [_doc("d1", READINGS), _doc("d2", [], md=None)])
    at = datetime(2024, 5, 6, 7, 8, 9, 120000)
    got = spark_rows(documents.stamp_documents(docs, at))
    assert [r[4] for r in got] == ["2024-05-06T07:08:09.120000"] * 2
    assert [(r[2], r[3], r[5]) for r in got] == [(*MD[:2], 6), (None, None, 0)]
    now = {r["generated_at"] for r in documents.stamp_documents(docs).collect()}
    assert len(now) == 1


def test_current_reading_order(spark):
    from spokeline.operators.messages import latest_per_key

    docs = _docs(spark, [
        _doc("old", [(1, ("old", "1"), ("1", "A"))], md=("s", "1", "2024-01-01T00:00:00")),
        _doc("new", [(1, ("new", "2"), ("2", "A")), (1, ("newer-pos", "3"), ("3", "A"))],
             md=("s", "1", "2024-01-02T00:00:00.5")),
        _doc("bad-stamp", [(1, ("unreadable", "4"), ("4", "A"))], md=("s", "1", "yesterday"), at="2030-01-01 00:00:00"),
    ])
    readings = documents.record_readings(docs)
    best = latest_per_key(readings, "id", documents.READING_ORDER, documents.FLAT_COLUMNS).first()
    assert best["name"] == "newer-pos"
    assert readings.where(F.col("_generated_ts").isNull()).count() == 1


def test_late_documents_zone(spark):
    docs = _docs(spark, [_doc("d", READINGS, md=("s", "1", "2024-01-01T10:00:00.250000"), at="2024-01-01 16:30:00")])
    utc = documents.late_documents(docs).first()
    assert utc["delay_seconds"] == pytest.approx(6.5 * 3600 - 0.25)
    assert documents.late_documents(docs, stamp_zone="America/Chicago").count() == 0
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert documents.late_documents(docs).first()["delay_seconds"] == pytest.approx(6.5 * 3600 - 0.25)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
