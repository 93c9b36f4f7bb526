"""Physical plans: built-in expressions only, no shuffle where none is needed, per-group limits."""

from spokeline.operators import documents, messages, reports, trips
from spokeline.schemas import TRIP_COLUMNS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _raw(spark, n=100):
    return spark.createDataFrame([tuple(str(i) for _ in TRIP_COLUMNS) for i in range(n)],
                                 ", ".join(f"{c} string" for c in TRIP_COLUMNS))


def test_no_python_in_any_operator(spark):
    raw = _raw(spark)
    plans = [trips.parse_trips(raw), trips.prepare_trips(raw), messages.keyed_messages(trips.parse_trips(raw)),
             reports.top3_stations_per_day(trips.prepare_trips(raw))]
    for df in plans:
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_ingest_encoding_has_no_exchange(spark):
    raw = _raw(spark)
    p = _plan(messages.keyed_messages(trips.parse_trips(raw)))
    assert "Exchange" not in p


def test_top_k_uses_group_limit(spark):
    raw = _raw(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = _plan(reports.top3_stations_per_day(trips.prepare_trips(raw)))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "WindowGroupLimit" in p


def test_parquet_scan_is_pruned(spark, scratch):
    _raw(spark).write.parquet(f"{scratch}/t")
    df = reports.trips_per_day(trips.prepare_trips(spark.read.parquet(f"{scratch}/t")))
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "start_time" in scan and "from_station_name" not in scan and "bikeid" not in scan


def test_document_summary_needs_no_shuffle(spark):
    from datetime import datetime

    from spokeline.schemas import SENSOR_DOCUMENT_SCHEMA

    docs = spark.createDataFrame([("d", datetime(2024, 1, 1), None, [])], SENSOR_DOCUMENT_SCHEMA)
    assert "Exchange" not in _plan(documents.per_document_summary(docs))


def test_hourly_filter_reaches_the_scan(spark, scratch):
    from datetime import datetime

    from spokeline.plans.document_etl import documents_in_hour
    from spokeline.schemas import SENSOR_DOCUMENT_SCHEMA

    spark.createDataFrame([("d", datetime(2024, 1, 1, 10, 5), None, [])], SENSOR_DOCUMENT_SCHEMA) \
        .write.parquet(f"{scratch}/docs")
    df = documents.flatten_records(documents_in_hour(spark.read.parquet(f"{scratch}/docs"), datetime(2024, 1, 1, 10)))
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(arrived_at" in scan and "LessThan(arrived_at" in scan


def test_hot_keys_aggregate_before_the_shuffle(spark):
    raw = _raw(spark)
    counts = _plan(reports.station_counts(trips.prepare_trips(raw), "start_date"))
    assert "partial_count" in counts
    log = spark.createDataFrame([("T", 0, 1, None, b'{"trip_id": 1}')],
                                "topic string, partition int, offset bigint, key binary, value binary") \
        .selectExpr("*", "current_timestamp() AS timestamp")
    latest = _plan(messages.latest_trip_per_id(log))
    assert "partial_max" in latest


def test_landing_write_is_rebalanced(spark):
    from spokeline.plans.report_job import landing_rows

    assert "REBALANCE_PARTITIONS_BY_COL" in _plan(landing_rows(_raw(spark)))


def test_messages_are_parsed_once(spark):
    from spokeline.operators import messages
    from spokeline.schemas import MESSAGE_SCHEMA

    log = spark.createDataFrame([], MESSAGE_SCHEMA)
    for query in (messages.topic_fanout_gaps, messages.duplicate_deliveries, messages.latest_trip_per_id):
        plan = query(log)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") <= 1


def test_decoding_is_small_enough_to_be_compiled(spark):
    # The JVM leaves methods of more than 8,000 bytes to its interpreter.
    import contextlib
    import io
    import re

    log = spark.range(3).selectExpr("'T' topic", "0 partition", "id offset", "binary('{}') key", "binary('{}') value")
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        messages.decode_messages(log).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue())]
    assert sizes and max(sizes) <= 8000
