"""The batch report job and the trip landing job."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.functions.times import start_date
from spokeline.operators import reports, trips
from spokeline.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from spokeline.session import cut_lineage, work_dir
from spokeline.sources.csv import read_csv_report, read_trip_csv, write_csv_report
from spokeline.sources.tables import read_table

log = logging.getLogger(__name__)

# The five standard reports, in the order the job writes them.
REPORT_NAMES = [
    "avg_duration_per_day", "trips_per_day", "popular_station_per_month",
    "top3_stations_per_day", "avg_duration_by_gender",
]

TOP3_SCHEMA = T.StructType([
    T.StructField("start_date", T.DateType()),
    T.StructField("from_station_name", T.StringType()),
    T.StructField("trips", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])


def build_reports(spark: SparkSession, raw: DataFrame) -> dict:
    """The five reports from raw trip cells, through one shared aggregate.

    The trips are scanned and shuffled once into a cube of (day, station,
    gender) counts and duration sums, which is checkpointed; every report is a
    roll-up of that cube.
    """
    cube = reports.report_cube(trips.prepare_report_columns(raw))
    cube = cut_lineage(spark, cube)
    return reports.reports_from_cube(cube)


def run_trip_reports(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Read the trip CSV, write the five reports as CSV folders under ``out_dir``.

    Each folder is replaced on a rerun. Returns ``report, row_count`` with the
    data rows each folder holds, counted from what was written.
    """
    raw = read_trip_csv(spark, csv_path)
    built = build_reports(spark, raw)
    rows = []
    for name in REPORT_NAMES:
        path = f"{out_dir.rstrip('/')}/{name}"
        written = Observation(name)
        write_csv_report(built[name].observe(written, F.count(F.lit(1)).alias("n")), path)
        n = written.get["n"]
        log.info("wrote %s: %d rows", name, n)
        rows.append((name, n))
    return spark.createDataFrame(rows, "report STRING, row_count BIGINT")


def csv_roundtrip(spark: SparkSession, report: DataFrame, path: str, schema: T.StructType,
                  times: int = 2) -> DataFrame:
    """Write ``report`` as a CSV folder ``times`` times (each overwriting) and read it back typed."""
    for _ in range(times):
        write_csv_report(report, path)
    return read_csv_report(spark, path, schema)


def report_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily top-3 report written twice to one CSV folder and read back."""
    report = reports.top3_stations_per_day(trips.prepare_trips(read_table(spark, data_dir, "trip_rows")))
    return csv_roundtrip(spark, report, work_dir(spark, "top3_stations_per_day") + "/report", TOP3_SCHEMA)


def landing_rows(raw: DataFrame) -> DataFrame:
    """Valid trips with their start day, grouped by day for writing (rebalance hint)."""
    valid = trips.parse_trips(raw).withColumn("start_date", start_date(F.col("start_time")))
    return valid.hint("rebalance", "start_date")


def land_trips(raw: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Write valid trips partitioned by ``start_date`` and rejected rows to a quarantine folder.

    Both outputs are replaced on a rerun. Rows are grouped by day with a
    rebalance hint: adaptive execution splits an oversized day over several
    writers and packs quiet days together, so files stay near the advisory
    partition size whether a day is busy or not.
    """
    landing_rows(raw).write.mode("overwrite").partitionBy("start_date").parquet(table_dir)
    trips.rejected_trips(raw).write.mode("overwrite").parquet(quarantine_dir)


LANDED_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("start_date", T.DateType())])


def read_landed_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed trip table, with ``start_date`` typed from its folder names."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table_dir).select(*TRIP_COLUMNS, "start_date")


def land_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the valid trips of ``trip_rows`` twice (the rerun replaces) and read the table back."""
    raw = read_table(spark, data_dir, "trip_rows")
    base = work_dir(spark, "landed_trips")
    for _ in range(2):
        land_trips(raw, f"{base}/trips", f"{base}/quarantine")
    return read_landed_trips(spark, f"{base}/trips")
