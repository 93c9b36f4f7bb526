"""The five trip reports, kept current from topics.

Three tables carry the state: the latest message of every trip, counts per day, station and gender
for each part of that table, and the reports. A micro-batch changes some parts of the trips; only
these are counted again. Every step can be repeated, so a batch that broke off is simply run again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.times import start_date
from spokeline.operators.reports import report_cube, reports_from_cube
from spokeline.plans.messages import merge_latest_trips
from spokeline.plans.tables import hash_part, part_folders, read_current, read_parts, replace_parts, write_version
from spokeline.session import cut_lineage
from spokeline.sources.topics import Transport, subscribe
from spokeline.streaming.runner import run_available

#: The figure of each report.
REPORT_VALUES = {
    "avg_duration_per_day": "avg_duration", "trips_per_day": "trip_count", "popular_station_per_month": "trips",
    "top3_stations_per_day": "trips", "avg_duration_by_gender": "avg_duration",
}

_LINE_SCHEMA = "report string, start_date date, month int, from_station_name string, gender string, rank int, value double"


def _count_changed_parts(spark: SparkSession, trips: str, cubes: str) -> DataFrame | None:
    """Bring the counts of ``cubes`` up to date with the parts of ``trips``; None without trips.

    Each count names the folder of trips it was taken from.
    """
    counted = read_parts(spark, cubes)
    known = set() if counted is None else {r["folder"] for r in counted.select("folder").distinct().collect()}
    changed = {part for part, folder in part_folders(spark, trips).items() if folder not in known}
    if changed:
        rows = read_parts(spark, trips, changed).select(
            hash_part("trip_id"), start_date(F.col("start_time")).alias("start_date"), "tripduration",
            *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("from_station_name", "gender")],
        )
        replace_parts(spark, cubes, report_cube(rows, "part").join(read_current(spark, f"{trips}/index"), "part"), changed)
    return read_parts(spark, cubes)


def update_reports(spark: SparkSession, messages: DataFrame, root: str) -> None:
    """Merge a batch of trip messages and replace the five reports under ``root``."""
    merge_latest_trips(spark, f"{root}/trips", messages)
    cube = _count_changed_parts(spark, f"{root}/trips", f"{root}/counts")
    if cube is not None:
        for name, report in reports_from_cube(cut_lineage(spark, cube)).items():
            write_version(spark, f"{root}/reports/{name}", report)


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """All lines of the newest reports: ``report``, its keys (null where it has no such column) and ``value``."""
    lines = spark.createDataFrame([], _LINE_SCHEMA)
    keys = [f for f in lines.schema.fields if f.name not in ("report", "value")]
    for name, value in REPORT_VALUES.items():
        report = read_current(spark, f"{root}/reports/{name}")
        if report is not None:
            cells = [(F.col(f.name) if f.name in report.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in keys]
            lines = lines.union(report.select(F.lit(name), *cells, F.col(value).cast("double")))
    return lines


def live_trip_reports(spark: SparkSession, transport: Transport, root: str, topics=None) -> DataFrame:
    """The reports after all messages so far of ``topics`` (all when None); a restart goes on where the last run ended.

    A trip counts once, as its latest message has it, on whatever topics and however often it was
    sent. A later message corrects what earlier ones added.
    """
    messages = subscribe(spark, transport, topics)
    run_available(messages.writeStream.foreachBatch(lambda batch, _: update_reports(spark, batch, root))
                  .option("checkpointLocation", f"{root}/state"))
    return current_reports(spark, root)
