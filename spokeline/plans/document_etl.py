"""Document loading jobs: the hourly ETL and the current-reading table."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.operators import documents, readings
from spokeline.plans.tables import hash_part, part_names, read_parts, replace_parts, upsert_latest
from spokeline.schemas import FLAT_RECORD_COLUMNS
from spokeline.session import cut_lineage, work_dir
from spokeline.sources.tables import read_table

log = logging.getLogger(__name__)


def documents_in_hour(docs: DataFrame, hour: datetime) -> DataFrame:
    """Documents that arrived in ``[hour, hour + 1h)``; the filter reaches the Parquet scan."""
    return docs.where((F.col("arrived_at") >= F.lit(hour)) & (F.col("arrived_at") < F.lit(hour + timedelta(hours=1))))


def load_summary(flat: DataFrame, max_levels: int = 100) -> dict:
    """Shape, column names, mean score text and level counts of a flat table.

    Each value is a small aggregate; the level list brought to the driver for
    printing holds at most ``max_levels`` of the most frequent levels, and
    ``n_levels`` says how many there are in all.
    """
    shape = documents.table_shape(flat).first()
    score = documents.average_score(flat).first()
    dist = documents.level_distribution(flat)
    levels = [(r["level"], r["count"]) for r in dist.limit(max_levels).collect()]
    n_levels = len(levels) if len(levels) < max_levels else dist.count()
    return {
        "n_rows": shape["n_rows"], "n_columns": shape["n_columns"],
        "columns": list(shape["column_names"]),
        "avg_score_text": score["avg_score_text"], "levels": levels, "n_levels": n_levels,
    }


def print_summary(summary: dict) -> None:
    print(f"hourly load: {summary['n_rows']} records in {summary['n_columns']} fields")
    print(f"  fields: {', '.join(summary['columns'])}")
    print(f"  mean score {summary['avg_score_text']}")
    print("  records per level:")
    for level, n in summary["levels"]:
        print(f"    {level}: {n}")
    if summary["n_levels"] > len(summary["levels"]):
        print(f"  ... {summary['n_levels'] - len(summary['levels'])} more levels")


def run_hourly_etl(spark: SparkSession, docs: DataFrame, hour: datetime, output: str) -> DataFrame:
    """Flatten and cast the records of documents that arrived in one hour, load, summarise.

    Rows go to ``output/hour=<H>``, replaced if the hour is run again; earlier
    hours are never backfilled. The counts of all levels go to ``<output>-levels``
    in the same layout; the printed summary shows the most frequent. Returns the loaded rows.
    """
    hour = hour.replace(minute=0, second=0, microsecond=0)
    flat = documents.flatten_records(documents_in_hour(docs, hour))
    target = f"{output.rstrip('/')}/hour={hour.strftime('%Y-%m-%dT%H')}"
    flat.write.mode("overwrite").parquet(target)
    loaded = spark.read.parquet(target).select(*FLAT_RECORD_COLUMNS)
    documents.level_distribution(loaded).write.mode("overwrite").parquet(f"{output.rstrip('/')}-levels/hour={hour.strftime('%Y-%m-%dT%H')}")
    print_summary(load_summary(loaded))
    return loaded


def latest_arrival_hour(docs: DataFrame) -> datetime | None:
    """The hour of the most recent arrival: the hour an hourly run would process last; None without documents."""
    latest = docs.agg(F.max("arrived_at")).first()[0]
    return latest and latest.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def hourly_document_etl(spark: SparkSession, data_dir: str, hour: datetime = None) -> DataFrame:
    """One hourly run over ``sensor_documents``; by default the hour of the latest arrival."""
    docs = read_table(spark, data_dir, "sensor_documents")
    hour = hour or latest_arrival_hour(docs)
    if hour is None:
        return documents.flatten_records(docs).select(*FLAT_RECORD_COLUMNS)
    return run_hourly_etl(spark, docs, hour, work_dir(spark, "hourly_records"))


def merge_current_records(spark: SparkSession, table_path: str, docs: DataFrame) -> DataFrame:
    """Upsert flattened records into a table holding each entity's latest reading."""
    readings = documents.record_readings(docs)
    return upsert_latest(spark, table_path, readings, "id", documents.READING_ORDER, FLAT_RECORD_COLUMNS)


def current_record_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents merged into the current-reading table twice (the rerun is a no-op)."""
    docs = read_table(spark, data_dir, "sensor_documents")
    table = work_dir(spark, "current_records")
    merge_current_records(spark, table, docs)
    return merge_current_records(spark, table, docs).select(*FLAT_RECORD_COLUMNS)


def merge_level_history(spark: SparkSession, table_path: str, docs: DataFrame) -> DataFrame:
    """Merge documents into a history of every entity's levels; returns ``id, level, valid_from, valid_to, readings``.

    The readings are kept beside the periods, so a late one can split, join or move
    periods, and a repeated one changes nothing. Both tables are kept in buckets of
    entities; only those that ``docs`` touch are written. If a run breaks off between the
    two tables, merging the same documents again completes it.
    """
    new = cut_lineage(spark, readings.level_readings(docs))
    bucket = hash_part("id")
    touched = part_names(new.select(bucket))
    if touched:
        known = read_parts(spark, f"{table_path}/readings", touched)
        rows = new if known is None else readings.latest_readings(known.unionByName(new))
        replace_parts(spark, f"{table_path}/readings", rows.withColumn("part", bucket), touched)
        periods = readings.level_periods(read_parts(spark, f"{table_path}/readings", touched))
        replace_parts(spark, f"{table_path}/periods", periods.withColumn("part", bucket), touched)
    current = read_parts(spark, f"{table_path}/periods")
    return readings.level_periods(new) if current is None else current
