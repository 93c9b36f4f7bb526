"""Backfill of the hourly record table: late and repeated documents go into the hour they belong to.

The hourly load takes what arrived in an hour. This table holds what was measured in it: one part per
hour of the documents' own stamps. Beside it lie the deliveries that count at present, kept in parts by
document, so that any later delivery can be compared with them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.times import iso_local_time, start_of_hour
from spokeline.operators.documents import flatten_records
from spokeline.plans.tables import hash_part, part_names, read_parts, replace_parts
from spokeline.schemas import FLAT_RECORD_COLUMNS
from spokeline.session import cut_lineage, work_dir
from spokeline.sources.tables import read_table

DELIVERY_COLUMNS = ["doc_path", "arrived_at", "metadata", "records"]
HOUR_COLUMNS = ["doc_path", "hour", *FLAT_RECORD_COLUMNS]


def counting_deliveries(docs: DataFrame) -> DataFrame:
    """The deliveries with the latest arrival of each document; equal ones count once."""
    latest = docs.groupBy("doc_path").agg(F.max("arrived_at").alias("arrived_at"))
    return docs.select(*DELIVERY_COLUMNS).join(latest, ["doc_path", "arrived_at"]).select(*DELIVERY_COLUMNS).distinct()


def hourly_records(deliveries: DataFrame) -> DataFrame:
    """One row per record of the given deliveries, with the hour of the document's stamp, null if unreadable."""
    return flatten_records(deliveries, keep=("doc_path",)).withColumn("hour", _hour("generated_at")).select(*HOUR_COLUMNS)


def _hour(stamp: str):
    return start_of_hour(iso_local_time(F.col(stamp)))


def _hour_part(hour: str):
    """Folder name of an hour, as in ``2024-01-01T05``."""
    return F.coalesce(F.translate(F.substring_index(F.col(hour).cast("string"), ":", 1), " ", "T"), F.lit("unknown"))


def backfill_hours(spark: SparkSession, table_path: str, docs: DataFrame) -> DataFrame:
    """Merge ``docs`` into the hourly table and return all of it.

    Only hours that a changed document was or is in are written. Any order of arrival gives the same
    table, and merging documents again changes nothing. The hours are written before the deliveries:
    a run that breaks off between them is made good by merging the same documents again.
    """
    hours, deliveries = f"{table_path}/hours", f"{table_path}/deliveries"
    new = cut_lineage(spark, counting_deliveries(docs).withColumn("part", hash_part("doc_path")))
    held = read_parts(spark, deliveries, part_names(new))
    after = new.drop("part")
    before = after.limit(0) if held is None else held.join(new.select("doc_path").distinct(), "doc_path", "left_semi").select(*DELIVERY_COLUMNS)
    if held is not None:
        after = cut_lineage(spark, counting_deliveries(before.unionByName(after)))
    differ = before.subtract(after).unionByName(after.subtract(before)).select("doc_path").distinct()
    differ = cut_lineage(spark, differ.withColumn("part", hash_part("doc_path")))
    parts, changed = part_names(differ), differ.select("doc_path")
    if parts:
        after = after.join(changed, "doc_path", "left_semi")
        stamps = before.join(changed, "doc_path", "left_semi").unionByName(after).select(_hour("metadata.generated_at").alias("hour"))
        touched = part_names(stamps.select(_hour_part("hour").alias("part")))
        for path, rows, part, names in (
            (hours, hourly_records(after), _hour_part("hour"), touched),
            (deliveries, after, hash_part("doc_path"), parts),
        ):
            others = read_parts(spark, path, names)
            if others is not None:
                rows = others.join(changed, "doc_path", "left_anti").unionByName(rows)
            replace_parts(spark, path, rows.withColumn("part", part), names)
    current = read_parts(spark, hours)
    return hourly_records(after).limit(0) if current is None else current.select(*HOUR_COLUMNS)


def document_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of ``sensor_documents`` in the hour it belongs to, however late it arrived."""
    return backfill_hours(spark, work_dir(spark, "record_hours"), read_table(spark, data_dir, "sensor_documents"))
