"""Sensor readings over time: when a source was silent, and how long an entity kept a level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.numbers import strip_space
from spokeline.functions.times import iso_local_time
from spokeline.operators.documents import flatten_records


def source_outages(docs: DataFrame) -> DataFrame:
    """``source, first_hour, last_hour, hours``: unbroken runs of hours for which a source never sent a document.

    A document covers the hour of its stamp, however late it arrived. Sources are
    compared in lower case without outer white space. Only hours between a source's
    first and last covered one count. Documents shrink to one row per source and hour
    before they are put in order.
    """
    stamp = iso_local_time(F.col("metadata.generated_at"))
    parts = [f(F.col("stamp")) for f in (F.year, F.month, F.dayofmonth, F.hour)]
    covered = (
        docs.select(F.lower(strip_space(F.col("metadata.source"))).alias("source"), stamp.alias("stamp"))
        .where("source is not null and stamp is not null")
        .select("source", F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0)).alias("hour")).distinct()
    )
    before = F.lag("hour").over(Window.partitionBy("source").orderBy("hour"))
    missing = (F.timestamp_diff("HOUR", F.col("before"), F.col("hour")) - 1).alias("hours")
    one = F.expr("INTERVAL 1 HOUR")
    return covered.withColumn("before", before).select(
        "source", (F.col("before") + one).alias("first_hour"), (F.col("hour") - one).alias("last_hour"), missing,
    ).where("hours > 0")


# A reading is named by entity and stamp. Of several, the smallest by these columns counts.
READING_KEY = ["id", "stamp"]
READING_RANK = ["before_arrival", "before_pos", "level"]


def level_readings(docs: DataFrame) -> DataFrame:
    """One row per entity and stamp: its level in upper case, with what ranks it among repeats.

    The reading of the latest arrival counts, then the one further back in its
    document, then the first level by code points.
    """
    flat = flatten_records(docs, keep=("arrived_at",), with_pos=True)
    rows = flat.select(
        "id", iso_local_time(F.col("generated_at")).alias("stamp"),
        (-F.unix_micros("arrived_at")).alias("before_arrival"), (-F.col("pos")).alias("before_pos"), F.upper("level").alias("level"),
    )
    return latest_readings(rows.where("id is not null and stamp is not null and level is not null"))


def latest_readings(rows: DataFrame) -> DataFrame:
    """The reading that counts for each entity and stamp."""
    return rows.groupBy(*READING_KEY).agg(F.min(F.struct(*READING_RANK)).alias("best")).select(*READING_KEY, "best.*")


def level_periods(readings: DataFrame) -> DataFrame:
    """``id, level, valid_from, valid_to, readings``: unbroken runs of one level per entity, in order of the stamps.

    A period lasts until the entity's next one begins; the current one is open.
    """
    by_time = Window.partitionBy("id").orderBy("stamp")
    changed = F.coalesce(F.col("level") != F.lag("level").over(by_time), F.lit(True))
    numbered = readings.select("id", "stamp", "level", changed.cast("int").alias("changed"))
    runs = numbered.withColumn("run", F.sum("changed").over(by_time)).groupBy("id", "run", "level").agg(
        F.min("stamp").alias("valid_from"), F.count(F.lit(1)).alias("readings"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("run"))
    return runs.withColumn("valid_to", following).select("id", "level", "valid_from", "valid_to", "readings")
