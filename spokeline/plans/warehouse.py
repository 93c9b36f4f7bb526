"""The clean trip table that reports need, with one row per trip and one name per station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.numbers import strip_space
from spokeline.functions.times import trip_time
from spokeline.operators.messages import latest_per_key
from spokeline.operators.trips import parse_trips, rejected_trips
from spokeline.schemas import TRIP_COLUMNS
from spokeline.session import cut_lineage
from spokeline.sources.csv import read_trip_csv

_LINE = ["file_name", "line_no"]


def current_lines(raw: DataFrame) -> DataFrame:
    """One typed row per trip id: its last valid line, by file name and then line number."""
    valid = parse_trips(raw, keep=_LINE).where("trip_id is not null")
    return latest_per_key(valid, "trip_id", _LINE, TRIP_COLUMNS).select(*TRIP_COLUMNS)


def _own_name(column: str):
    name = strip_space(F.col(column))
    return F.when(name != "", name)


def station_names(trips: DataFrame) -> DataFrame:
    """``station_id, station_name``: each station's most frequent name over departures and arrivals, ties by code points.

    Names are counted per station before they are compared, so a busy station leaves
    one row per name.
    """
    sides = F.array(*[
        F.struct(F.col(f"{side}_station_id").alias("station_id"), _own_name(f"{side}_station_name").alias("station_name"))
        for side in ("from", "to")
    ])
    seen = trips.select(F.inline(sides)).where("station_id is not null and station_name is not null")
    counts = seen.groupBy("station_id", "station_name").agg((-F.count(F.lit(1))).alias("order"))
    best = counts.groupBy("station_id").agg(F.min(F.struct("order", "station_name")).alias("best"))
    return best.select("station_id", F.col("best.station_name").alias("station_name"))


def clean_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """``trips`` with valid times, station names by id, and null for empty text.

    A trip without a station id keeps the name it came with.
    """
    out = trips
    for side in ("from", "to"):
        named = stations.select(F.col("station_id").alias(f"{side}_station_id"), F.col("station_name").alias(f"_{side}"))
        out = out.join(named, f"{side}_station_id", "left")
    changed = {c: trip_time(F.col(c)) for c in ("start_time", "end_time")} | {c: F.nullif(F.col(c), F.lit("")) for c in ("usertype", "gender")}
    for side in ("from", "to"):
        changed[f"{side}_station_name"] = F.when(F.col(f"{side}_station_id").isNull(), _own_name(f"{side}_station_name")).otherwise(F.col(f"_{side}"))
    return out.select(*[changed.get(c, F.col(c)).alias(c) for c in TRIP_COLUMNS])


def load_trip_warehouse(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Load all trip CSV files under ``csv_path`` into ``trips``, ``stations`` and ``quarantine`` under ``out_dir``.

    Each output replaces its earlier version, so a rerun leaves the tables as they
    are. The quarantine holds rejected lines with file, line number and first bad
    field. Returns the trip table.
    """
    raw = read_trip_csv(spark, csv_path)
    trips = cut_lineage(spark, current_lines(raw))
    out_dir = out_dir.rstrip("/")
    station_names(trips).write.mode("overwrite").parquet(f"{out_dir}/stations")
    stations = spark.read.parquet(f"{out_dir}/stations")
    clean_trips(trips, stations).write.mode("overwrite").parquet(f"{out_dir}/trips")
    rejected_trips(raw, keep=_LINE).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/trips")
