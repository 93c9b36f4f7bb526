"""Where bikes gather in the long run, if riders keep taking them along the trips of the past."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.session import cut_lineage


def _moves(prepared: DataFrame) -> DataFrame:
    """``station_id, to, p, stays``: where a bike goes from each station, and how likely.

    Each station also has a row to itself with ``stays`` = 1 and no likelihood, which hands its
    share on to the next step and keeps stations that no trip reaches.
    """
    trips = prepared.where("from_station_id is not null and to_station_id is not null")
    routes = trips.groupBy(F.col("from_station_id").alias("station_id"), F.col("to_station_id").alias("to")).agg(F.count(F.lit(1)).alias("n"))
    leaving = routes.groupBy("station_id").agg(F.sum("n").alias("total"))
    ridden = routes.join(leaving, "station_id").select("station_id", "to", (F.col("n") / F.col("total")).alias("p"), F.lit(0).alias("stays"))
    stations = routes.select(F.explode(F.array("station_id", "to")).alias("station_id")).distinct()
    return ridden.union(stations.select("station_id", "station_id", F.lit(0.0), F.lit(1)))


def station_drift(prepared: DataFrame, ride: float = 0.85, error: float = 1e-5) -> DataFrame:
    """``station_id, share``: the distribution of bikes over stations that a step leaves unchanged.

    In a step a bike takes one of its station's trips with probability ``ride`` (below 1), each
    equally likely; else, or where no trip starts, it is put at any station. Trips without both
    station ids are left out; repeated rows and round trips count.

    Trips are counted per route once; every step then joins shares with routes. Steps end when
    no share can be off by more than ``error`` of itself: a step of size s leaves at most
    s * ride / (1 - ride) to go, and no share is below (1 - ride) / stations.
    """
    if not 0 <= ride < 1:
        raise ValueError("ride must be at least 0 and below 1")
    spark = prepared.sparkSession
    moves = cut_lineage(spark, _moves(prepared))
    stations = moves.where("stays = 1").select("station_id")
    n = stations.count()
    # A share is ride * arriving + spread. The spread is the same for all, so the table only holds what arrives.
    arriving, spread = stations.withColumn("arriving", F.lit(0.0)), 1.0 / max(n, 1)
    while n:
        share = ride * F.col("arriving") + spread
        arriving = cut_lineage(spark, moves.join(arriving, "station_id").groupBy(F.col("to").alias("station_id")).agg(
            F.sum(share * F.col("p")).alias("arriving"), F.sum(F.col("arriving") * F.col("stays")).alias("before"),
        ))
        total, change = arriving.agg(F.sum("arriving"), F.sum(F.abs(F.col("arriving") - F.col("before")))).first()
        last, spread = spread, (1 - ride * total) / n
        step = ride * change + n * abs(spread - last)
        if step * ride / (1 - ride) <= error * (1 - ride) / n:
            break
    return arriving.select("station_id", (ride * F.col("arriving") + spread).alias("share"))
