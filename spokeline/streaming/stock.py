"""Live station stock: how many bikes stand where, from the trip messages of one topic.

The state holds one row per bike: the trip that ended last. A message about an
earlier trip leaves it alone however late it comes, so the order of arrival
doesn't matter. No watermark is set, since any bike may stand still for long; the
state grows with the fleet, not with the traffic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.times import trip_time
from spokeline.operators.messages import decode_trip_payload
from spokeline.sources.topics import Transport, subscribe
from spokeline.streaming.runner import read_latest_batch, run_available, write_batch


def last_returns(messages: DataFrame) -> DataFrame:
    """``bikeid, last``: each bike's latest return, by end time, then publish time, offset and partition."""
    trips = decode_trip_payload(messages, keep=("partition", "offset", "timestamp"))
    ended = trips.where(~F.col("corrupt") & F.col("bikeid").isNotNull()).withColumn("returned", trip_time(F.col("end_time")))
    order = F.struct("returned", "timestamp", "offset", "partition", "to_station_id")
    return ended.where("returned is not null").groupBy("bikeid").agg(F.max(order).alias("last"))


def station_stock(returns: DataFrame) -> DataFrame:
    """``to_station_id, bikes, last_return``: the bikes that stand at each station; an unknown station is a group too."""
    return returns.groupBy(F.col("last.to_station_id").alias("to_station_id")).agg(
        F.count(F.lit(1)).alias("bikes"), F.max("last.returned").alias("last_return"),
    )


def running_station_stock(spark: SparkSession, transport: Transport, topic: str, result: str, checkpoint: str) -> DataFrame:
    """The stock after all messages of ``topic`` so far; a restart goes on from ``checkpoint``.

    Each micro-batch publishes the whole stock, and the newest is returned.
    """
    returns = last_returns(subscribe(spark, transport, topic))
    run_available(returns.writeStream.outputMode("complete")
                  .foreachBatch(lambda bikes, i: write_batch(station_stock(bikes), result, i))
                  .option("checkpointLocation", checkpoint))
    return read_latest_batch(spark, result, station_stock(returns).schema)
