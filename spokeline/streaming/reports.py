"""Running reports over a topic: counts kept in streaming state across batches and restarts.

Counts are a streaming aggregation in complete mode; its state is one row per
group (a day, or a day and station), bounded by the calendar and the station
list, not by traffic. No watermark is set, because every message counts
however late it arrives. Each micro-batch publishes the full current result
to its own folder; ``read_latest_batch`` returns the newest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.functions.times import start_date
from spokeline.operators.messages import decode_messages
from spokeline.operators.reports import rank_stations
from spokeline.sources.topics import Transport, subscribe
from spokeline.streaming.runner import read_latest_batch, run_available, write_batch


def decoded_trips(stream: DataFrame) -> DataFrame:
    """Non-corrupt decoded messages with their start day."""
    return (
        decode_messages(stream).where(~F.col("corrupt"))
        .withColumn("start_date", start_date(F.col("start_time")))
    )


def running_trips_per_day(spark: SparkSession, transport: Transport, topic: str, result: str,
                          checkpoint: str) -> DataFrame:
    """Trip messages per start day on ``topic``, kept current as messages arrive."""
    counts = decoded_trips(subscribe(spark, transport, topic)).groupBy("start_date").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    run_available(counts.writeStream.outputMode("complete")
                  .foreachBatch(lambda df, i: write_batch(df, result, i))
                  .option("checkpointLocation", checkpoint))
    return read_latest_batch(spark, result, counts.schema)


def running_top_stations(spark: SparkSession, landed_table: str, result: str, checkpoint: str,
                         top: int = 3) -> DataFrame:
    """The ``top`` busiest start stations per day over a landed topic table, kept current.

    The landed table (see ``consume.land_topics``) is read as a stream; station
    counts per day live in streaming state and each batch re-ranks them.
    """
    landed = spark.readStream.schema(spark.read.parquet(landed_table).schema).parquet(landed_table)
    counts = (
        landed.where(~F.col("corrupt"))
        .select(start_date(F.col("start_time")).alias("start_date"),
                F.when(F.col("from_station_name") != "", F.col("from_station_name")).alias("from_station_name"))
        .groupBy("start_date", "from_station_name").agg(F.count(F.lit(1)).alias("trips"))
    )
    run_available(counts.writeStream.outputMode("complete")
                  .foreachBatch(lambda df, i: write_batch(rank_stations(df, "start_date", top), result, i))
                  .option("checkpointLocation", checkpoint))
    ranked = T.StructType(counts.schema.fields + [T.StructField("rank", T.IntegerType())])
    return read_latest_batch(spark, result, ranked)
