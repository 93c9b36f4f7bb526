"""Incremental flattening of documents as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.operators.documents import flatten_records
from spokeline.schemas import SENSOR_DOCUMENT_SCHEMA
from spokeline.streaming.runner import read_sink, run_available


def _flattened(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    reader = spark.readStream.schema(SENSOR_DOCUMENT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return flatten_records(reader.parquet(landing))


def _flatten_writer(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_trigger: int):
    flat = _flattened(spark, landing, files_per_trigger)
    return flat.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)


def incremental_document_etl(spark: SparkSession, landing: str, output: str, checkpoint: str,
                             files_per_trigger: int = None) -> DataFrame:
    """Flatten documents that arrived in ``landing`` since the last run and append the rows.

    Progress is the checkpoint: each document file is processed once across
    runs and restarts, and the file sink commits each micro-batch atomically.
    Returns the output table so far.
    """
    run_available(_flatten_writer(spark, landing, output, checkpoint, files_per_trigger))
    return read_sink(spark, output, _flattened(spark, landing, files_per_trigger).schema)


def schedule_document_etl(spark: SparkSession, landing: str, output: str, checkpoint: str,
                          every: str = "1 hour", files_per_trigger: int = None):
    """Start the incremental flattening as a long-running query, one micro-batch per ``every``.

    Runs that start late do not backfill missed intervals: each picks up what
    arrived since the last one. Returns the running ``StreamingQuery``.
    """
    return (_flatten_writer(spark, landing, output, checkpoint, files_per_trigger)
            .trigger(processingTime=every).start())
