"""Nested sensor documents: flattening, casting and summaries.

A document row holds ``metadata`` (source, version, generated_at) and an array
``records`` of ``{id, info{name, age}, metrics{score, level}}`` with age and
score as text. Flattening is a generator (``posexplode``) plus a projection;
per-document summaries use higher-order array functions on the row itself, so
they need no shuffle at all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.numbers import decimal_or_nan, is_number_text, strip_space, truncated_long
from spokeline.functions.times import iso_local_time, iso_micros_text
from spokeline.schemas import FLAT_RECORD_COLUMNS


def record_fields(el: Column, metadata: Column) -> list:
    """The seven flat columns of one record element, typed."""
    return [
        el.getField("id").alias("id"),
        el.getField("info").getField("name").alias("name"),
        truncated_long(el.getField("info").getField("age")).alias("age"),
        decimal_or_nan(el.getField("metrics").getField("score")).alias("score"),
        el.getField("metrics").getField("level").alias("level"),
        metadata.getField("source").alias("source"),
        metadata.getField("generated_at").alias("generated_at"),
    ]


def exploded_records(docs: DataFrame, keep=()) -> DataFrame:
    """One row per non-null element of ``records``: ``keep`` columns, ``pos``, ``_el``, ``metadata``."""
    return (
        docs.select(*keep, "metadata", F.posexplode("records").alias("pos", "_el"))
        .where(F.col("_el").isNotNull())
    )


def flatten_records(docs: DataFrame, keep=(), with_pos: bool = False) -> DataFrame:
    """One typed row per non-null record: ``id, name, age, score, level, source, generated_at``.

    Age is truncated toward zero (``30.9`` gives 30) and null unless numeric;
    score is a double, ``NaN`` text giving NaN. A null or empty array gives no
    rows; a null ``metadata`` gives null source and stamp.
    """
    rows = exploded_records(docs, keep)
    pos = [F.col("pos").cast("int").alias("pos")] if with_pos else []
    return rows.select(*keep, *pos, *record_fields(F.col("_el"), F.col("metadata")))


def record_counts(docs: DataFrame) -> DataFrame:
    """``doc_path, arrived_at, source, n_records``: null elements count; null array gives null."""
    return docs.select(
        "doc_path", "arrived_at",
        F.col("metadata.source").alias("source"),
        n_records(F.col("records")).alias("n_records"),
    )


def n_records(records: Column) -> Column:
    """Array size with null elements counted; null for a null array."""
    return F.when(records.isNotNull(), F.size(records)).cast("int")


def sample_records(docs: DataFrame) -> DataFrame:
    """The first record of each document, flattened; no row when it is missing or null."""
    first = F.get(F.col("records"), 0)
    return (
        docs.where(first.isNotNull())
        .select("doc_path", "arrived_at", *record_fields(first, F.col("metadata")))
    )


def average_score(flat: DataFrame) -> DataFrame:
    """``avg_score`` over scores that are neither null nor NaN, and its two-decimal text."""
    s = F.col("score")
    avg = flat.agg(F.avg(F.when(~F.isnan(s), s)).alias("avg_score"))
    return avg.select("avg_score", F.format_string("%.2f", "avg_score").alias("avg_score_text")).select(
        "avg_score", F.when(F.col("avg_score").isNotNull(), F.col("avg_score_text")).alias("avg_score_text")
    )


def level_distribution(flat: DataFrame) -> DataFrame:
    """``level, count`` over non-null levels, most frequent first, then by level."""
    return (
        flat.where(F.col("level").isNotNull())
        .groupBy("level").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("level"))
    )


def table_shape(flat: DataFrame) -> DataFrame:
    """``n_rows, n_columns, column_names`` of a flat table."""
    names = F.array(*[F.lit(c) for c in flat.columns])
    return flat.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(flat.columns)).cast("int").alias("n_columns"), names.alias("column_names")
    )


def record_cast_rejects(docs: DataFrame) -> DataFrame:
    """``doc_path, arrived_at, pos, field, value`` for age or score text that is not a number.

    Empty text is not a reject (it is simply missing); ``NaN`` is a number.
    """
    rows = exploded_records(docs, keep=("doc_path", "arrived_at"))
    candidates = F.array(
        F.struct(F.lit("age").alias("field"), F.col("_el.info.age").alias("value")),
        F.struct(F.lit("score").alias("field"), F.col("_el.metrics.score").alias("value")),
    )
    cells = rows.select("doc_path", "arrived_at", F.col("pos").cast("int").alias("pos"),
                        F.inline(candidates))
    bad = cells.where((strip_space(F.col("value")) != "") & ~is_number_text(F.col("value")))
    return bad.select("doc_path", "arrived_at", "pos", "field", "value")


def per_document_summary(docs: DataFrame) -> DataFrame:
    """Per received document: flat row count, mean score and level counts.

    Computed with array functions on each row, so repeated documents each get
    their own summary and no shuffle is needed.
    """
    present = F.filter(F.col("records"), lambda r: r.isNotNull())
    scores = F.filter(
        F.transform(present, lambda r: decimal_or_nan(r.getField("metrics").getField("score"))),
        lambda s: s.isNotNull() & ~F.isnan(s),
    )
    levels = F.filter(
        F.transform(present, lambda r: r.getField("metrics").getField("level")),
        lambda lv: lv.isNotNull(),
    )
    counts = F.map_from_entries(F.transform(
        F.array_distinct(levels),
        lambda lv: F.struct(lv, F.size(F.filter(levels, lambda x: x == lv)).cast("bigint")),
    ))
    score_sum = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + s)
    return docs.select(
        "doc_path", "arrived_at",
        F.when(present.isNotNull(), F.size(present)).otherwise(0).cast("bigint").alias("n_rows"),
        F.when(F.size(scores) > 0, score_sum / F.size(scores)).alias("avg_score"),
        F.coalesce(counts, F.create_map().cast("map<string,bigint>")).alias("level_counts"),
    )


# Precedence of two readings of one entity: later document stamp (unreadable
# stamps rank lowest), then later arrival, then later position in the array.
READING_ORDER = ["_generated_ts", "arrived_at", "pos"]


def record_readings(docs: DataFrame) -> DataFrame:
    """Flat records with a non-null id, tagged with their precedence columns."""
    flat = flatten_records(docs, keep=("arrived_at",), with_pos=True).where(F.col("id").isNotNull())
    return flat.withColumn("_generated_ts", iso_local_time(F.col("generated_at")))


def stamp_documents(docs: DataFrame, at=None) -> DataFrame:
    """Replace each document's stamp with the run's local time as ISO text.

    ``at`` is a ``datetime`` for repeatable runs; by default the query's local
    time, which Spark fixes once per query so every row carries the same stamp.
    """
    stamp = F.lit(at.strftime("%Y-%m-%dT%H:%M:%S.%f")) if at is not None else iso_micros_text(F.localtimestamp())
    return docs.select(
        "doc_path", "arrived_at",
        F.col("metadata.source").alias("source"),
        F.col("metadata.version").alias("version"),
        stamp.alias("generated_at"),
        n_records(F.col("records")).alias("n_records"),
    )


FLAT_COLUMNS = FLAT_RECORD_COLUMNS


def late_documents(docs: DataFrame, max_delay_seconds: float = 3600.0, stamp_zone: str = "UTC") -> DataFrame:
    """Documents that arrived more than ``max_delay_seconds`` after their stamp.

    ``generated_at`` is zone-less text, read as wall-clock time in
    ``stamp_zone``; documents with an unreadable stamp are left out. Returns
    ``doc_path, source, generated_at, arrived_at, delay_seconds``. An hourly
    load that does not backfill misses such documents when they land in a
    later hour than the run that should have taken them.
    """
    ts = iso_local_time(F.col("metadata.generated_at"))
    seconds = F.second(ts) + (F.date_format(ts, "SSSSSS").cast("int") / F.lit(1_000_000.0))
    stamp = F.try_make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        seconds.cast("decimal(16,6)"), F.lit(stamp_zone),
    )
    delay = (F.unix_micros("arrived_at") - F.unix_micros(stamp)) / F.lit(1_000_000.0)
    return (
        docs.select("doc_path", F.col("metadata.source").alias("source"),
                    F.col("metadata.generated_at").alias("generated_at"), "arrived_at",
                    delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > F.lit(max_delay_seconds))
    )
