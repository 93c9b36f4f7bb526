"""Training rows: bounded samples of labelled documents, taken by hash so that reruns agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True where crc32 of the id as text, modulo ``folds``, is ``fold``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def label_sample(labels: DataFrame, label: str, folds: int, held_out: int, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows (doc_id, label) outside the held-out fold, one per document.

    Null ids and labels are left out. A document labelled more than once keeps its largest label.
    """
    return (
        labels.where(~in_fold(F.col("doc_id"), folds, held_out))
        .where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def labelled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """(doc_id, text, label) of the sampled documents. The sample is bounded, so it is broadcast.

    Where several rows share an id, each of them is returned with its label.
    """
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
