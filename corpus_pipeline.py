"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as rereadable Parquet, and decides on
all of them. ``python corpus_pipeline.py DATA_DIR OUTPUT`` runs the whole chain with spark-submit.
OUTPUT holds the text of every piece; ``first_word`` counts the words left after repeats were cut.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.language import UNKNOWN, fit_language, predict_language
from spokeline.llm.packing import pack_documents
from spokeline.llm.pairwise_quality import CUT, fit_quality, score_quality
from spokeline.llm.repeated_units import remove_repeats
from spokeline.llm.similar_documents import distinct_documents
from spokeline.session import bound_batches, work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; the others carry the language found."""
    bound_batches(spark)
    found = predict_language(docs, fit_language(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that rank below the quality cut."""
    bound_batches(spark)
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("quality_score") >= CUT).select(*COLUMNS)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest id.

    Documents without an id, and different texts under one id, stay unless they resemble another one.
    """
    bound_batches(spark)
    return distinct_documents(docs).select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents left without words go."""
    bound_batches(spark)
    cut = remove_repeats(docs).where(F.col("text").rlike("[^ \\t-\\r]"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences; each piece comes with its text."""
    bound_batches(spark)

    @F.pandas_udf("string")
    def piece(texts: pd.Series, first: pd.Series, size: pd.Series) -> pd.Series:
        out = []
        for text, k, n in zip(texts, first, size, strict=True):
            words = list(re.finditer("[^ \\t-\\r]+", text))
            out.append(text[words[k].start() : words[k + n - 1].end()])
        return pd.Series(out, dtype=object)

    # Packing names documents by id; a number for id and text also tells apart those without an id of their own.
    row = F.xxhash64("doc_id", "text")
    texts = docs.select(row.alias("row"), F.col("doc_id").alias("id"), "text").dropDuplicates(["row"])
    pieces = pack_documents(docs.withColumn("doc_id", row)).withColumnRenamed("doc_id", "row")
    text = piece("text", "first_word", "n_words").alias("text")
    return pieces.join(texts, "row").select("sequence", "place", F.col("id").alias("doc_id"), "first_word", "n_words", text)


STAGES = [
    ("language", identify_language),
    ("quality", keep_good),
    ("similar documents", drop_similar),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
