"""Removal of passages that an earlier document already holds, word by word.

A passage is a run of at least ``min_words`` words, wherever it starts and ends. Words are compared
in ASCII lower case; white space is ignored. Every word of a run that a document with a smaller id
holds too is removed, as is a run that the same document holds before without overlap. Shorter
repeats stay: set phrases are no copies.

Comparing every window of ``min_words`` words would take a row per word. Instead each window names a
seed, the half as long word sequence in it with the smallest hash, so equal windows have equal seeds.
Neighbouring windows mostly share their seed and form one stretch of text:

1. Only stretches whose seed stands in several documents go on.
2. A stretch that an earlier document holds whole is removed whole.
3. Of the others, the first of each kind are compared window by window.

Each removed span is returned with its offsets in the original text. Null and empty texts stay as
they are, as do rows without a doc_id. Rows that share an id count as one document: they don't cut
each other, and rows that repeat a text stay alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.shingles import SpanHashes, words_and_hashes

MIN_WORDS = 40

#: Bits of a packed value that hold a position; the others order the seeds.
_PLACE = np.uint64((1 << 28) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def stretches(hashes: SpanHashes, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Seed, digest, first window and end window of the stretches of a text with at least ``min_words`` words."""
    size = (min_words + 1) // 2
    seeds = hashes(np.arange(hashes.n - size + 1), size)
    packed = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64)
    chosen = (_smallest(packed, min_words - size + 1) & _PLACE).astype(int)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    end = np.append(first[1:], len(chosen))
    return seeds[chosen[first]].view(np.int64), hashes(first, end - first + min_words - 1).view(np.int64), first, end


def _stretch_rows(min_words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))]
                for doc_id, text in batch.iloc[at : at + 500][["doc_id", "text"]].itertuples(index=False):
                    words = words_and_hashes(text)[0]
                    if len(words) >= min_words:
                        seeds, digests, _, _ = stretches(SpanHashes(words), min_words)
                        digests, once = np.unique(digests, return_index=True)
                        found.append((seeds[once], digests, np.full(len(once), doc_id)))
                yield pd.DataFrame(dict(zip(("seed", "digest", "doc_id"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return rows


def _window_rows(min_words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
                for doc_id, text, asked in batch.iloc[at : at + 500][["doc_id", "text", "asked"]].itertuples(index=False):
                    words = words_and_hashes(text)[0]
                    if len(words) >= min_words:
                        hashes = SpanHashes(words)
                        _, digests, first, end = stretches(hashes, min_words)
                        wanted = np.flatnonzero(np.repeat(np.isin(digests, asked), end - first))
                        windows = np.unique(hashes(wanted, min_words).view(np.int64))
                        found.append((windows, np.full(len(windows), doc_id)))
                yield pd.DataFrame(dict(zip(("digest", "doc_id"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return rows


def _after_first(rows: DataFrame) -> DataFrame:
    """The rows (digest, doc_id) whose digest a smaller doc_id has too."""
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Written once: the join can then split a digest that a large share of the documents holds.
    repeated = first.where("first < last").select("digest", "first").checkpoint()
    return rows.join(repeated, "digest").where("doc_id > first").select("digest", "doc_id")


def later_occurrences(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document, the digests of its stretches and windows that an earlier one holds: doc_id, later array<long>."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    rows = texts.mapInPandas(_stretch_rows(min_words), "seed long, digest long, doc_id long")
    ends = lambda name: (F.min(name).alias(f"first_{name}"), F.max(name).alias(f"last_{name}"))
    seeds = rows.groupBy("seed").agg(*ends("doc_id"), *ends("digest")).where("first_doc_id < last_doc_id")
    seeds = seeds.select("seed", F.col("first_doc_id").alias("first"), (F.col("first_digest") == F.col("last_digest")).alias("alike")).checkpoint()
    shared = rows.join(seeds, "seed").where("not alike or doc_id > first").select("digest", "doc_id", "alike").checkpoint()
    mixed = shared.where("not alike").select("digest", "doc_id")
    whole = shared.where("alike").select("digest", "doc_id").union(_after_first(mixed))
    asked = mixed.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_set("digest").alias("asked"))
    windows = texts.join(asked, "doc_id").mapInPandas(_window_rows(min_words), "digest long, doc_id long").checkpoint()
    return whole.union(_after_first(windows)).groupBy("doc_id").agg(F.collect_set("digest").alias("later"))


def repeated_spans(text: str | None, later: np.ndarray | None, min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Character spans of the runs that an earlier document (by the digests ``later``) or an earlier part of the text holds."""
    words, starts, ends = words_and_hashes(text)
    if len(words) < min_words:
        return []
    hashes = SpanHashes(words)
    windows = hashes(np.arange(len(words) - min_words + 1), min_words).view(np.int64)
    _, first, kind = np.unique(windows, return_index=True, return_inverse=True)
    marked = np.arange(len(windows)) >= first[kind] + min_words
    if later is not None:
        _, digests, begin, end = stretches(hashes, min_words)
        marked |= np.isin(windows, later) | np.repeat(np.isin(digests, later), end - begin)
    if not marked.any():
        return []
    # A word goes if any of the windows over it does.
    steps = np.zeros(len(words) + 1, int)
    steps[: len(marked)] += marked
    steps[min_words:] -= marked
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return [(int(characters[starts[a]]), int(characters[ends[b - 1]])) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeats cut from ``text`` and their original spans in ``removed``; every row stays.

    A column ``removed`` of ``docs`` is replaced; all others are kept.
    """

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def clean(doc_ids: pd.Series, texts: pd.Series, laters: pd.Series) -> pd.DataFrame:
        out = []
        for doc_id, text, later in zip(doc_ids, texts, laters, strict=True):
            spans = [] if pd.isna(doc_id) else repeated_spans(text, later, min_words)
            for start, end in reversed(spans):
                text = text[:start] + text[end:]
            out.append((text, [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(out, columns=["text", "removed"])

    later = later_occurrences(docs, min_words).select(F.col("doc_id").alias("_id"), F.col("later").alias("_later"))
    joined = docs.join(later, F.col("doc_id") == F.col("_id"), "left").withColumn("_clean", clean("doc_id", "text", "_later"))
    kept = [F.col("_clean.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "removed"]
    return joined.select(*kept, F.col("_clean.removed").alias("removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with passages removed that an earlier one holds: doc_id, text, removed."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
