"""Toxicity by weak supervision: many weak voters, a label model, and a linear classifier.

Voters look for listed words, or for word beginnings that mark toxic documents in the labelled
rows. Each votes or abstains; how often every combination of votes occurs is counted over all
documents. A generative model of two classes explains those counts: it estimates how often each
voter fires in either class (its accuracy) and how voters move together (their correlations),
without labels. Its posterior then labels a sample of documents, on which a linear classifier
over the single terms is trained; that classifier scores every text.

Null and empty texts hold no term and get the lowest scores. Repeated rows get equal scores.
Without a labelled toxic document only the listed words vote; a model fitted on no document scores 0.5.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.labelled import in_fold, label_sample, labelled_texts

CUT = 0.3
FOLDS, HELD_OUT = 4, 2
MAX_LABELLED_ROWS = 16_000
MAX_POSTERIOR_ROWS = 8_000
MAX_TERMS = 400
PATTERN_VOTERS = 10

#: Words that are insults or abuse wherever they stand.
LEXICON = ("disgusting", "dumb", "idiot", "idiots", "loser", "losers", "moron", "morons", "pathetic", "scum", "stupid", "trash", "worthless")

_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6, 7, 8)


def text_terms(text: str | None) -> Counter:
    """Counts of the lower-cased words of a text."""
    return Counter(_WORD.findall((text or "").lower()))


def beginnings(words: Counter) -> set[str]:
    """The words, marked with a final blank, and the beginnings of longer ones."""
    return {f"{w} " for w in words} | {w[:n] for w in words for n in _PREFIXES if len(w) > n}


def marking_terms(sample: DataFrame, max_terms: int = MAX_TERMS) -> list[str]:
    """Terms far more frequent in documents labelled toxic, the most telling first.

    A term counts once per document. Counts are summed per task before they are shuffled; the
    sample is bounded, and so is the list that comes back.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {k: Counter() for k in (0, 1)}
            for text, label in zip(batch["text"], batch["label"], strict=True):
                seen[int(label > 0)].update(beginnings(text_terms(text)))
            terms = list(seen[0].keys() | seen[1].keys())  # another batch may hold a term in the other class
            if terms:
                yield pd.DataFrame({"term": terms, "toxic": [seen[1][t] for t in terms], "clean": [seen[0][t] for t in terms]})

    totals = sample.select("text", "label").mapInPandas(count, "term string, toxic long, clean long")
    totals = totals.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = totals.where("toxic >= 4 and toxic >= 12 * clean").orderBy(F.desc(F.col("toxic") - 12 * F.col("clean")), "term")
    return [r["term"] for r in telling.limit(max_terms).collect()]


@dataclass(frozen=True)
class Terms:
    """The terms looked for, listed words first, the pattern voter of each of the others, and how terms start."""

    index: dict[str, int]
    voter: list[int]
    starts: frozenset[str]

    @classmethod
    def of(cls, marking: list[str]) -> Terms:
        terms = list(dict.fromkeys([f"{w} " for w in LEXICON] + marking))
        return cls({t: k for k, t in enumerate(terms)}, [zlib.crc32(t.encode()) % PATTERN_VOTERS for t in terms[len(LEXICON) :]], frozenset(t.rstrip()[:4] for t in terms))

    @property
    def n_voters(self) -> int:
        return 3 + PATTERN_VOTERS

    def counts(self, text: str | None) -> np.ndarray:
        """Occurrences of each term, up to 3, since one long text shouldn't outweigh many."""
        found = np.zeros(len(self.index))
        for word in _WORD.findall((text or "").lower()):
            if word[:4] in self.starts:
                for term in (f"{word} ", *(word[:k] for k in _PREFIXES if len(word) > k)):
                    k = self.index.get(term)
                    if k is not None:
                        found[k] += 1
        return np.minimum(found, 3)

    def votes(self, counts: np.ndarray) -> int:
        """A bit per voter: any listed word, two of them, three hits of any kind, and groups of patterns."""
        listed = counts[: len(LEXICON)].sum()
        bits = int(listed >= 1) | int(listed >= 2) << 1 | int(counts.sum() >= 3) << 2
        for k in np.flatnonzero(counts[len(LEXICON) :]):
            bits |= 8 << self.voter[k]
        return bits


def label_posteriors(combinations: np.ndarray, counts: np.ndarray, n_voters: int, rounds: int = 60) -> np.ndarray:
    """Probability of the toxic class for each combination of votes.

    Votes of a class are modelled by their means (each voter's accuracy) and a covariance shared by
    the classes (the voters' correlations), fitted by expectation maximisation from a majority start.
    """
    votes = (combinations[:, None] >> np.arange(n_voters) & 1).astype(float)
    share = np.clip(votes.sum(axis=1) / 2, 0.01, 0.99)
    if not (votes.any(axis=1)).any():
        return np.full(len(votes), 0.01)
    total = counts.sum()
    for _ in range(rounds):
        weights = np.stack(((1 - share) * counts, share * counts))
        mass = weights.sum(axis=1) + 1e-9
        means = weights @ votes / mass[:, None]
        spread = sum((w[:, None] * (votes - m)).T @ (votes - m) for w, m in zip(weights, means, strict=True)) / total
        inverse = np.linalg.inv(spread + 0.02 * np.eye(n_voters))
        distance = [np.einsum("ij,jk,ik->i", votes - m, inverse, votes - m) for m in means]
        logit = np.log(mass[1] / mass[0]) + (distance[0] - distance[1]) / 2
        share = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    # No vote at all is never evidence of toxicity.
    return np.where(votes.any(axis=1), share, np.minimum(share, 0.01))


@dataclass(frozen=True)
class ToxicityModel:
    terms: Terms
    weights: np.ndarray
    intercept: float

    def score(self, texts: pd.Series) -> np.ndarray:
        margins = np.array([self.terms.counts(x) @ self.weights + self.intercept for x in texts], dtype=float)
        return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all documents' votes and on bounded samples, by hash, of labelled and of all documents."""
    terms = Terms.of(marking_terms(labelled_texts(docs, label_sample(labels, "toxic", FOLDS, HELD_OUT, MAX_LABELLED_ROWS))))

    @F.pandas_udf("long")
    def votes(texts: pd.Series) -> pd.Series:
        return pd.Series([terms.votes(terms.counts(x)) for x in texts], dtype="int64")

    counted = docs.select(votes("text").alias("votes")).groupBy("votes").count().toPandas()
    if counted.empty:
        return ToxicityModel(terms, np.zeros(len(terms.index)), 0.0)
    posteriors = label_posteriors(counted["votes"].to_numpy(), counted["count"].to_numpy(), terms.n_voters)
    share = dict(zip(counted["votes"].tolist(), posteriors.tolist(), strict=True))

    @F.udf("struct<features:array<double>,share:double>")
    def example(text):
        counts = terms.counts(text)
        return counts.tolist(), share.get(terms.votes(counts), 0.01)

    sample = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(MAX_POSTERIOR_ROWS).distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(example("text").alias("e")).select("e.*").persist()
    # A posterior of p counts as p of a toxic example and 1 - p of a clean one.
    both = rows.select("features", F.explode(F.array(
        *(F.struct(F.lit(k).alias("label"), w.alias("weight")) for k, w in ((1.0, F.col("share")), (0.0, 1 - F.col("share"))))
    )).alias("l"))
    fitted = LogisticRegression(weightCol="weight", regParam=3e-4, maxIter=40, standardization=False).fit(
        both.select(array_to_vector("features").alias("features"), "l.*").where("weight > 0")
    )
    rows.unpersist()
    return ToxicityModel(terms, fitted.coefficients.toArray(), float(fitted.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0..1); its other columns are kept."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.withColumn("toxicity", score("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1: toxic)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id",
        in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= CUT).cast("int").alias("predicted"),
    )
