"""Language identification in two steps: the family first, then the language within it.

A linear classifier names the family. Languages of one family look alike, so each pair of them has
its own linear support vector machine, trained on those two languages only; the language that wins
most of its duels is the answer, ties going to the larger margins. Features are relative frequencies
of character pairs and triples over the whole text, hashed into a fixed number of cells.

A null text or one without a letter is ``und`` with score 0. Repeated rows get equal answers. With
no labelled text every document is ``und``; with one language, every text with a letter is in it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.labelled import in_fold, labelled_texts

UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2
#: Training documents per language, so that a rare language is learned however large the corpus is.
MAX_LABELLED_ROWS = 4_000
CELLS = 1024

#: Language families by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}


def family_of(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


def letter_profile(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed character pairs and triples; anything but letters counts as a space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes >= 97) & ((codes <= 122) | (codes >= 0xC0)), codes, np.uint32(32))
    if len(codes) < 3:
        codes = np.concatenate((codes, np.full(3 - len(codes), 32, np.uint32)))
    pairs = codes[:-1] * np.uint32(2654435761) + codes[1:] * np.uint32(40503)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(2246822519) + codes[2:] * np.uint32(3266489917)
    half = CELLS // 2
    cells = [np.bincount((x ^ (x >> np.uint32(16))) % half, minlength=half) / len(x) for x in (pairs, triples)]
    return np.sqrt(np.concatenate(cells))


@dataclass(frozen=True)
class Linear:
    """One row of weights and one intercept per class, or per duel."""

    weights: np.ndarray
    intercept: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights.T + self.intercept


@dataclass(frozen=True)
class LanguageModel:
    """``families`` maps a family to its languages; ``duels`` a pair of them to its separator."""

    families: dict[str, list[str]]
    family: Linear | None = None
    duels: dict[tuple[str, str], Linear] = field(default_factory=dict)

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score (0..1) of each profile."""
        names = list(self.families)
        if not names:
            return [UNKNOWN] * len(rows), np.zeros(len(rows))
        share = np.ones((len(rows), 1))
        if self.family:
            margins = self.family(rows)
            share = np.exp(margins - margins.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
        chosen = share.argmax(axis=1)
        langs, scores = np.empty(len(rows), object), share.max(axis=1)
        for k, name in enumerate(names):
            mine = np.flatnonzero(chosen == k)
            members = self.families[name]
            duels = [(a, b, duel) for (a, b), duel in self.duels.items() if a in members]
            won, certainty = np.zeros((2, len(mine), len(members)))
            for a, b, duel in duels if len(mine) else []:
                share_a = 1 / (1 + np.exp(-3 * duel(rows[mine])[:, 0]))
                for lang, p in ((a, share_a), (b, 1 - share_a)):
                    won[:, members.index(lang)] += p > 0.5
                    certainty[:, members.index(lang)] += p / (len(members) - 1)
            best = (won + certainty / 2).argmax(axis=1)  # certainty is at most 1, so it only breaks ties
            langs[mine] = np.array(members, object)[best]
            if duels:
                scores[mine] *= certainty[np.arange(len(mine)), best]
        return langs.tolist(), scores


def _separator(rows: DataFrame) -> Linear:
    fitted = LinearSVC(regParam=1e-4, maxIter=20, standardization=False).fit(rows)
    return Linear(fitted.coefficients.toArray()[None], np.array([fitted.intercept]))


def fit_language(docs: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> LanguageModel:
    """Fit on about ``max_rows`` documents of each language, or all if it has fewer, taken by hash outside the held-out fold."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    labelled = known.where(~in_fold(F.col("doc_id"), FOLDS, HELD_OUT)).groupBy("doc_id").agg(F.min("lang").alias("label"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sizes = labelled.groupBy("label").agg(F.count("*").alias("n"))
    sample = labelled.join(sizes, "label").where(place < max_rows / F.col("n")).select("doc_id", "label")
    profile = F.udf(lambda text: letter_profile(text).tolist(), "array<double>")
    rows = labelled_texts(docs, sample).select("label", array_to_vector(profile("text")).alias("features")).persist()
    families: dict[str, list[str]] = {}
    for lang in sorted(r["label"] for r in rows.select("label").distinct().collect()):
        families.setdefault(family_of(lang), []).append(lang)
    numbered = lambda names: F.element_at(F.create_map(*(x for k, v in names.items() for x in (F.lit(k), F.lit(float(v))))), F.col("label"))
    family = None
    if len(families) > 1:
        codes = {lang: k for k, members in enumerate(families.values()) for lang in members}
        fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=25, standardization=False).fit(
            rows.select("features", numbered(codes).alias("label"))
        )
        family = Linear(fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray())
    duels = {
        (a, b): _separator(rows.where(F.col("label").isin(a, b)).select("features", (F.col("label") == a).cast("double").alias("label")))
        for members in families.values()
        for a, b in combinations(members, 2)
    }
    rows.unpersist()
    return LanguageModel(families, family, duels)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0..1), which replace columns of these names; others are kept."""

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for k in range(0, len(texts), 500):
            block = texts.iloc[k : k + 500]
            found, certain = model.predict(np.stack([letter_profile(x) for x in block]))
            lettered = np.array([any(map(str.isalpha, x or "")) for x in block])
            langs += np.where(lettered, np.array(found, object), UNKNOWN).tolist()
            scores += np.where(lettered, certain, 0).tolist()
        return pd.DataFrame({"lang_pred": langs, "lang_score": scores})

    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    return docs.withColumn("_predicted", predict("text")).select(*kept, "_predicted.*")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return predict_language(docs.select("doc_id", "text"), fit_language(docs)).select(
        "doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
