"""Document quality learned from preference pairs.

Every training pair says that one document is better than another. A Bradley-Terry model gives
each document a latent score, linear in its features, such that the better one wins with
probability ``sigmoid(score difference)``; it is fitted by logistic loss on feature differences.
The cut between good and bad is the quantile of the training scores that agrees best with the
labels. ``score`` maps the latent score to 0..1 with that cut at ``CUT``.

Null and empty texts are scored by their (zero) features like any other text. Repeated rows get
equal scores. Without both labels in the training rows every document scores 0.5.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.llm.labelled import in_fold, label_sample, labelled_texts
from spokeline.llm.shingles import word_hashes

CUT = 0.3
FOLDS, HELD_OUT = 5, 0
MAX_LABELLED_ROWS = 12_000
PAIRS_PER_ROW = 4

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>{}[]\\^~=_@", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)


def text_features(text: str | None) -> np.ndarray:
    """Shares of symbols, shouting and repetition in a whole text, and its size.

    Each share enters twice, as it is and saturated at a low level, so that a linear score can
    react to a moderate amount of junk without being ruled by an extreme one.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    words = word_hashes(text)
    n = max(1, len(words))
    letters = max(1, int(_LETTER[data].sum()))
    windows = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7) if len(words) > 2 else words[:0]
    lines = [x for x in (text or "").split("\n") if x.strip()]
    shares = np.array([
        _SYMBOLS[data].sum() / n,
        (data == 33).sum() / n,
        _UPPER[data].sum() / letters,
        (words[1:] == words[:-1]).sum() / n,
        1 - len(np.unique(windows)) / max(1, len(windows)),
        1 - len(set(lines)) / max(1, len(lines)),
        1 - letters / max(1, len(data)),
        1 - min(1.0, n / 20),
        1 - min(1.0, n / 100),
    ])
    shares[4] *= len(windows) > 0
    return np.concatenate((np.minimum(shares, 2), np.minimum(shares / 0.15, 1), [math.log1p(len(words)) / 10]))


N_FEATURES = len(text_features(None))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the latent score and the latent score of the cut."""

    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """0..1, and ``CUT`` exactly at the cut."""
        latent = features @ self.weights - self.cut + math.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(latent, -50, 50)))


def preference_pairs(rows: DataFrame, pairs_per_row: int = PAIRS_PER_ROW) -> DataFrame:
    """Feature differences between documents labelled 1 and documents labelled 0, in both directions.

    ``rows`` is a bounded sample (doc_id, features, label). Documents of each label are numbered by
    hash; each good one meets ``pairs_per_row`` bad ones, round robin, so no label's rows meet in full.
    """
    numbered = rows.withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")) - 1)
    good, bad = (numbered.where(F.col("label") == k) for k in (1, 0))
    n_bad = bad.agg(F.count("*").alias("n_bad"))
    meets = good.crossJoin(F.broadcast(n_bad)).where("n_bad > 0")
    meets = meets.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(pairs_per_row - 1))))
    pairs = meets.select("features", ((F.col("n") * pairs_per_row + F.col("k")) % F.col("n_bad")).alias("n")).join(
        bad.select(F.col("features").alias("other"), "n"), "n"
    )
    difference = F.zip_with("features", "other", lambda a, b: a - b)
    return pairs.select(difference.alias("x"), F.lit(1.0).alias("y")).union(
        pairs.select(F.transform(difference, lambda v: -v), F.lit(0.0))
    )


def best_quantile(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score quantile at which "label 1 from here on" is wrong for the fewest rows.

    Where a range of quantiles is equally good, the cut lies in the middle of the score gap.
    """
    order = np.argsort(scores, kind="stable")
    scores, labels = scores[order], labels[order]
    wrong = np.concatenate(([0], np.cumsum(labels == 1))) + (labels == 0).sum() - np.concatenate(([0], np.cumsum(labels == 0)))
    ends = np.concatenate(([scores[0] - 1], scores, [scores[-1] + 1]))
    wrong = np.where(ends[1:] > ends[:-1], wrong, len(labels) + 1)
    k = int(np.argmin(wrong))
    return float((ends[k] + ends[k + 1]) / 2)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold."""
    spread = F.udf(lambda text: text_features(text).tolist(), "array<double>")
    sample = labelled_texts(docs, label_sample(labels, "quality", FOLDS, HELD_OUT, max_rows))
    rows = sample.select("doc_id", "label", spread("text").alias("features")).persist()
    seen = rows.select("label", "features").toPandas()
    if seen["label"].nunique() < 2:
        rows.unpersist()
        return QualityModel(np.zeros(N_FEATURES), math.log(CUT / (1 - CUT)))
    pairs = preference_pairs(rows).select(array_to_vector("x").alias("features"), F.col("y").alias("label")).persist()
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=40).fit(pairs)
    weights = fitted.coefficients.toArray()
    pairs.unpersist()
    rows.unpersist()
    return QualityModel(weights, best_quantile(np.stack(seen["features"]) @ weights, seen["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0..1); its other columns are kept."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(model.score(text_features(x))) for x in texts], dtype=float)

    return docs.withColumn("quality_score", score("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1: good)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id",
        in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= CUT).cast("int").alias("predicted"),
    )
