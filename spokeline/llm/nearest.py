"""Nearest vectors by collision counting over sorted projections.

Vectors are scaled to length 1 and projected on random lines. Per block of vectors each line keeps
one sorted array. A query opens a window around its own projection on every line; a vector found in
many windows collides with the query often and is probably near. The true distances of those that
collide most bound how far the nearest can be. The windows then widen to that radius (virtual
rehashing: the same arrays serve every radius), and every vector that collides as often as one within
the radius should is verified by its true cosine. Some neighbours are missed: ``SLACK`` says how many,
and ``exact`` verifies every vector instead.

Vectors that are null, zero, or hold null or non-finite components take no part. Rows with equal
ids and vectors count as one. Queries never find their own id. Ties go to the smaller id.
"""

from __future__ import annotations

from math import erf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES = 192
BLOCK_ROWS = 8_192
QUERY_BLOCK_ROWS = 4_096
#: Half the width of a window, as a share of the radius searched, and the first radius.
WINDOW = 0.9
FIRST_RADIUS = 0.8
#: Standard deviations that the threshold lies below the collisions expected at the radius. With 1.8, a
#: neighbour just within it is found 96 times in 100, a nearer one more often.
SLACK = 1.8
#: Most frequent colliders whose distance is taken first, for each neighbour wanted.
PROBES = 8

RESULT = "query_id long, vec_id long, score double"


class SortedLines:
    """One block of unit vectors with its sorted projections."""

    def __init__(self, vectors: np.ndarray, lines: np.ndarray) -> None:
        self.vectors = vectors
        self._lines = lines
        projected = (vectors @ lines).T
        self._order = np.argsort(projected, axis=1).astype(np.int32)
        self._sorted = np.take_along_axis(projected, self._order, axis=1)

    def _collisions(self, at: np.ndarray, radius: float) -> np.ndarray:
        """On how many lines each vector lies in the window around the query's projections ``at``."""
        width = WINDOW * radius
        found = [o[slice(*np.searchsorted(s, (x - width, x + width)))] for o, s, x in zip(self._order, self._sorted, at, strict=True)]
        return np.bincount(np.concatenate(found), minlength=len(self.vectors))

    def near(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Positions of the vectors that collide with a unit query as often as its ``wanted`` nearest should."""
        at, n = query @ self._lines, len(self.vectors)
        if n <= wanted:
            return np.arange(n)
        probes = np.argpartition(-self._collisions(at, FIRST_RADIUS), PROBES * wanted)[: PROBES * wanted] if n > PROBES * wanted else np.arange(n)
        cosine = np.partition(self.vectors[probes] @ query, -wanted)[-wanted]
        # Copies of the query lie at distance 0; a window needs some width for rounding.
        radius = max(1e-6, 2 - 2 * cosine) ** 0.5
        share = erf(WINDOW / 2**0.5)  # projections differ by a normal value as wide as the distance
        least = len(at) * share - SLACK * (len(at) * share * (1 - share)) ** 0.5
        return np.union1d(probes, np.flatnonzero(self._collisions(at, radius) >= least))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) rows whose vector has a direction, in double precision."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding"))
        .where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .distinct()
    )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, lines: int = LINES, seed: int = 7, exact: bool = False) -> DataFrame:
    """The ``k`` largest cosines per query: query_id, rank, vec_id, score.

    Vectors and queries are dealt into blocks of bounded size, and every block of queries visits every
    block of vectors; only ``k`` rows per query leave a visit. With ``exact``, no neighbour is missed.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    n_vectors, n_queries = vectors.count(), queries.count()
    blocks, query_blocks = -(-n_vectors // BLOCK_ROWS) or 1, -(-n_queries // QUERY_BLOCK_ROWS) or 1
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", number(query_blocks)).withColumn("b", every(blocks))
    right = vectors.withColumn("b", number(blocks)).withColumn("q", every(query_blocks))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if not len(block):
            return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
        sizes = block["embedding"].map(len)
        for size, same in block.groupby(sizes):  # vectors of another length can't be compared
            raw = np.stack(same["embedding"]).astype(float)
            ids = same["vec_id"].to_numpy()
            # Scaling by the largest component first keeps the squares within range.
            unit = raw / np.abs(raw).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            index = SortedLines(unit, np.random.default_rng(seed).standard_normal((size, lines)))
            for query_id, query in zip(asked["vec_id"], asked["embedding"], strict=True):
                if len(query) != size:
                    continue
                query = np.asarray(query, float) / np.abs(query).max()
                query /= np.linalg.norm(query)
                near = np.arange(len(ids)) if exact else index.near(query, k + 1)
                near = near[ids[near] != query_id]
                # Summed row by row, so that equal vectors get equal scores to the last digit.
                scores = np.clip((unit[near] * query).sum(axis=1), -1, 1)
                best = np.lexsort((ids[near], -scores))[:k]
                rows += zip([query_id] * len(best), ids[near][best].tolist(), scores[best].tolist(), strict=True)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInPandas(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
