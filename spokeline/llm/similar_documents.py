"""Exact join of documents whose word shingles overlap, in the metric space of set distances.

The distance of two shingle sets shrinks with their Jaccard similarity and obeys the triangle
inequality. Three uses of it find every link without comparing all pairs:

1. Regions. Linked documents share one of the first few shingles of each, in an order that puts
   frequent shingles last. The documents that share such a shingle form a region around a pivot, the
   one with the smallest digest. Unrelated documents, which are all equally far apart, never meet.
2. Windows. Each document also knows its distance to fixed sets, one per cell of the hash range.
   Two documents whose distances to these differ by more than a link allows are never compared.
   Large sets have more cells, since full cells look alike whatever is in them.
3. Recursion. Documents linked to their pivot are joined through it and need no comparison with each
   other. Only what is not linked to the pivot is joined again with the region, in blocks.

Candidates are decided by the intersection of their whole sets. Sets are compared by 64-bit hashes.
Texts that share a set are one node, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.components import connected_components
from spokeline.llm.shingles import mix, shingle_set
from spokeline.session import broadcast_if_small, work_dir

#: Two sets link when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 80
#: Cells of a set's profile: the fewest, the most, and how many shingles a cell may hold on average before cells are halved.
CELLS = 256
MAX_CELLS = 4_096
CELL_SHINGLES = 16
#: How many of the most frequent shingles are put last. Any choice gives the same links.
FREQUENT = 200_000
BLOCK_ROWS = 2_000
#: Whole sets that are compared with each other in one call.
BLOCK_SETS = 500

#: Up to so many rows of two numbers, those asked for are sent to the texts; beyond, the texts are shuffled.
BROADCAST_ROWS = 2_000_000

#: Nodes, set sizes and profiles (as bytes) of some documents.
_Rows = tuple[np.ndarray, np.ndarray, np.ndarray]

_SUMMARY = "doc_id long, row long, node long, n_shingles long, first array<long>, profile binary"


def _row() -> Column:
    """One number for a doc_id, or none, with its text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row")


def _digest(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _can_link(n_a: Column | np.ndarray, n_b: Column | np.ndarray, apart: Column | np.ndarray) -> Column | np.ndarray:
    """Whether sets of these sizes that differ in ``apart`` elements, or more, may link."""
    return (100 + SIMILARITY) * apart <= (100 - SIMILARITY) * (n_a + n_b)


def _profile(shingles: np.ndarray) -> bytes:
    """How many shingles lie in each cell of the hash range, up to 255."""
    cells = min(CELLS << ((len(shingles) - 1) // (CELLS * CELL_SHINGLES)).bit_length(), MAX_CELLS) if len(shingles) else CELLS
    counts = np.bincount(shingles >> np.uint64(65 - cells.bit_length()), minlength=cells)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _in_cells(profiles: Iterable[bytes], cells: int) -> np.ndarray:
    """One row of ``cells`` counts per profile; neighbouring cells of finer profiles are added up."""

    def add_up(profile: bytes) -> bytes:
        return np.minimum(np.frombuffer(profile, np.uint8).reshape(cells, -1).sum(axis=1), 255).astype(np.uint8).tobytes()

    rows = b"".join(x if len(x) == cells else add_up(x) for x in profiles)
    return np.frombuffer(rows, np.uint8).reshape(-1, cells).astype(np.int16)


def _profiles_allow(n_a: np.ndarray, profiles_a: np.ndarray, n_b: np.ndarray, profiles_b: np.ndarray) -> np.ndarray:
    """Whether sizes and profiles allow a link, pair by pair."""
    allowed = _can_link(n_a, n_b, np.abs(n_a - n_b))
    # Two profiles are compared in the cells of the coarser one.
    cells = np.array([min(len(a), len(b)) for a, b in zip(profiles_a, profiles_b, strict=True)], np.int64)
    for k in np.unique(cells[allowed]).tolist():
        at = np.flatnonzero(allowed & (cells == k))
        apart = np.abs(_in_cells(profiles_a[at], k) - _in_cells(profiles_b[at], k)).sum(axis=1)
        allowed[at] = _can_link(n_a[at], n_b[at], apart)
    return allowed


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles, rarest first. Each task only reports those it has seen repeatedly."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2_500):
                sets = [shingle_set(x) for x in batch["text"].iloc[at : at + 2_500]]
                shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
                yield pd.DataFrame({"shingle": shingles[counts >= 3].view(np.int64), "n": counts[counts >= 3]})

    totals = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = totals.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    return top["shingle"].to_numpy("int64").view(np.uint64)[::-1].copy()


def summaries(docs: DataFrame) -> DataFrame:
    """Per document: its node (set digest), set size, first shingles, and profile over the hash cells."""
    frequent = frequent_shingles(docs)
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rank = shared.value
        for batch in batches:
            rows = []
            for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"], strict=True):
                shingles = shingle_set(text)
                n = len(shingles)
                at = np.minimum(np.searchsorted(known, shingles), max(0, len(known) - 1))
                place = np.where(known[at] == shingles, rank[at], -1) if len(known) else np.zeros(n)
                first = shingles[np.argsort(place, kind="stable")[: n + n * SIMILARITY // -100 + 1]] if n else shingles
                rows.append((doc_id, row, _digest(shingles), n, first.view(np.int64), _profile(shingles)))
            yield pd.DataFrame(rows, columns=["doc_id", "row", "node", "n_shingles", "first", "profile"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), _row(), "text").mapInPandas(summarise, _SUMMARY)


def _may_link(n_a: str, profile_a: str, n_b: str, profile_b: str) -> Column:
    """Whether sizes and profiles of two nodes allow a link."""

    @F.pandas_udf("boolean")
    def check(n_a: pd.Series, profile_a: pd.Series, n_b: pd.Series, profile_b: pd.Series) -> pd.Series:
        return pd.Series(_profiles_allow(*(x.to_numpy() for x in (n_a, profile_a, n_b, profile_b))), dtype=bool)

    return check(n_a, profile_a, n_b, profile_b)


def _regions(nodes: DataFrame, summary: DataFrame) -> DataFrame:
    """(pivot, node, near): members of each region but its pivot; near: may link to the pivot."""
    # Shuffled once, for both the pivots and the join with them: Spark reuses the shuffle only if both need the same rows.
    entries = summary.select("node", F.explode("first").alias("shingle")).where("node is not null and shingle is not null").repartition("shingle")
    pivots = entries.groupBy("shingle").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    members = entries.join(pivots.select("shingle", "pivot"), "shingle").where("node != pivot").select("pivot", "node").distinct()
    pivot = nodes.select(F.col("node").alias("pivot"), F.col("n").alias("pivot_n"), F.col("profile").alias("pivot_profile"))
    near = _may_link("n", "profile", "pivot_n", "pivot_profile")
    return members.join(nodes, "node").join(pivot, "pivot").select("pivot", "node", near.alias("near"))


def _close_pairs(rows: _Rows, n_left: int, around_pivots: bool) -> Iterator[tuple[int, int, bool]]:
    """Pairs (a, b, near) of one block that may link; its first ``n_left`` rows are those to compare with all."""
    nodes, n, profiles = rows
    coarse = _in_cells(profiles, CELLS)

    def close(k: int, among: np.ndarray) -> np.ndarray:
        among = among[_can_link(n[k], n[among], np.abs(n[among] - n[k]))]
        among = among[_can_link(n[k], n[among], np.abs(coarse[among] - coarse[k]).sum(axis=1))]
        if len(profiles[k]) == CELLS:
            return among
        own = np.full(len(among), k)
        return among[_profiles_allow(n[own], profiles[own], n[among], profiles[among])]

    every = np.arange(len(nodes))
    group = every.copy()
    free = every if around_pivots else every[:0]
    while len(free):
        members = close(free[0], free)
        group[members] = free[0]
        yield from ((nodes[free[0]], nodes[x], True) for x in members if x != free[0])
        free = free[group[free] != free[0]]
    for k in range(n_left):
        others = every[group != group[k]]
        yield from ((min(nodes[k], nodes[x]), max(nodes[k], nodes[x]), False) for x in close(k, others))


def _block_pairs(left: DataFrame, right: DataFrame, nodes: DataFrame, around_pivots: bool) -> DataFrame:
    """Pairs (a, b) of a ``left`` and a ``right`` member of one region that may link, block by block.

    ``left`` is a part of ``right``; their sizes and profiles come from ``nodes``. Regions larger than a block are cut into a grid of blocks; small
    ones share a task call, since most have a few members only.

    With ``around_pivots``, members of a block first gather around new pivots, each with all those that
    may link to it. Pairs within such a group come only as (pivot, member), marked ``near``; what then
    proves not to link to its pivot is left to the next round. So a dense group gives a row per member.
    """
    bundles = right.count() // BLOCK_ROWS + 1
    counts = lambda rows, name: rows.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    grid = counts(left, "rows").join(counts(right, "columns"), "pivot")
    bundle = F.when(F.col("columns") == 1, F.pmod(F.xxhash64("pivot"), F.lit(bundles))).otherwise(F.col("pivot")).alias("bundle")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    described = lambda rows: rows.select("pivot", "node").join(grid, "pivot").join(nodes.select("node", "n", "profile"), "node")
    left = described(left).select(bundle, "pivot", "node", "n", "profile", own("rows").alias("r"), every("columns").alias("c"))
    right = described(right).select(bundle, "pivot", "node", "n", "profile", own("columns").alias("c"), every("rows").alias("r"))
    right = right.toDF(*right.columns)  # columns of its own, since both sides may stem from one frame

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(a) and len(b):
            # Left members come first and are met again on the right; each is kept once per region.
            rows = pd.concat([a.assign(side=0), b.assign(side=1)]).drop_duplicates(["pivot", "node"]).sort_values(["pivot", "side", "node"])
            nodes, n, side, profiles = (rows[k].to_numpy() for k in ("node", "n", "side", "profile"))
            edges = np.flatnonzero(np.diff(rows["pivot"].to_numpy())) + 1
            for i, j in zip([0, *edges], [*edges, len(rows)], strict=True):
                found += _close_pairs((nodes[i:j], n[i:j], profiles[i:j]), int((side[i:j] == 0).sum()), around_pivots)
        return pd.DataFrame(found, columns=["a", "b", "near"])

    blocks = left.groupBy("bundle", "r", "c").cogroup(right.groupBy("bundle", "r", "c"))
    return blocks.applyInPandas(compare, "a long, b long, near boolean").distinct()


def _placed(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) with the place (bundle, r, c) where they are compared.

    ``groups`` (node, component) holds nodes that hang together by candidate pairs. Pairs of a group
    share a place, and small groups share one too; large groups are cut into a grid of blocks.
    """
    bundles = groups.count() // BLOCK_SETS + 1
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    side = lambda k: F.pmod(F.xxhash64(k), F.col("blocks")).cast("int")
    bundle = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component"))
    known = pairs.join(groups.withColumnRenamed("node", "a"), "a").join(sizes, "component")
    return known.select(bundle.alias("bundle"), F.least(side("a"), side("b")).alias("r"), F.greatest(side("a"), side("b")).alias("c"), "a", "b")


def _sent(placed: DataFrame) -> DataFrame:
    """(bundle, r, c, node): a set travels once to each place, however many pairs need it there."""
    return placed.select("bundle", "r", "c", F.explode(F.array("a", "b")).alias("node")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) that link by their whole sets."""
    placed = _placed(pairs, groups).checkpoint()
    sent = sets.join(broadcast_if_small(_sent(placed), BROADCAST_ROWS // 2), "node")
    sent = sent.toDF(*sent.columns)  # columns of its own, since both sides stem from one frame

    def compare(pairs: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        known = {k: np.asarray(x, np.int64).view(np.uint64) for k, x in zip(sets["node"], sets["shingles"], strict=True)}
        return pairs.loc[[_linked(known[a], known[b]) for a, b in zip(pairs["a"], pairs["b"], strict=True)], ["a", "b"]]

    return placed.groupBy("bundle", "r", "c").cogroup(sent.groupBy("bundle", "r", "c")).applyInPandas(compare, "a long, b long")


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets link."""
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= SIMILARITY * (len(a) + len(b) - common)


def _whole_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the given nodes (node, row), from the text of one row each."""

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                block = batch.iloc[at : at + 500]
                sets = [(k, shingle_set(x).view(np.int64)) for k, x in zip(block["node"], block["text"], strict=True)]
                yield pd.DataFrame(sets, columns=["node", "shingles"])

    asked = broadcast_if_small(nodes, BROADCAST_ROWS)
    texts = docs.select("doc_id", "text")
    # Any number of rows without an id may hold the same text; one of them is enough.
    texts = texts.where("doc_id is not null").union(texts.where("doc_id is null").dropDuplicates(["text"]))
    return texts.select(_row(), "text").join(asked, "row").select("node", "text").mapInPandas(whole, "node long, shingles array<long>")


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, row, n_shingles, component (null without words) and component_id of every row of ``docs``."""
    spark = docs.sparkSession
    summaries(docs).write.parquet(path := work_dir(spark, "similar-documents"))
    summary = spark.read.parquet(path)
    worded = summary.where("n_shingles > 0")
    nodes = worded.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("row"),
        F.first("n_shingles").alias("n"),
        F.first("profile").alias("profile"),
    ).checkpoint()
    regions = _regions(nodes, worded).checkpoint()
    members = regions.where("near").select("pivot", "node")
    apart = _block_pairs(regions.where("not near"), regions, nodes, around_pivots=True).checkpoint()
    members = members.union(apart.where("near").select("a", "b")).distinct().checkpoint()
    ordered = members.select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b"))
    pairs = ordered.union(apart.where("not near").select("a", "b")).distinct().checkpoint()
    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = _whole_sets(docs, nodes.select("node", "row").join(asked, "node", "left_semi")).checkpoint()
    groups = connected_components(pairs)
    links = _verified(pairs, sets, groups).checkpoint()
    # Members that might have linked to their pivot but didn't are joined again with its other members.
    linked = links.select(F.col("a").alias("pivot"), F.col("b").alias("node")).union(links.select("b", "a"))
    again = _block_pairs(members.join(linked, ["pivot", "node"], "left_anti"), members, nodes, around_pivots=False).select("a", "b")
    links = links.union(_verified(again.join(pairs, ["a", "b"], "left_anti"), sets, groups)).checkpoint()
    components = connected_components(links)
    named = nodes.select("node", "doc_id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = named.join(names, "component").select("node", "component", "component_id").checkpoint()
    rows = summary.select("doc_id", "row", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    return rows.join(of_node, "node", "left").select("doc_id", "row", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every row of ``docs``.

    Texts without words have no shingles, link with nothing and are their own component. Rows
    without a doc_id take part, but never name a component: a group of them alone has none.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per group of similar ones, that with the smallest doc_id.

    A row without a doc_id stays only if no similar one has an id. Different texts under one id are
    different documents. Texts without words resemble nothing; only repeats of id and text go.
    """
    alone = F.when(F.col("component").isNull(), F.col("row"))
    first = _grouped(docs).groupBy("component", alone.alias("alone")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("_row"))
    return docs.withColumn("_row", _row()).join(first.select("_row"), "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles, component_id."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
