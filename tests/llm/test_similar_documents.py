"""How candidates for similar documents travel, on made-up sets."""

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from spokeline.llm import similar_documents as similar


def test_a_set_travels_once_for_all_its_pairs(spark, monkeypatch):
    # Groups 0, 100 and 200 of 12 sets each, all of whose pairs are candidates. Element k of a group lacks k numbers.
    sets = {g + k: np.arange(g * 1000 + k, g * 1000 + 40) for g in (0, 100, 200) for k in range(12)}
    pairs = [(a, b) for a, b in combinations(sets, 2) if a // 100 == b // 100]
    links = {(a, b) for a, b in pairs if 100 * (40 - b % 100) >= 80 * (40 - a % 100)}
    frame = spark.createDataFrame(pairs, "a long, b long")
    groups = spark.createDataFrame([(k, k // 100) for k in sets], "node long, component long")
    assert similar._sent(similar._placed(frame, groups)).count() == len(sets)
    shingles = spark.createDataFrame([(k, x.tolist()) for k, x in sets.items()], "node long, shingles array<long>")
    for block in (500, 5):  # in one place, and cut into blocks
        monkeypatch.setattr(similar, "BLOCK_SETS", block)
        got = [tuple(r) for r in similar._verified(frame, shingles, groups).collect()]
        assert len(got) == len(links) and set(got) == links


def test_first_shingles_are_shuffled_once(spark, capsys):
    rows = [(k, 10, [k % 7, k % 11 + 100, k + 1000], bytes(similar.CELLS)) for k in range(200)]
    summary = spark.createDataFrame(rows, "node long, n long, first array<long>, profile binary").checkpoint()
    regions = similar._regions(summary.select("node", "n", "profile"), summary)
    assert regions.agg(F.count("*")).first()[0] > 0
    regions.collect()
    regions.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    shuffles = [line for line in final.splitlines() if "Exchange hashpartitioning(shingle" in line]
    assert len([line for line in shuffles if "ReusedExchange" not in line]) == 1


def _random_set(rng, n):
    return np.unique(rng.integers(0, 1 << 64, n, np.uint64))


def test_profiles_tell_large_unrelated_sets_apart():
    rng = np.random.default_rng(1)
    for size in (3_000, 8_000, 30_000):
        sets = [_random_set(rng, size) for _ in range(4)]
        rows = np.arange(4), np.array([size] * 4), np.array([similar._profile(x) for x in sets], object)
        assert not list(similar._close_pairs(rows, 4, around_pivots=True))


def test_profiles_allow_every_link():
    rng = np.random.default_rng(2)
    # Sizes on both sides of those where cells are halved, and one with full cells.
    for size in (40, 2_040, 4_090, 8_190, 70_000, 1_200_000):
        whole = _random_set(rng, size)
        for more in (whole[:0], _random_set(rng, 20), _random_set(rng, size // 5)):
            other = np.union1d(whole, more)
            if similar._linked(whole, other):
                args = np.array([len(whole)]), np.array([similar._profile(whole), b""], object)[:1]
                assert similar._profiles_allow(*args, np.array([len(other)]), np.array([similar._profile(other), b""], object)[:1])[0]
