"""Groups of words that are spelling variants of each other, by pivotal grams.

Two words are near if one inserted, deleted or replaced character turns one into the other. Comparing
all words with all isn't needed, because an edit can't touch everything:

1. All bigrams are put in one order, rare ones first. A word's bigrams up to the third in this order
   are its prefix. Two of them that don't overlap, the rarest such pair, are its pivots.
2. One edit leaves one of two such pivots as it is, and lies behind or before it. So the other word holds
   the pivot at the same distance from its start or from its end, with the same characters up to there.
   If that word's prefix reaches as far in the order, the pivot is in it. Of the characters on the
   edit's side, one half stays as it is, too.
3. So the pivots of each word, with all that stays, are joined with the prefixes of the other words.
   Pairs that meet are verified.

A word's form is its most frequent near word, if that is much more frequent. Forms of forms lead to
the root. Null words are ignored. Two pivots need four characters, so shorter words take no part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.shingles import SpanHashes, mix

MIN_LENGTH = 6
#: Shorter words have no two bigrams that don't overlap.
SHORTEST = 4
MIN_COUNT = 5
#: A form has at least so many times the occurrences of its variant.
RATIO = 5
#: Bigrams put last in the order, most frequent ones at the end; all others count as equally rare.
ORDERED_GRAMS = 100_000


def text_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word, n): the runs of at least ``min_length`` Latin letters in each row's text, with A-Z lower-cased.

    A row of ``docs`` gives each of its words once, with its number of occurrences. Null texts have none.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                block = batch.iloc[at : at + 500]
                counts = [Counter(run.findall(text.encode().lower().decode())) for text in block["text"]]
                ids = [k for k, c in zip(block["doc_id"], counts, strict=True) for _ in c]
                if ids:
                    yield pd.DataFrame({"doc_id": ids, "word": [w for c in counts for w in c], "n": [n for c in counts for n in c.values()]})

    texts = docs.where("text is not null").select(F.col("doc_id").cast("string"), "text")
    return texts.mapInPandas(rows, "doc_id string, word string, n long")


def gram_order(words: DataFrame) -> dict[str, int]:
    """Place of the most frequent bigrams of ``words`` in the common order; a bigram not listed comes before them."""
    at = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = words.select(F.explode(F.transform(at, lambda k: F.substring("word", k, F.lit(2)))).alias("gram"))
    top = grams.groupBy("gram").count().orderBy(F.desc("count"), "gram").limit(ORDERED_GRAMS).collect()
    return {r["gram"]: len(top) - k for k, r in enumerate(top)}


def pivots(grams: list[tuple[int, int]], wanted: int = 2) -> tuple[int, ...]:
    """Positions of the rarest ``wanted`` bigrams that don't overlap, of (position, place in the order) by position.

    ``best[j][i]`` is the lowest sum of places, with the positions, for j of the first i bigrams.
    """
    none = (float("inf"), ())
    best = [[(0, ())] * (len(grams) + 1)] + [[none] * (len(grams) + 1) for _ in range(wanted)]
    for i, (position, place) in enumerate(grams, 1):
        apart = i - 2 if i > 1 and grams[i - 2][0] == position - 1 else i - 1
        for j in range(1, wanted + 1):
            cost, chosen = best[j - 1][apart]
            best[j][i] = min(best[j][i - 1], (cost + place, (*chosen, position)))
    return best[wanted][-1][1]


def _unchanged(letters: np.ndarray, at: np.ndarray, slack: np.ndarray) -> np.ndarray:
    """Hashes of what an edit behind the bigrams ``at`` leaves: all up to there, with either half of the rest.

    ``slack`` says how much longer the rest may be in the word whose halves are meant.
    """
    spans = SpanHashes(letters)
    rest = len(letters) - 2 - at[:, None]
    size = np.maximum(rest + slack, 0)
    first, last = np.minimum(size // 2, rest), np.minimum(size - size // 2, rest)
    begin = spans(np.zeros_like(at), at + 2)[:, None] * np.uint64(3)
    return np.concatenate((mix(begin + spans(at[:, None] + 2, first)), mix(begin - spans(len(letters) - last, last))))


def _entries(order: dict[str, int], own: bool):
    """Keys by which a word's pivots (``own``) or its whole prefix meet those of others, and where its prefix ends."""
    slack = np.array([0] if own else [-1, 0, 1])

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                block = batch.iloc[at : at + 1_000]
                keys, lasts = [], []
                for word in block["word"]:
                    places = [order.get(word[k : k + 2], 0) for k in range(len(word) - 1)]
                    lasts.append(sorted(places)[2])
                    prefix = [(k, place) for k, place in enumerate(places) if place <= lasts[-1]]
                    chosen = np.array(pivots(prefix) if own else [k for k, _ in prefix])
                    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
                    behind, before = _unchanged(letters, chosen, slack), ~_unchanged(letters[::-1], len(word) - 2 - chosen, slack)
                    keys.append(np.unique(np.concatenate((behind, before))).view(np.int64))
                sizes = [len(k) for k in keys]
                yield pd.DataFrame({"key": np.concatenate(keys), "word": np.repeat(block["id"].to_numpy(), sizes), "last": np.repeat(lasts, sizes)})

    return rows


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for both directions of every pair of ``words`` (word, n; each word once) one edit apart."""
    words = words.where(F.char_length("word") >= SHORTEST).select(F.xxhash64("word").alias("id"), "word", F.col("n").cast("long").alias("n"))
    order = gram_order(words)
    entries = lambda own: words.select("id", "word").mapInPandas(_entries(order, own), "key long, word long, last int")
    others = entries(False).select("key", F.col("word").alias("other"), F.col("last").alias("other_last"))
    met = entries(True).join(others, "key").where("last <= other_last and word != other")
    pairs = met.select(F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b")).distinct()
    side = lambda k: words.select(F.col("id").alias(k), F.struct("word", "n").alias(f"of_{k}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(F.levenshtein("of_a.word", "of_b.word", 1) == 1)
    ways = F.explode(F.array(F.struct(F.col("of_a").alias("x"), F.col("of_b").alias("y")), F.struct(F.col("of_b").alias("x"), F.col("of_a").alias("y"))))
    return both.select(ways.alias("way")).select("way.x.*", F.col("way.y.word").alias("near"), F.col("way.y.n").alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of ``forms`` (word, form): where following the forms ends.

    Every round doubles the steps taken. Forms are ever more frequent, so they never lead in a circle.
    """
    ways = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        ways = ways.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
        if ways.where("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The variants among ``words`` (word, n; counts of a word are summed): word, form, root, n, n_near, form_n.

    Only words of at least ``min_length`` characters and ``min_count`` occurrences take part.
    """
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form = F.when(F.col("best.near_n") >= ratio * F.col("n"), F.col("best"))
    found = counted.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("best"))
    found = found.select("word", "n", "n_near", F.col("best.near").alias("form"), F.col("best.near_n").alias("form_n")).checkpoint()
    ended = roots(found.where("form is not null").select("word", "form"))
    return found.join(ended, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
