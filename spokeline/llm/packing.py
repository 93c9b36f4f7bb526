"""Packing of documents into training sequences of fixed length, without conflicts in a sequence.

Documents go, longest first, into the fullest open sequence that still has room for them and holds
neither another document of their source nor a copy of their text. Open sequences are ordered by
remaining room and carry bitmaps of the sources and duplicate clusters they hold; the search for the
tightest one moves on to more room until a compatible one is found, and opens a new sequence only if
there is none. A document longer than a sequence fills whole ones and packs its rest like others.

Documents are dealt by hash into shards of bounded size that are packed independently. Null texts
and texts without words take no room and are left out. A null source conflicts with nothing.
Repeated rows are packed each, into different sequences.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words per sequence; about 2,000 tokens.
CAPACITY = 1_024
SHARD_ROWS = 20_000
SOURCE_BITS = 64

PIECES = "sequence long, place int, doc_id long, first_word long, n_words long"


class OpenSequences:
    """Open sequences by remaining room, found per source without looking at those that hold it."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self._rooms: dict[int, dict[int, list[int]]] = defaultdict(dict)  # room -> sources held -> sequences
        self._free = [0] * (SOURCE_BITS + 1)  # per source, a bit for each room with a sequence that lacks it
        self.clusters: list[set[int]] = []

    def _refresh(self, room: int) -> None:
        held_by_all = (1 << (SOURCE_BITS + 1)) - 1
        for sources in self._rooms[room]:
            held_by_all &= sources
        bit = 1 << room
        for k in range(SOURCE_BITS + 1):
            lacking = bool(self._rooms[room]) and not held_by_all >> k & 1
            self._free[k] = self._free[k] | bit if lacking else self._free[k] & ~bit

    def _put(self, sequence: int, sources: int, room: int) -> None:
        if room:
            groups = self._rooms[room]
            if sources in groups:
                groups[sources].append(sequence)
            else:
                groups[sources] = [sequence]
                self._refresh(room)

    def place(self, size: int, source: int, cluster: int) -> int:
        """The sequence that takes a document of ``size`` words. ``source`` is a bit number; the last means none."""
        mask = 0 if source == SOURCE_BITS else 1 << source
        rooms = self._free[source] >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            rooms &= rooms - 1
            for sources, members in self._rooms[room].items():
                if sources & mask:
                    continue
                for at in range(len(members) - 1, -1, -1):
                    if cluster not in self.clusters[members[at]]:
                        sequence = members.pop(at)
                        if not members:
                            del self._rooms[room][sources]
                            self._refresh(room)
                        self.clusters[sequence].add(cluster)
                        self._put(sequence, sources | mask, room - size)
                        return sequence
        self.clusters.append({cluster})
        self._put(len(self.clusters) - 1, mask, self.capacity - size)
        return len(self.clusters) - 1


def pack_shard(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one shard (shard, doc_id, size, source, cluster); returns the pieces of its sequences."""
    shard = int(rows["shard"].iloc[0])
    open_, pieces, whole, places = OpenSequences(capacity), [], [], defaultdict(int)
    rows = rows.assign(rest=rows["size"] % capacity).sort_values(["rest", "doc_id"], ascending=[False, True])
    for doc_id, size, rest, source, cluster in rows[["doc_id", "size", "rest", "source", "cluster"]].itertuples(index=False):
        whole += [(doc_id, at, capacity) for at in range(0, size - rest, capacity)]
        if rest:
            sequence = open_.place(rest, source, cluster)
            pieces.append((sequence, places[sequence], doc_id, size - rest, rest))
            places[sequence] += 1
    n = len(open_.clusters)
    pieces += [(n + k, 0, *piece) for k, piece in enumerate(whole)]
    out = pd.DataFrame(pieces, columns=["sequence", "place", "doc_id", "first_word", "n_words"])
    out["sequence"] += shard << 32
    return out


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: sequence, place in it, doc_id, first_word, n_words.

    ``docs`` needs doc_id, text and source. Copies are recognised by the hash of their text.
    """
    sizes = docs.select(
        "doc_id",
        F.regexp_count("text", F.lit("[^ \\t-\\r]+")).cast("long").alias("size"),
        F.when(F.col("source").isNull(), SOURCE_BITS).otherwise(F.pmod(F.xxhash64("source"), F.lit(SOURCE_BITS))).cast("int").alias("source"),
        F.xxhash64("text").alias("cluster"),
    ).where("size > 0")
    shards = -(-docs.count() // SHARD_ROWS) or 1
    dealt = sizes.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(lambda rows: pack_shard(rows, capacity), PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 words."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"))
