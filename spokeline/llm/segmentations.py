"""N-best segmentation of texts into the pieces of a SentencePiece model, and decoding.

All ways to build a text from pieces form a lattice. A forward Viterbi pass finds the best score up
to every position; a backward A* search from the end uses these scores as its estimate of what is
still to come. As the estimate is exact, each path it completes is the next best one. No piece of
the model spans the start of a word or a line break, so words are searched on their own, once per
distinct word, and their alternatives are merged into those of the text. The forward pass takes many
words at once.

The score of a segmentation is the sum of its pieces' scores. Characters without a piece are spelled
in bytes. Null and empty texts have one segmentation, without pieces. Texts with fewer ways than asked
return those they have. Repeated rows get equal results.
"""

from __future__ import annotations

import bisect
import heapq
import itertools
import os
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
BEST = 3
MAX_CACHED_WORDS = 300_000
MAX_ARRAY_WORD = 32
WORDS_AT_ONCE = 20_000

#: Words whose few best segmentations are kept.
MAX_CACHED_WAYS = 20_000

_SPACE = "▁"

Segmentation = tuple[float, tuple[int, ...]]


def split_words(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of all texts, the place of every word among them, and where each text's words end.

    A word starts with its blank. A line break is a word of its own.
    """
    marked = [f" {text}".replace(_SPACE, " ").encode("utf-8", "replace") if text else b"" for text in texts]
    data = b"".join(marked)
    letters = np.frombuffer(data, np.uint8)
    breaks = letters == ord("\n")
    begins = breaks | (letters == ord(" "))
    begins[1:] |= breaks[:-1]
    starts = np.flatnonzero(begins)
    offsets = np.append(starts, len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    distinct = pc.replace_substring(words.dictionary, " ", _SPACE).to_numpy(zero_copy_only=False)
    return distinct.tolist(), words.indices.to_numpy(), np.searchsorted(starts, np.cumsum(list(map(len, marked))))


class Pieces:
    """The pieces of a model with their scores, and the best segmentations of words seen lately."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.names = [source.id_to_piece(k) for k in ids]
        plain = [k for k in ids if not (source.is_control(k) or source.is_unknown(k) or source.is_byte(k) or source.is_unused(k))]
        self.bytes = {int(self.names[k][3:5], 16): k for k in ids if source.is_byte(k)}
        self.spelled = [name.encode() for name in self.names]
        for byte, k in self.bytes.items():
            self.spelled[k] = bytes([byte])
        self._byte_ids = np.array([self.bytes[b] for b in range(256)])
        # Pieces scored out of use (runs of blanks) would never be on a best path.
        self.scored = {self.names[k]: (k, source.get_score(k)) for k in plain if source.get_score(k) > -1e8}
        self.byte_score = min(s for _, s in self.scored.values()) - 10
        # Every beginning of a piece; those that are no piece themselves map to None.
        self._begun = {name[:n]: None for name in self.scored for n in range(1, len(name))} | self.scored
        self._forget()
        # The same beginnings as numbered nodes of a tree (0: nothing yet), each found by parent and character.
        number = {name: k for k, name in enumerate(self._begun, 1)}
        steps = np.array([number.get(name[:-1], 0) << 21 | ord(name[-1]) for name in number])
        order = np.argsort(steps)
        self._steps, self._nodes = np.append(steps[order], -1), np.append(order + 1, 0)
        self._depth = np.array([0, *map(len, number)])
        self._piece = np.array([-1, *(x[0] if x else -1 for x in self._begun.values())])
        self._score = np.array([0.0, *(x[1] if x else 0.0 for x in self._begun.values())])
        # Nodes of single characters, found by character, and whether any longer beginning follows a node.
        self._single = np.zeros(sys.maxunicode + 1, np.int32)
        self._single[[ord(name) for name in number if len(name) == 1]] = [k for name, k in number.items() if len(name) == 1]
        self._goes_on = np.zeros(len(number) + 1, bool)
        self._goes_on[steps >> 21] = True
        self._goes_on[0] = False
        self._cached_ways = lru_cache(MAX_CACHED_WAYS)(self.ways)

    def _forget(self) -> None:
        # Number of each word seen; by number: best score, loss by the second choice, and where its ids end.
        self._seen: dict[str, int] = {}
        self._words: list[str] = []
        self._best, self._loss, self._end, self._ids = np.empty(0), np.empty(0), np.zeros(1, np.int64), np.empty(0, np.int32)

    def _keep(self, words: list[str], best: np.ndarray, loss: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self._seen.update(zip(words, itertools.count(len(self._seen))))
        self._words += words
        self._best, self._loss = np.append(self._best, best), np.append(self._loss, loss)
        self._end = np.append(self._end, self._end[-1] + np.cumsum(sizes))
        self._ids = np.append(self._ids, ids.astype(np.int32))

    def _lattice(self, word: str) -> tuple[list[float], list[list[tuple[int, float, tuple[int, ...]]]]]:
        """The best score up to every position, and the pieces (start, score, ids) that end there."""
        n, begun = len(word), self._begun
        upto, into = [0.0] + [-1e300] * n, [[] for _ in range(n + 1)]
        for i in range(n):
            here = upto[i]
            for j in range(i + 1, n + 1):
                piece = begun.get(word[i:j], 0)
                if piece:
                    into[j].append((i, piece[1], (piece[0],)))
                    if here + piece[1] > upto[j]:
                        upto[j] = here + piece[1]
                elif piece == 0:
                    break
            if word[i] not in self.scored:
                spelled = tuple(self.bytes[b] for b in word[i].encode("utf-8", "replace"))
                into[i + 1].append((i, self.byte_score * len(spelled), spelled))
                upto[i + 1] = max(upto[i + 1], here + self.byte_score * len(spelled))
        return upto, into

    def ways(self, word: str, count: int) -> list[Segmentation]:
        """Up to ``count`` segmentations (score, ids) of a word, the best first."""
        upto, into = self._lattice(word)
        # Entries: minus the best score a path can reach, position, a number against ties, score so
        # far, and the pieces so far as a chain (ids, later pieces), which paths share.
        entries = itertools.count()
        queue, found = [(-upto[-1], len(word), next(entries), 0.0, None)], []
        while queue and len(found) < count:
            total, at, _, done, chain = heapq.heappop(queue)
            if at:
                for start, score, ids in into[at]:
                    heapq.heappush(queue, (-(upto[start] + score + done), start, next(entries), score + done, (ids, chain)))
                continue
            pieces = []
            while chain:
                pieces.extend(chain[0])
                chain = chain[1]
            found.append((-total, tuple(pieces)))
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Keep score and ids of each word's best segmentation, and by how much the second best scores less."""
        if len(self._seen) >= MAX_CACHED_WORDS:
            self._forget()
        new = sorted(set(words) - self._seen.keys(), key=len, reverse=True)
        # Arrays are as wide as their longest word, so long words are searched singly.
        n_long = bisect.bisect_left(new, -MAX_ARRAY_WORD, key=lambda w: -len(w))
        for at in range(n_long, len(new), WORDS_AT_ONCE):
            self._learn_together(new[at : at + WORDS_AT_ONCE])
        for word in new[:n_long]:
            best, *second = self.ways(word, 2)
            loss = best[0] - second[0][0] if second else 1e300
            self._keep([word], np.array([best[0]]), np.array([loss]), np.array([len(best[1])]), np.array(best[1]))

    def _learn_together(self, words: list[str]) -> None:
        """The forward pass over many words, longest first, with the two best scores up to every position."""
        letters = np.array(words).view(np.uint32).reshape(len(words), -1).T.astype(np.int64)
        in_bytes = self.byte_score * (1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))
        lengths = np.array(list(map(len, words)))
        longer = [int(np.count_nonzero(lengths > i)) for i in range(len(letters))]
        shape = (len(letters) + 1, len(words))
        # The node of the last piece on the best path; 0 is a character spelled in bytes.
        first, second, last = np.full(shape, -1e300), np.full(shape, -1e300), np.zeros(shape, np.int64)
        first[0] = 0.0
        for i in range(len(letters)):
            rows, nodes = np.arange(longer[i]), np.zeros(longer[i], np.int64)
            for j in range(i, len(letters)):
                n_rows = np.searchsorted(rows, longer[j])
                rows = rows[:n_rows]
                if j == i:
                    nodes = self._single[letters[j, rows]]
                else:
                    wanted = nodes[:n_rows].astype(np.int64) << 21 | letters[j, rows]
                    at = np.searchsorted(self._steps[:-1], wanted)
                    found = self._steps[at] == wanted
                    rows, nodes = rows[found], self._nodes[at[found]]
                ends = self._piece[nodes] >= 0
                if j == i:
                    into, node = rows, np.where(ends, nodes, 0)
                    score = np.where(ends, self._score[nodes], in_bytes[i, rows])
                else:
                    into, node = rows[ends], nodes[ends]
                    score = self._score[node]
                best, next_best = first[i, into] + score, second[i, into] + score
                old, old_next = first[j + 1, into], second[j + 1, into]
                better = best > old
                first[j + 1, into] = np.where(better, best, old)
                second[j + 1, into] = np.where(better, np.maximum(old, next_best), np.maximum(best, old_next))
                last[j + 1, into[better]] = node[better]
                goes_on = self._goes_on[nodes]
                rows, nodes = rows[goes_on], nodes[goes_on]
                if not rows.size:
                    break
        every, at, back = np.arange(len(words)), lengths, []
        while at.any():
            node = last[at, every]
            # Ids from 0; -1 before the first piece; characters to spell in bytes from -2 down.
            back.append(np.where(node > 0, self._piece[node], np.where(at > 0, -2 - letters[at - 1, every], -1)))
            at = np.maximum(at - np.maximum(self._depth[node], 1), 0)
        ids = np.array(back[::-1]).T
        word, ids = np.nonzero(ids != -1)[0], ids[ids != -1]
        codes = -2 - ids
        sizes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        ids = np.repeat(ids, sizes)
        spelled = "".join(map(chr, codes[codes >= 0].tolist())).encode()
        ids[ids < 0] = self._byte_ids[np.frombuffer(spelled, np.uint8)]
        best = first[lengths, every]
        self._keep(words, best, best - second[lengths, every], np.bincount(word, sizes).astype(np.int64), ids)

    def texts(self, texts: list[str | None], count: int) -> list[list[tuple[float, np.ndarray]]]:
        """Up to ``count`` segmentations (score, ids) of each whole text, the best first."""
        distinct, places, upto = split_words(texts)
        self.learn(distinct)
        words = np.fromiter(map(self._seen.__getitem__, distinct), np.int64, len(distinct))[places]
        sizes = self._end[words + 1] - self._end[words]
        ends = np.append(0, np.cumsum(sizes))
        ids = self._ids[np.repeat(self._end[words] - ends[:-1], sizes) + np.arange(ends[-1])]
        found, at = [], 0
        for end in upto.tolist():
            part = slice(at, at := end)
            found.append(self._merge(words[part], ends[part.start : at + 1] - ends[part.start], ids[ends[part.start] : ends[at]], count))
        return found

    def _merge(self, words: np.ndarray, ends: np.ndarray, ids: np.ndarray, count: int) -> list[tuple[float, np.ndarray]]:
        """The best segmentations of a text, given the numbers of its words and the ids of its best one."""
        # Only the words that lose least by their second choice can differ in the best few texts.
        losses = self._loss[words]
        loose = np.argpartition(losses, count - 2)[: count - 1] if len(words) >= count > 1 else np.arange(len(words) if count > 1 else 0)
        merged: list[tuple[float, dict[int, tuple[int, ...]]]] = [(0.0, {})]
        for k in sorted(loose[losses[loose] < 1e200].tolist()):
            options = self._cached_ways(self._words[words[k]], count)
            merged = heapq.nsmallest(
                count,
                [(loss + options[0][0] - score, {**taken, k: way}) for loss, taken in merged for score, way in options],
                key=lambda x: x[0],
            )
        total, found = float(self._best[words].sum()), []
        for loss, taken in merged:
            parts, done = [], 0
            for k, way in taken.items():
                parts += ids[done : ends[k]], np.array(way, np.int32)
                done = ends[k + 1]
            found.append((total - loss, np.concatenate([*parts, ids[done:]])))
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the pieces spell."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace").replace(_SPACE, " ")[1:]


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    return Pieces(model)


def segment_texts(docs: DataFrame, model: bytes, best: int = BEST) -> DataFrame:
    """(doc_id, segmentations, round_trip): the ``best`` segmentations of each text, best first.

    ``round_trip`` tells whether the best one decodes to the text. ``model`` is the content of a
    model file (below 1 MB), sent along with the tasks so that executors need no copy of the file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                ids, texts = batch.column(0).slice(at, 500), batch.column(1).slice(at, 500).to_pylist()
                found = pieces.texts(texts, best)
                ways = [way for of_text in found for way in of_text]
                offsets = lambda parts: pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())
                flat = np.concatenate([way[1] for way in ways])
                lists = pa.ListArray.from_arrays(offsets([way[1] for way in ways]), pa.array(flat))
                structs = pa.StructArray.from_arrays([pa.array([float(way[0]) for way in ways]), lists], ["score", "pieces"])
                equal = [pieces.decode(of_text[0][1].tolist()) == (x or "") for of_text, x in zip(found, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.ListArray.from_arrays(offsets(found), structs), pa.array(equal)], ["doc_id", "segmentations", "round_trip"]
                )

    schema = "doc_id long, segmentations array<struct<score:double,pieces:array<int>>>, round_trip boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segment, schema)


def document_segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The three best segmentations of every document.

    ``tokenizer_dir`` holds the model file; it defaults to the environment variable TOKENIZER_DIR.
    """
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()
    return segment_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
