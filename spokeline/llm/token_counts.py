"""Token counts that follow edits without encoding a document anew.

A text is cut where a new pre-token is certain to start, into segments of a few hundred characters
whose token counts are the leaves of a sum tree. An edit re-encodes only the segments it touches and
their neighbours, and updates the sums above them, so a document with few edits costs little more
than one count. Counts equal those of encoding the edited text whole.

Null texts count as empty. Edits that overlap an earlier one, or that end before they start, are
ignored; spans beyond the end are clipped. Repeated rows get equal counts.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_CHARS = 400
RANKS_FILE = "byte_bpe_50k.tiktoken"

#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Personal data that is replaced before training: mail addresses and phone numbers.
PERSONAL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+|\+?\d[\d ()-]{7,}\d")

# A single space between two characters that aren't spaces always starts a pre-token.
_CUT = re.compile(r"(?<=\S) (?=\S)")

EDITS = "array<struct<start:int,end:int,text:string>>"


@lru_cache(maxsize=2)
def encoding(ranks: bytes):
    """The tokenizer of a rank file's content."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """The text in pieces of about ``size`` characters, cut only where a pre-token starts."""
    pieces, start = [], 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if not cut:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


class TokenTree:
    """Segments of a text with a binary tree of token sums; ``total`` is the text's token count."""

    def __init__(self, text: str, count) -> None:
        self._count = count
        self._texts = segments(text)
        self.encoded = len(self._texts)
        self._size = 1 << (len(self._texts) - 1).bit_length()
        self._sums = [0] * self._size + [count(x) for x in self._texts] + [0] * (self._size - len(self._texts))
        for k in range(self._size - 1, 0, -1):
            self._sums[k] = self._sums[2 * k] + self._sums[2 * k + 1]
        self._starts = [0]
        for x in self._texts:
            self._starts.append(self._starts[-1] + len(x))

    @property
    def total(self) -> int:
        return self._sums[1]

    def _set(self, leaf: int, text: str) -> None:
        self._texts[leaf] = text
        k = leaf + self._size
        self._sums[k] = self._count(text) if text else 0
        while k > 1:
            k //= 2
            self._sums[k] = self._sums[2 * k] + self._sums[2 * k + 1]

    def edit(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace spans of the original text, given as (start, end, new text).

        Segments between edits that lie close together are encoded together. A region reaches one
        segment beyond its edits, so that both of its borders are cuts of the original text.
        """
        end, regions = 0, []
        for start, stop, text in sorted(edits):
            stop = min(stop, self._starts[-1])
            if end <= start <= stop:
                first = max(0, self._leaf(start) - 1)
                last = min(len(self._texts) - 1, self._leaf(max(start, stop - 1)) + 1)
                if regions and first <= regions[-1][1]:
                    regions[-1][1] = max(last, regions[-1][1])
                    regions[-1][2].append((start, stop, text))
                else:
                    regions.append([first, last, [(start, stop, text)]])
                end = stop
        for first, last, inside in regions:
            base, old = self._starts[first], "".join(self._texts[first : last + 1])
            parts, at = [], 0
            for start, stop, text in inside:
                parts += [old[at : start - base], text]
                at = stop - base
            self._set(first, "".join([*parts, old[at:]]))
            for leaf in range(first + 1, last + 1):
                self._set(leaf, "")
            self.encoded += 1

    def _leaf(self, position: int) -> int:
        low, high = 0, len(self._texts) - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self._starts[middle] <= position else (low, middle - 1)
        return low


def edited_counts(docs: DataFrame, edits: str, ranks: bytes) -> DataFrame:
    """``docs`` with the token counts of ``text`` before and after the edits in column ``edits``.

    ``n_encoded`` is how many pieces were encoded for both counts. ``ranks`` is the content of a
    rank file (about 1 MB), sent along with the tasks so that executors need no copy of the file.
    The three counts replace columns of their names. An edit without a start or an end changes nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("n_tokens long, n_tokens_edited long, n_encoded long")
    def count(texts: pd.Series, changes: pd.Series) -> pd.DataFrame:
        encode = encoding(shared.value).encode_ordinary
        rows = []
        for text, spans in zip(texts, changes, strict=True):
            tree = TokenTree(text or "", lambda x: len(encode(x)))
            before = tree.total
            usable = [x for x in (spans if spans is not None else ()) if x is not None and pd.notna(x["start"]) and pd.notna(x["end"])]
            # Offsets arrive as floats where any of the column is null.
            tree.edit([(int(x["start"]), int(x["end"]), x["text"] or "") for x in usable])
            rows.append((before, tree.total, tree.encoded))
        return pd.DataFrame(rows, columns=["n_tokens", "n_tokens_edited", "n_encoded"])

    kept = [c for c in docs.columns if c not in ("n_tokens", "n_tokens_edited", "n_encoded")]
    return docs.withColumn("_counts", count("text", edits)).select(*kept, "_counts.*")


def personal_data_edits(text: str) -> Column:
    """An edit for each mail address or phone number in column ``text``, replacing it by a placeholder."""

    @F.pandas_udf(EDITS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [{"start": m.start(), "end": m.end(), "text": "<email>" if "@" in m[0] else "<phone>"} for m in PERSONAL.finditer(x or "")]
            for x in texts
        ])

    return find(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document as it is and with personal data masked.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    edited = docs.withColumn("edits", personal_data_edits("text"))
    return edited_counts(edited, "edits", ranks).select(
        "doc_id", "n_tokens", F.size("edits").alias("n_edits"), "n_tokens_edited", "n_encoded"
    )
