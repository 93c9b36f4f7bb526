"""Conversations as training windows of bounded size.

Each turn is written between marks of its role, and strings in a text that look like marks are escaped,
so that the turns can be read back exactly. Tokens are counted per turn, and their running sum decides
where a window ends: always between two turns. A window that continues a conversation repeats its
system turn and as many of the last turns as fit into ``history`` tokens. Only assistant texts count
for the loss, each in the window where it is new; what is repeated is masked.

Turns come in order of ``turn``, then role and text; null turns come first. A null role or text is
empty. Repeated rows are turns of their own. A turn that doesn't fit is never cut: it gets a window
without history, which then exceeds the budget.

The turns of a conversation are read one by one from a sorted stream: only the current window is kept.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.token_counts import RANKS_FILE, encoding

BUDGET = 2_048
HISTORY = 512

#: What stands before and after the text of a turn, by role. Other roles are named in their marks.
MARKS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
_NAMED = ("[ROLE {}]", "[/ROLE]")

_CONTROL = r"/?(?:SYSTEM_PROMPT\]|INST\]|ROLE[ \]]|s>)"
_LIKE_MARK = re.compile(rf"([\[<]\\*)(?={_CONTROL})")
_ESCAPED = re.compile(rf"([\[<]\\*)\\(?={_CONTROL})")
_TURN = re.compile(
    r"\[SYSTEM_PROMPT\](?P<system>.*?)\[/SYSTEM_PROMPT\]|\[INST\](?P<user>.*?)\[/INST\]"
    r"|\[ROLE (?P<name>[^\]]*)\](?P<named>.*?)\[/ROLE\]|(?P<assistant>.*?)</s>",
    re.DOTALL,
)


def escape(text: str) -> str:
    """The text with a backslash in all that looks like a mark."""
    return _LIKE_MARK.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(window: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a window's text."""
    for turn in _TURN.finditer(window):
        role = turn.lastgroup
        yield (unquote(turn["name"]), unescape(turn["named"])) if role == "named" else (role, unescape(turn[role]))


@dataclass(frozen=True)
class Turn:
    """A formatted turn; ``start`` and ``end`` bound its text."""

    role: str
    formatted: str
    start: int
    end: int
    tokens: int

    @classmethod
    def of(cls, role: str, text: str, count) -> Turn:
        before, after = MARKS.get(role) or (_NAMED[0].format(quote(role, safe="")), _NAMED[1])
        body = escape(text)
        return cls(role, before + body + after, len(before), len(before) + len(body), count(before + body + after))


_WINDOW_DDL = "window int, text string, loss array<struct<start:int,end:int>>, n_repeated int, n_tokens long"
_WINDOW = [
    ("window", pa.int32()), ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("n_repeated", pa.int32()), ("n_tokens", pa.int64()),
]
_DIGEST_DDL = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for start in range(0, len(batch), 100) for row in batch.slice(start, 100).to_pylist())


def _in_batches(make: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], fields: list[tuple[str, pa.DataType]]):
    """``make``, with its rows gathered into record batches; conv_id keeps the type it comes with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field("conv_id"), *fields])
            rows = make(chain([first], batches))
            while block := list(islice(rows, 200)):
                yield pa.RecordBatch.from_pylist(block, schema)

    return run


def _window(number: int, repeated: list[Turn], new: list[Turn]) -> dict:
    """One window: its text, the spans under the loss, and how many of its turns repeat earlier ones."""
    loss, at = [], sum(len(t.formatted) for t in repeated)
    for turn in new:
        if turn.role == "assistant":
            loss.append({"start": at + turn.start, "end": at + turn.end})
        at += len(turn.formatted)
    turns = repeated + new
    return {"window": number, "text": "".join(t.formatted for t in turns), "loss": loss, "n_repeated": len(repeated), "n_tokens": sum(t.tokens for t in turns)}


def windows(turns: Iterator[Turn], budget: int, history: int) -> Iterator[dict]:
    """The windows of one conversation."""
    number, size = 0, 0
    system: list[Turn] = []
    repeated: list[Turn] = []
    new: list[Turn] = []
    for turn in turns:
        if new and size + turn.tokens > budget:
            yield _window(number, repeated, new)
            number += 1
            size = sum(t.tokens for t in system)
            spare = min(history, budget - turn.tokens - size)
            latest = (repeated + new)[len(system) :]
            first = len(latest)
            while first and latest[first - 1].tokens <= spare:
                first -= 1
                spare -= latest[first].tokens
                size += latest[first].tokens
            repeated, new = system + latest[first:], []
        if turn.role == "system" and not number and not new:
            system = [turn]
        new.append(turn)
        size += turn.tokens
    if new:
        yield _window(number, repeated, new)


def chat_windows(conversations: DataFrame, ranks: bytes, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) as windows: conv_id, window, text, loss, n_repeated, n_tokens.

    ``ranks`` is the content of a tokenizer's rank file. ``loss`` holds character spans of ``text``.
    The windows of a conversation come together and in order.
    """
    key = conversations.schema["conv_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        count = lambda text: len(encoding(ranks).encode_ordinary(text))
        for conv_id, turns in groupby(_rows(batches), lambda r: r["conv_id"]):
            for window in windows((Turn.of(r["role"], r["text"], count) for r in turns), budget, history):
                yield {"conv_id": conv_id, **window}

    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    turns = conversations.select("conv_id", "turn", text("role"), text("text"))
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return sorted_turns.mapInArrow(_in_batches(build, _WINDOW), f"conv_id {key}, {_WINDOW_DDL}")


def conversation_digests(made: DataFrame) -> DataFrame:
    """What the windows of ``chat_windows`` hold, read back from their text: a row per conversation.

    conv_id, n_turns, turns_sha256 (role and text of every turn, each with a line end), loss_chars and
    loss_sha256 (all text under the loss), formatted_chars.
    """
    key = made.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, parts in groupby(_rows(batches), lambda r: r["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for window in parts:
                for role, text in islice(read_turns(window["text"]), window["n_repeated"], None):
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in window["loss"]:
                    text = unescape(window["text"][span["start"] : span["end"]])
                    loss.update(text.encode())
                    loss_chars += len(text)
                formatted_chars += len(window["text"])
            yield {
                "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(),
                "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": formatted_chars,
            }

    return made.mapInArrow(_in_batches(read, _DIGEST), f"conv_id {key}, {_DIGEST_DDL}")


def formatted_conversations(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of all ``conversations`` as formatted; ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    ranks = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes()
    return conversation_digests(chat_windows(conversations, ranks))
