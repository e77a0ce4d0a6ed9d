"""Chat transcripts rebuilt from event logs and formatted for training.

A log has one event per row: ``conversation``, ``message`` (its number in the conversation),
``seq`` (the order of events), ``kind``, ``role`` and ``text``. A ``delta`` appends its text
to the message, an ``edit`` replaces the message's text, and ``regenerate`` discards it, so
that the deltas after it form the new answer. Any event may name the role; the last name holds.

Logs are partitioned by conversation and folded in order, one message at a time, so a task
holds one message and never a whole conversation. The formatted text of a conversation is
its pieces in order, one piece for each message.

Defined results: null texts are empty, a null role is an empty role, and events of a null
conversation form one conversation of their own. Events with equal sequence numbers are taken
in the order of kind and text, so repeated rows give repeated effects. An empty log gives
no pieces. Other columns of the input are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that tokenizers of chat models may read as control tokens. Each starts with a
#: character that it has only there, so marked and unmarked strings never overlap.
CONTROL = (START, END, "<s>", "</s>", "[INST]", "[/INST]")
MARKED = regex.compile("|".join(rf"{regex.escape(c[0])}\\*{regex.escape(c[1:])}" for c in CONTROL))
LEARNED_ROLE = "assistant"

PIECES = "conversation long, message long, piece string, start long, loss_start long, loss_end long"
SUMMARY = (
    "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)
ROWS_PER_BATCH = 4096


def escape(text: str) -> str:
    """Puts a backslash after the first character of each control string."""
    return MARKED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return MARKED.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn's piece, and where its escaped text begins and ends in it."""
    head = f"{START}{escape(role.encode('unicode_escape').decode())}\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def read_turn(piece: str) -> tuple[str, str]:
    """The role and text of a piece."""
    role, _, body = piece.removeprefix(START).removesuffix(f"{END}\n").partition("\n")
    return unescape(role).encode().decode("unicode_escape"), unescape(body)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _fold(events: Iterator[tuple]) -> Iterator[tuple]:
    """Final messages of events sorted by conversation, message and sequence."""
    key, role, parts = None, "", []
    for conversation, message, kind, named, text in events:
        if key != (conversation, message):
            if key:
                yield *key, role, "".join(parts)
            key, role, parts = (conversation, message), "", []
        role = role if named is None else named
        if kind in ("edit", "regenerate"):
            parts = []
        if kind != "regenerate":
            parts.append(text or "")
    if key:
        yield *key, role, "".join(parts)


def format_conversations(events: DataFrame) -> DataFrame:
    """The formatted pieces of every conversation, one row for each final message.

    ``start`` is the piece's place in the conversation's formatted text; the loss covers
    that text from ``loss_start`` to ``loss_end`` (null for turns that aren't learned), in code points.
    """
    schema = pa.schema(
        [("conversation", pa.int64()), ("message", pa.int64()), ("piece", pa.string())]
        + [(n, pa.int64()) for n in ("start", "loss_start", "loss_end")]
    )

    def pieces(messages: Iterator[tuple]) -> Iterator[tuple]:
        at, current = 0, None
        for n, (conversation, message, role, text) in enumerate(messages):
            if n == 0 or conversation != current:
                at, current = 0, conversation
            piece, a, b = format_turn(role, text)
            span = (at + a, at + b) if role == LEARNED_ROLE else (None, None)
            yield conversation, message, piece, at, *span
            at += len(piece)

    ordered = (
        events.select("conversation", "message", "seq", "kind", "role", "text")
        .repartition("conversation")
        .sortWithinPartitions("conversation", "message", "seq", "kind", "text")
        .drop("seq")
    )
    return ordered.mapInArrow(lambda batches: _batches(pieces(_fold(_rows(batches))), schema), PIECES)


def summarize_formatted(pieces: DataFrame) -> DataFrame:
    """What the formatted text of each conversation says: its turns and its learned text.

    The digests are of role, newline, text, newline for every turn, and of the unescaped
    text under the loss.
    """
    schema = pa.schema(
        [("conversation", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
        + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, turns, learned, size = None, 0, 0, 0
        said, loss = hashlib.sha256(), hashlib.sha256()
        for conversation, piece, start, a, b in rows:
            if turns and conversation != current:
                yield current, turns, said.hexdigest(), learned, loss.hexdigest(), size
                turns, learned, size = 0, 0, 0
                said, loss = hashlib.sha256(), hashlib.sha256()
            current = conversation
            role, text = read_turn(piece)
            said.update(f"{role}\n{text}\n".encode())
            if a is not None:
                under = unescape(piece[a - start : b - start])
                loss.update(under.encode())
                learned += len(under)
            turns += 1
            size += len(piece)
        if turns:
            yield current, turns, said.hexdigest(), learned, loss.hexdigest(), size

    ordered = (
        pieces.select("conversation", "message", "piece", "start", "loss_start", "loss_end")
        .repartition("conversation")
        .sortWithinPartitions("conversation", "message")
        .drop("message")
    )
    return ordered.mapInArrow(lambda batches: _batches(read(_rows(batches)), schema), SUMMARY)
