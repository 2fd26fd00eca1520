"""Chats rebuilt from an event log, then rendered for training.

A chat service logs events, not messages: pieces of an answer as they stream, edits of a
message, and regenerations that throw an answer away.  Events are partitioned by
conversation and sorted by sequence number; one pass over each partition folds them into
final messages and renders a conversation when its last event is read.

Rendered, a message is ``<role>text</turn>`` and a line end.  Inside texts and roles the
backslash and both angle brackets are written as ``\\\\b``, ``\\\\l`` and ``\\\\g``, so nothing
that a user types can end a turn or open another one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_WRITTEN = {"\\": "\\b", "<": "\\l", ">": "\\g"}
_READ = {written: plain for plain, written in _WRITTEN.items()}
_SPECIAL = re.compile(r"[\\<>]")
_ESCAPE = re.compile(r"\\[blg]")
_TURN = re.compile(r"<([^<>]*)>([^<>]*)</turn>\n")
#: The role whose texts a model learns to write.
LEARNED = "assistant"
_OUT = pa.schema(
    [("conv_id", pa.int64()), ("formatted", pa.string()), ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
)


def escape(text: str) -> str:
    return _SPECIAL.sub(lambda m: _WRITTEN[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPE.sub(lambda m: _READ[m[0]], text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and where in it the learned texts stand (characters)."""
    parts, learned, at = [], [], 0
    for role, text in messages:
        head, body = f"<{escape(role)}>", escape(text)
        if role == LEARNED:
            learned.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts.append(f"{head}{body}</turn>\n")
        at += len(parts[-1])
    return "".join(parts), learned


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages that :func:`render` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Conversation:
    """Messages of one conversation while its events are read in order."""

    def __init__(self):
        self.messages: dict[int, tuple[str, list[str]]] = {}

    def apply(self, kind: str, message: int, role: str | None, text: str | None) -> None:
        """``delta`` adds to a message, opening it if need be; ``edit`` replaces its text;
        ``regenerate`` empties it, to be written anew; ``delete`` takes it away.  A null role
        or text is empty; the role is that of the event that opened the message."""
        role, pieces = self.messages.get(message, (role or "", []))
        if kind == "delete":
            self.messages.pop(message, None)
            return
        if kind != "delta":
            pieces = []
        if kind != "regenerate":
            pieces.append(text or "")
        self.messages[message] = (role, pieces)

    def final(self) -> list[tuple[str, str]]:
        return [(role, "".join(pieces)) for _, (role, pieces) in sorted(self.messages.items())]


def formatted_chats(events: DataFrame) -> DataFrame:
    """One row per conversation of the log ``events``: ``conv_id``, ``formatted`` and
    ``learned``, the character ranges of the assistant's texts.

    Events have ``conv_id``, ``seq``, ``kind`` (``delta``, ``edit``, ``regenerate``,
    ``delete``), ``message`` (its place in the conversation), ``role`` and ``text``.  Events
    of equal ``seq`` are applied in order of message, kind and text, so a rerun gives the
    same result.  Null conversation ids form one conversation; messages without a place
    come first.  A conversation whose messages are all deleted is an empty text.  A task
    holds the messages of one conversation at a time.
    """
    ordered = events.select("conv_id", "seq", "message", "kind", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "seq", "message", "kind", "role", "text").mapInArrow(
        _fold, "conv_id long, formatted string, learned array<struct<start: long, end: long>>"
    )


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[dict] = []
    current, chat, size = None, None, 0

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(done, schema=_OUT)

    def close() -> int:
        formatted, learned = render(chat.final())
        done.append({"conv_id": current, "formatted": formatted, "learned": learned})
        return len(formatted)

    for batch in batches:
        for conv_id, _, message, kind, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if chat is None or conv_id != current:
                size += close() if chat else 0
                current, chat = conv_id, Conversation()
            chat.apply(kind, -1 if message is None else message, role, text)
            if size > 8_000_000:
                yield rows()
                done, size = [], 0
    if chat:
        close()
    yield rows()
