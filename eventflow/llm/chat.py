"""Render chat turns as training text that reads back to exactly the same turns.

A rendered turn is ``### Assistant: text </turn>`` and a line break.  Texts may
hold such marks themselves.  Every turn is therefore parsed again after
rendering, and where the recovered turn differs from the source, the marks in
it are escaped with backslashes until both are identical.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = {"user": "User", "assistant": "Assistant", "system": "System"}
END = " </turn>\n"

_NAMES = {name: role for role, name in ROLES.items()}
_MARK = re.compile(r"(\\*)(###(?= \S*: )|</turn>)")
_HEAD = re.compile(r"### (User|Assistant|System|=\S*): ")


def _escape(text: str) -> str:
    """Put a backslash before each mark, after doubling those already there."""
    return _MARK.sub(lambda m: m[1] * 2 + "\\" + m[2], text + END[0])[:-1]


def render(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text begins and ends in it."""
    head = f"### {ROLES.get(role) or '=' + quote(role, safe='')}: "
    body = text
    while read_turn(head + body + END) != (role, text, len(head + body + END)):
        body = _escape(body)
    return head + body + END, len(head), len(head) + len(body)


def read_turn(rendered: str, at: int = 0) -> tuple[str, str, int] | None:
    """Parse the turn that begins at ``at``: role, text and where the next turn begins.

    An unescaped end mark ends the turn; an unescaped head inside a text breaks
    the grammar, for which the result is None.
    """
    head = _HEAD.match(rendered, at)
    if not head:
        return None
    pieces, last = [], head.end()
    for mark in _MARK.finditer(rendered, last):
        slashes = len(mark[1])
        if slashes % 2:
            pieces += [rendered[last:mark.start()], "\\" * (slashes // 2), mark[2]]
            last = mark.end()
        elif slashes or mark[2] != "</turn>" or not rendered.startswith(END, mark.start() - 1) \
                or mark.start() - 1 < head.end():
            return None
        else:
            text = "".join(pieces) + rendered[last:mark.start() - 1]
            name = head[1]
            return _NAMES.get(name) or unquote(name[1:]), text, mark.start() - 1 + len(END)
    return None


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = (batch.column(c).to_pylist() for c in ("role", "text"))
        turns = [render(r or "", t or "") for r, t in zip(roles, texts, strict=True)]
        learned = [r == "assistant" for r in roles]
        yield pa.record_batch({
            "conv_id": batch.column("conv_id").cast(pa.int64()), "turn": batch.column("turn").cast(pa.int64()),
            "formatted": pa.array([t[0] for t in turns], pa.string()),
            "loss_start": pa.array([t[1] if ok else 0 for t, ok in zip(turns, learned, strict=True)], pa.int32()),
            "loss_end": pa.array([t[2] if ok else 0 for t, ok in zip(turns, learned, strict=True)], pa.int32())})


def formatted(conversations: DataFrame) -> DataFrame:
    """Render every turn: conv_id, turn, formatted, and the span that training learns from.

    Reads conv_id, turn, role and text; null roles and texts count as empty.
    Joined in order of turn, a conversation's pieces are its training text.
    ``loss_start`` and ``loss_end`` enclose, in code points, the text of an
    assistant's turn and are equal for all others.
    """
    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        _rendered, "conv_id long, turn long, formatted string, loss_start int, loss_end int")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, state = None, None

    def row():
        turns, all_turns, loss_chars, loss, chars = state
        return {"conv_id": key[0], "n_turns": turns, "turns_sha256": all_turns.hexdigest(),
                "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    for batch in batches:
        done = []
        for conv, text, start, end in zip(*(batch.column(c).to_pylist() for c in
                                            ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
            if key != (conv,):
                if key:
                    done.append(row())
                key, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, said, _ = read_turn(text)
            state[0] += 1
            state[1].update(f"{role}\n{said}\n".encode())
            if end > start:
                learned = read_turn("### User: " + text[start:end] + END)[1]
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(text)
        yield pa.RecordBatch.from_pylist(done, schema)
    if key:
        yield pa.RecordBatch.from_pylist([row()], schema)


def read_back(turns: DataFrame) -> DataFrame:
    """Parse formatted turns again and sum up each conversation.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text and line
    break of every turn), loss_chars and loss_sha256 (the text that training
    learns from, unescaped) and formatted_chars.  Turns with equal numbers are
    taken in the order of their rendering, those without a number first.  Rows
    stream through a task in order; no conversation is held in memory.
    """
    return turns.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        _summed, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")
