r"""Chat conversations as training text that can be read back exactly.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
Role or text may themselves hold such control strings. So every rendered turn is parsed again and
compared with its source, and the parts that come back different are escaped until it is identical.

Escaping puts a backslash between ``<`` and ``|`` and keeps those that are there: ``<|`` becomes
``<\|`` and ``<\|`` becomes ``<\\|``. A line break in a role becomes ``<|nl|>``. The parser undoes both.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"

FORMATTED = "conversation long, position long, formatted string, loss_start long, loss_chars long"
DIGESTS = (
    "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    """Add one backslash to every ``<``, backslashes and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``; text without an escaped control string stays as it is."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, with the place and length of its text in there, in code points."""
    written_role, written_text = role, text
    while True:
        rendered = f"{OPEN}{written_role}\n{written_text}{CLOSE}\n"
        recovered = parse(rendered)
        if recovered == [(role, text)]:
            return rendered, len(OPEN) + len(written_role) + 1, len(written_text)
        if written_text == text and not _recovers(written_text, text):
            written_text = escape(text)
        else:
            written_role = escape(role).replace("\n", LINE_BREAK)


def _recovers(written: str, text: str) -> bool:
    """Whether a text written like this comes back, with a role that cannot be mistaken."""
    return parse(f"{OPEN}user\n{written}{CLOSE}\n") == [("user", text)]


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The roles and texts of formatted turns, or None if the text doesn't follow the grammar.

    Control strings may stand only where the grammar has them, so each text has one reading.
    """
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        end = formatted.find(CLOSE, line)
        if not formatted.startswith(OPEN, at) or line < 0 or end < 0:
            return None
        role, text = formatted[at + len(OPEN) : line], formatted[line + 1 : end]
        at = end + len(CLOSE) + 1
        if formatted[at - 1 : at] != "\n" or OPEN in text or OPEN in role or CLOSE in role:
            return None
        turns.append((unescape(role.replace(LINE_BREAK, "\n")), unescape(text)))
    return turns


def format_conversations(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Every turn as training text, in order, with the span of it that a model learns to write.

    Returns one row per input row: ``conversation``, ``position`` (from 0), ``formatted``, and
    ``loss_start`` and ``loss_chars``, the span of an assistant's text in ``formatted`` in code points
    (both null for other roles). The texts of a conversation, joined in order, are its training text.

    Turns are ordered by turn number, then role and text, nulls first. Null roles and texts count as
    empty. Repeated rows are turns of their own, and rows without a conversation form one. A
    conversation streams through its task turn by turn, however many turns it has.
    """
    ordered = (
        turns.select(
            F.col(conversation_col).cast("long").alias("conversation"),
            F.col(turn_col).alias("turn"),
            F.coalesce(role_col, F.lit("")).alias("role"),
            F.coalesce(text_col, F.lit("")).alias("text"),
        )
        .repartition("conversation")
        .sortWithinPartitions("conversation", "turn", "role", "text")
        .select("conversation", "role", "text")
    )

    def run(batches):
        current, position = object(), 0
        for batch in batches:
            rows = []
            for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                position = position + 1 if conversation == current else 0
                current = conversation
                formatted, start, length = render_turn(role, text)
                learned = (start, length) if role == "assistant" else (None, None)
                rows.append((conversation, position, formatted, *learned))
            yield _batch(rows, FORMATTED)

    return ordered.mapInArrow(run, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests per conversation, of what the formatted text is read back as.

    ``formatted`` is the direct result of ``format_conversations``: a conversation's turns are together
    and in order. ``turns_sha256`` covers role, line break, text and line break of each turn, and
    ``loss_sha256`` the assistants' texts as found by their spans.
    """

    def run(batches):
        current, n = object(), 0
        rows = []
        for batch in batches:
            for conversation, _, text, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if n and conversation != current:
                    rows.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    n = 0
                if not n:
                    current, turns, loss, loss_chars, chars = conversation, hashlib.sha256(), hashlib.sha256(), 0, 0
                n += 1
                chars += len(text)
                for role, said in parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                if start is not None:
                    learned = unescape(text[start : start + length])
                    loss_chars += len(learned)
                    loss.update(learned.encode())
            yield _batch(rows, DIGESTS)
            rows = []
        if n:
            yield _batch([(current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)], DIGESTS)

    return formatted.mapInArrow(run, DIGESTS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    kinds = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in fields])
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.types)], schema=kinds)
