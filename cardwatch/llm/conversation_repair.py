"""The cheapest edits that make conversations well-formed again.

A conversation should be an optional system turn and then turns of user and assistant in alternation.
Turns can be kept, given another role, deleted or inserted, each at a cost. For every role that the
repaired conversation may end with so far, the cheapest history of edits survives. The histories form a
tree; once all survivors go back to one edit, everything up to it is decided and leaves the task, so
only the turns whose repair still depends on later ones are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Any survivor can go on like any other for this much more at most (two insertions).
CATCH_UP = 2 * INSERT
SPACES = " \t\n\v\f\r"
# By the initial of the last role: the only role that may follow, but for a system turn at the start.
FOLLOWING = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}

EDITS = (
    "conversation long, position long, turn long, fault string, edit string, role string, text string, former_role string"
)
AUDITS = (
    "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def repair_conversations(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Every turn with its first fault and its edit, and the turns that were inserted.

    Faults: ``blank`` text, ``duplicate`` of the role and text of an earlier turn, and ``truncated`` text
    that doesn't end in a full stop, exclamation or question mark. Edits: K keeps a turn, R gives it the
    role user or assistant (1), D deletes it (2, a must for blank and duplicate turns) and I inserts an
    empty turn of one of the two (5). A truncated turn that stays costs 5 more. Roles count by their
    first letter. Of the cheapest edits of a conversation, those first in the alphabet are taken.

    Returns ``conversation``; ``position``, the turn's place among the given ones, from 0; ``turn``;
    ``fault``; ``edit``; ``role`` and ``text`` as repaired, null if deleted; and ``former_role``, null if
    inserted. An inserted turn has the position of the given turn that it precedes, or one past the last.

    Turns are ordered by turn number, then role and text, nulls first. Null roles and texts count as
    empty. Rows without a conversation form one. Conversations stream through their tasks.
    """
    said = turns.select(
        F.col(conversation_col).cast("long").alias("conversation"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    words = F.concat_ws(":", F.coalesce(F.col("conversation").cast("string"), F.lit("-")), F.length("role"), "role", "text")
    said = said.withColumn("said", F.sha2(words, 256)).withColumn("at", F.struct(F.col("turn").isNotNull(), "turn"))
    # Dealt anew, so that adaptive execution can split what one text has most rows of.
    first = said.groupBy("said").agg(F.min("at").alias("first")).repartition("first", "said")
    ordered = (
        said.join(first, "said")
        .select("conversation", "turn", "role", "text", (F.col("at") > F.col("first")).alias("repeated"))
        .repartition("conversation")
        .sortWithinPartitions("conversation", "turn", "role", "text")
    )

    def run(batches):
        for rows in _conversations(batches):
            yield from _batches(repair(rows), EDITS)

    return ordered.mapInArrow(run, EDITS)


def audit_repairs(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each different value of the only column of ``conversations``, also without turns.

    ``edits`` is the direct result of ``repair_conversations``. ``gaps`` counts the missing turn numbers
    between the first and the last, ``illegal`` the neighbouring turns whose roles may not follow each
    other. ``cost`` and ``audit`` are the edits' total and letters, and ``repaired_sha256`` is the digest
    of the repaired turns, each as role, colon and text, with line breaks between.
    """
    # Deletions leave their task before the edits around them are decided.
    ordered = edits.sortWithinPartitions("conversation", "position", F.col("edit") != "I")

    def run(batches):
        yield from _batches((_audit(rows) for rows in _conversations(batches)), AUDITS)

    audits = ordered.mapInArrow(run, AUDITS)
    name = conversations.columns[0]
    known = conversations.select(F.col(name).cast("long").alias("_of")).distinct()
    joined = known.join(audits, known["_of"].eqNullSafe(audits["conversation"]), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return joined.select(F.col("_of").alias("conversation"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)


class Step:
    """Edits of one turn in the tree of histories; ``after`` holds the steps that build on them."""

    __slots__ = ("before", "after", "rows")

    def __init__(self, before: Step | None, rows: list[tuple]):
        self.before, self.after, self.rows = before, [], rows
        if before:
            before.after.append(self)

    def release(self) -> None:
        """Remove the step, and those before it, as long as nothing refers to them."""
        step = self
        while not step.after and step.before:
            step.before.after.remove(step)
            step.before, step = None, step.before


def find_fault(text: str, repeated: bool) -> str | None:
    seen = text.rstrip(SPACES)
    return "blank" if not seen else "duplicate" if repeated else None if seen[-1] in ".!?" else "truncated"


def repair(turns: Iterable[tuple]) -> Iterator[tuple]:
    """The rows of ``repair_conversations`` for the turns of one conversation.

    A survivor is the cost, the rank among survivors in alphabetical order, and the last step, by the
    role it ends with. Survivors have edited the same turns, so none begins with all of another: what
    they append never changes their order, and the rank stands for comparing all their edits.
    """
    decided = Step(None, [])
    survivors = {"": (0, 0, decided)}
    position, previous = -1, None
    for position, (conversation, turn, role, text, repeated) in enumerate(turns):
        fault = find_fault(text, repeated or (turn, role, text) == previous)
        previous = turn, role, text
        given = conversation, position, turn, fault
        if fault in ("blank", "duplicate"):
            yield (*given, "D", None, None, role)
            continue
        best: dict[str, tuple] = {}
        for last, (cost, rank, step) in survivors.items():
            for state, paid, letters in _ways(last, role[:1], TRUNCATED * (fault is not None)):
                way = cost + paid, rank, letters, last, step
                if state not in best or way[:3] < best[state][:3]:
                    best[state] = way
        limit = min(way[0] for way in best.values()) + CATCH_UP
        ranked = sorted((way[1:3], state) for state, way in best.items() if way[0] <= limit)
        former, survivors = survivors, {}
        for rank, (_, state) in enumerate(ranked):
            cost, _, letters, last, step = best[state]
            rows = [(conversation, position, None, None, "I", FOLLOWING[last], "", None)] if letters[0] == "I" else []
            kept = {"K": (role, text), "R": (state, text), "D": (None, None)}[letters[-1]]
            survivors[state] = cost, rank, Step(step, [*rows, (*given, letters[-1], *kept, role)])
        for _, _, step in former.values():
            step.release()
        while len(decided.after) == 1:
            decided = decided.after[0]
            decided.before = None
            yield from decided.rows
    if position < 0:
        return
    missing = {"": [], "system": ["user", "assistant"], "user": ["assistant"], "assistant": []}
    last = min(survivors, key=lambda s: (survivors[s][0] + INSERT * len(missing[s]), survivors[s][1]))
    step, open_rows = survivors[last][2], []
    while step is not decided:
        open_rows.append(step.rows)
        step = step.before
    for rows in reversed(open_rows):
        yield from rows
    yield from ((conversation, position + 1 + k, None, None, "I", role, "", None) for k, role in enumerate(missing[last]))


def _ways(last: str, initial: str, more: int) -> Iterator[tuple[str, int, str]]:
    """What can be done with a turn after a role: the role that is then the last, the cost and the edits.

    Deletions come before insertions in the alphabet, so a turn is inserted only before one that stays.
    """
    yield last, DELETE, "D"
    if not last and initial == "s":
        yield "system", more, "K"
    for before, cost, letters in ((last, more, ""), (FOLLOWING[last], more + INSERT, "I")):
        role = FOLLOWING[before]
        yield (role, cost, letters + "K") if initial == role[0] else (role, cost + RELABEL, letters + "R")


def _audit(rows: Iterable[tuple]) -> tuple:
    counts, cost, letters, digest = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, [], None
    former, illegal, low, high, numbers = None, 0, None, None, 0
    for conversation, _, turn, fault, edit, role, text, was in rows:
        letters.append(edit)
        cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            if digest:
                digest.update(b"\n")
            digest = digest or hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        if edit == "I":
            continue
        if fault:
            counts[fault] += 1
        illegal += former is not None and former + was[:1] not in ("su", "ua", "au")
        former = was[:1]
        if turn is not None and turn != high:
            low, high, numbers = turn if low is None else low, turn, numbers + 1
    gaps = high - low + 1 - numbers if numbers else 0
    return conversation, gaps, *counts.values(), illegal, cost, "".join(letters), (digest or hashlib.sha256()).hexdigest()


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """The rows of each conversation in turn; each must be read to its end before the next."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    ahead = next(rows, None)

    def own():
        nonlocal ahead
        conversation = ahead[0]
        while ahead and ahead[0] == conversation:
            row, ahead = ahead, next(rows, None)
            yield row

    while ahead:
        yield own()


def _batches(rows: Iterable[tuple], schema: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    fields = [field.split() for field in schema.split(", ")]
    kinds = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in fields])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds.types)], schema=kinds)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds.types)], schema=kinds)
