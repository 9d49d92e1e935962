"""Repairs equal those of a search through all edits, for made-up conversations of odd turns."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from pyspark.sql import functions as F

from cardwatch.llm.conversation_repair import _audit, audit_repairs, repair, repair_conversations

ROLES = ["user", "assistant", "system", "", "tool", "unknown"]
TEXTS = ["Yes.", "No?", "half a", "", " \n", "Ok!", "é. \t", "...x"]


def _cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """Cost, letters and repaired turns by looking back from the end; turns are role, text and fault."""

    @lru_cache(None)
    def rest(i: int, last: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        due = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        if inserted < 2:
            ways.append(_join(5, "I", [f"{due}:"], rest(i, due[0], inserted + 1)))
        if i < len(turns):
            role, text, fault = turns[i]
            ways.append(_join(2, "D", [], rest(i + 1, last, 0)))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                ways.append(_join(more + 1, "R", [f"{due}:{text}"], rest(i + 1, due[0], 0)))
                if role[:1] == due[0] or (last == "" and role[:1] == "s"):
                    ways.append(_join(more, "K", [f"{role}:{text}"], rest(i + 1, role[0], 0)))
        return min(ways, default=(10**9, "", ()))

    return rest(0, "", 0)


def _join(cost, letter, turn, rest):
    return cost + rest[0], letter + rest[1], (*turn, *rest[2])


def _expected(turns: list[tuple]) -> tuple:
    """Turns are number, role and text."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        visible = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, letters, repaired = _cheapest([(r, x, f) for (_, r, x), f in zip(turns, faults)])
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, letters, hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def _made_up(rng: random.Random, longest: int) -> list[tuple]:
    roles = rng.choice([ROLES, ROLES[:2], ROLES[:3], ["assistant"]])
    turns = [(rng.choice([t, t, t + 1, None]), rng.choice([*roles, None]), rng.choice([*TEXTS, f"{t}.", f"{t}.", f"{t}", None])) for t in range(rng.randrange(1, longest))]
    return turns + turns[: rng.randrange(3)]


def test_equals_a_full_search():
    rng = random.Random(5)
    for _ in range(4000):
        turns = sorted(((t, r or "", x or "") for t, r, x in _made_up(rng, 12)), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
        seen, given = {}, []
        for t, r, x in turns:
            given.append((7, t, r, x, seen.setdefault((r, x), t) != t))
        edits = sorted(repair(iter(given)), key=lambda e: (e[1], e[4] != "I"))
        assert _audit(iter(edits))[1:] == _expected(turns), turns


def test_memory_does_not_grow_with_the_conversation():
    """A decided part leaves at once: the first edits come before the last turns are read."""
    read = []

    def turns():
        for n in range(100_000):
            read.append(n)
            yield 1, n, ("user", "assistant")[n % 2], f"{n}.", False

    edits = repair(turns())
    for _ in range(1000):
        next(edits)
    assert len(read) < 1100


def test_conversations(spark):
    rng = random.Random(6)
    rows = [(c, *turn, "clash") for c in [None, -1, *range(40)] for turn in _made_up(rng, 9)]
    rows += [(99, n, "user", "x" * 200_000 + str(n % 2), "clash") for n in range(30)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    ids = turns.select("conv_id").union(spark.createDataFrame([(500,)], "conv_id long"))
    got = {r.conversation: tuple(r)[1:7] + tuple(r)[7:] for r in audit_repairs(repair_conversations(turns.repartition(5)), ids).collect()}
    expected = {c: _expected([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got == expected | {500: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert audit_repairs(repair_conversations(turns.limit(0)), ids.filter(F.lit(False))).collect() == []
