"""The distributed hash tree equals one built in memory, for all sizes around those of blocks."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import manifest


def _h(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _proofs(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings before and after it by level."""
    at, proofs, level = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(level) > 1:
        for leaf, i in enumerate(at):
            run = level[i - i % 2 : i - i % 2 + 2]
            proofs[leaf].append((run[0], "") if i % 2 else ("", "".join(run[1:])))
        at, level = [i // 2 for i in at], [_h(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


def _expected(rows: list[tuple]) -> list[tuple]:
    """Rows are doc_id, source, lang, n_chars, text and today's n_chars."""
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for own in groups.values():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[:5])))
    built = {g: _proofs([_leaf(r[:5]) for r in groups[g]]) for g in names}
    root, above = _proofs([built[g][0] for g in names])
    out = []
    for g, upper in zip(names, above):
        for row, proof in zip(groups[g], built[g][1]):
            now = _leaf((*row[:3], row[5], row[4]))
            for before, after in [*proof, *upper]:
                now = _h(before, now, after)
            siblings = _h(*[x for pair in [*proof, *upper] for x in pair])
            out.append((row[0], _leaf(row[:5]), siblings, built[g][0], root, now, now == root))
    return out


@pytest.mark.parametrize("height", [1, 2, 12])
def test_equals_a_tree_in_memory(spark, height):
    rng = random.Random(height)
    sizes = {None: 5, "": 1, "a": 1, "é": 17, "z": 2, "en": 64 if height > 1 else 9}
    rows = []
    for lang, size in sizes.items():
        for i in range(size):
            chars = rng.choice([None, 0, 12])
            today = chars + 1 if chars is not None and i % 3 == 0 else chars
            rows.append((rng.randrange(1000), rng.choice([None, "", "web"]), lang, chars, rng.choice([None, "", "ü" * 50_000]), today))
    rows += [(None, None, None, None, None, None), rows[7], rows[7]]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, today long")
    got = manifest.audit_rows(docs.withColumn("digest", F.lit("clash")), present={"n_chars": "today"}, height=height)
    got = got.withColumn("path", F.sha2(F.translate("path", "|,", ""), 256))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, _expected(rows)))


def test_unchanged_single_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x")], "doc_id long, source string, lang string, n_chars long, text string")
    row = manifest.audit_rows(docs).first()
    assert row.verified and row.path == "" and row.leaf == row.subroot == row.root == _leaf((1, "a", "en", 1, "x"))
    assert manifest.audit_rows(docs.limit(0)).collect() == []
