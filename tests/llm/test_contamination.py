"""Leaked benchmark items: planted copies and edits, alignment against a plain table."""

from __future__ import annotations

import random

from cardwatch.llm.contamination import leaked_items, local_alignment


def slow_alignment(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = max(0, table[i][j] + (2 if x == y else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
    return max(map(max, table))


def test_alignment_matches_plain_table():
    rng = random.Random(1)
    for _ in range(60):
        a, b = (rng.choices("abcd", k=rng.randrange(1, 15)) for _ in range(2))
        assert local_alignment(a, b) == slow_alignment(a, b)


def test_copies_and_edits_are_found(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    items = {i: [word() for _ in range(rng.choice([12, 40, 60]))] for i in range(20)}
    rows, planted = [], set()
    for doc in range(120):
        words = [word() for _ in range(rng.choice([50, 400]))]
        if doc % 4 == 0:
            item = rng.randrange(20)
            copy = [w if k % 9 else "edited" for k, w in enumerate(items[item])] if doc % 8 else items[item]
            at = rng.randrange(len(words))
            words[at:at] = copy
            planted.add((doc, item))
        rows.append((doc, " ".join(words).capitalize() + ".", "x"))
    rows += [(200, None, None), (201, "", ""), (None, " ".join(items[3]), "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item string")
    listed = [(i, " ".join(w).upper()) for i, w in items.items()] + [(90, None), (91, "the of"), (92, "")]
    found = leaked_items(docs, spark.createDataFrame(listed, "item_id long, text string")).collect()
    assert {(r.id, r.item_id) for r in found} == planted | {(None, 3)}
    assert all(r.score == 1 for r in found if r.id is not None and r.id % 8 == 0)


def test_edited_copy_beside_exact_copies(spark):
    item = [f"w{i}" for i in range(50)]
    edited = [w if i % 7 else "edited" for i, w in enumerate(item, 1)]
    texts = [item, edited, item[:27], *[edited] * 20]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.id for r in found} == set(range(len(texts)))


def test_densely_edited_copies(spark):
    item = [f"w{i}" for i in range(20)]
    fourth = [w if i % 4 else "edited" for i, w in enumerate(item, 1)]
    third = [w if i % 3 else "edited" for i, w in enumerate(item, 1)]
    added = [w for i, x in enumerate(item, 1) for w in ([x] if i % 3 else [x, "added"])]
    dropped = [w for i, w in enumerate(item, 1) if i % 4]
    # The end of one text and the beginning of the next don't make a copy.
    texts = [fourth, third, added, dropped, item[:7], item[7:14], item[14:], item * 3, [*item, *["x"] * 200_000, *item]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    found = leaked_items(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted(r.id for r in found) == [0, 1, 2, 3, 7, 8, 8]
    assert {(r.first_word, r.last_word) for r in found if r.id == 8} == {(0, 19), (200_020, 200_039)}


def test_same_leaks_as_aligning_everything(spark):
    rng = random.Random(5)
    items = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(19, 40))] for _ in range(12)]
    docs = []
    for item in items * 4:
        # Words are replaced with growing density, up to beyond the limit.
        copy = [w if rng.random() > len(docs) / 100 else f"new{rng.randrange(60)}" for w in item]
        docs.append([f"w{rng.randrange(60)}" for _ in range(20)] + copy + [f"x{rng.randrange(60)}" for _ in range(rng.randrange(30))])
    leaks = {
        (d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if slow_alignment(item, doc) >= len(item)
    }
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(ts)], f"{name} long, text string") for ts, name in ((docs, "doc_id"), (items, "item_id"))]
    assert {(r.id, r.item_id) for r in leaked_items(*tables).collect()} == leaks
    assert 20 < len(leaks) < 48


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert leaked_items(docs.limit(0), items).collect() == []
    assert leaked_items(docs, items.limit(0)).collect() == []
    assert len(leaked_items(docs.union(docs), items).collect()) == 2
