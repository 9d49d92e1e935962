"""SimHash fingerprints and groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from cardwatch.llm import simhash


def slow_fingerprint(text: str | None) -> int:
    words = [w.lower() for w in (text or "").encode().split()]
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(fps: dict[int, int], distance: int) -> dict[int, int]:
    low = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= distance and low[b] > low[a]:
                    low[b], changed = low[a], True
    return low


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([60, 200, 300]))
        texts.append(" ".join(words))
        for _ in range(4):
            edited = list(words)
            edited[rng.randrange(len(edited))] = "changed"
            texts.append(" ".join(edited))
    texts += [None, "", "   \n", "One", "ONE", "one two\tthree", texts[0], "É" * 50, "a b c d"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = {r.id: (r.fp % 2**64, r.component) for r in simhash.near_duplicate_groups(docs).collect()}
    fps = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    groups = slow_groups(fps, 4)
    assert got == {i: (fps[i], groups[i]) for i in fps}


def test_long_text_in_blocks(monkeypatch):
    text = " ".join(random.Random(1).choices(["aa", "b", "Ccc", "dd dd"], k=900))
    monkeypatch.setattr(simhash, "TEXT_BLOCK", 7)
    assert simhash.fingerprint(text.encode(), 4) == slow_fingerprint(text)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, "other words stand here now"), (9, "a b c d e"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.id, r.component) for r in simhash.near_duplicate_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 7), (7, 7), (7, 7), (9, 7), (None, None)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).collect() == []


@pytest.mark.parametrize("distance", [1, 2, 3, 4, 5])
def test_links_connect_a_crowded_neighbourhood(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "RUN_LIMIT", 16)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fps = {rng.choice(centres) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    signed = np.array(sorted(fps), dtype=np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fp long"), distance).collect()
    parent = {f: f for f in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in links:
        parent[max(root(r.a), root(r.b))] = min(root(r.a), root(r.b))
    expected = slow_groups({f: f % 2**64 for f in signed}, distance)
    assert {f: root(f) for f in signed} == expected
