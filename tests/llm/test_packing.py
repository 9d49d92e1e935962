"""Packed documents against whole encodings, and plans against their lower bound."""

from __future__ import annotations

import array
import os
import random
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from cardwatch.llm.pack_plan import plan
from cardwatch.llm.packing import pack_documents
from cardwatch.llm.token_ids import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_ids(text: str) -> list[int]:
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


def fewest(counts: dict[int, int], capacity: int) -> int:
    """A lower bound: pieces over half the capacity need sequences of their own, and shorter ones room."""
    best = 0
    for least in range(1, capacity // 2 + 2):
        alone = sum(c for n, c in counts.items() if n > capacity - least)
        halves = [(n, c) for n, c in counts.items() if capacity < 2 * n <= 2 * (capacity - least)]
        rest = sum(n * c for n, c in counts.items() if least <= n and 2 * n <= capacity)
        room = sum((capacity - n) * c for n, c in halves)
        best = max(best, alone + sum(c for _, c in halves) + max(0, -(-(rest - room) // capacity)))
    return best


ODD = [
    "", " ", "\n\n", "Plain words, here. And...", "É é ΣΑΣ ΟΔΟΣ İstanbul ǅ ß", "don't we're I'M x1y22 3.14",
    "tabs\tand\x0bfeeds\x1cseparators no-break wide", "<|endoftext|> a<|endoftext|>b <|end", "日本語 テスト。 混ぜmix",
    "emoji 😀😀 👩‍👩‍👧 ﬁ ligature", "a.b,c ., .. ,", "word." * 50, "́ combining first", "ª º ʰ Ⅷ ²",
]


@pytest.mark.parametrize("text", ODD)
def test_ids_by_word_equal_whole_encoding(text):
    ids = array.array("I", b"".join(WordEncoder(PATH)(text)))
    assert list(ids) == whole_ids(text)


@pytest.mark.parametrize("seed", range(6))
def test_plan_fills_sequences(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 16, 100, 2048])
    counts = {n: rng.randrange(1, 400) for n in range(1, capacity + 1) if rng.random() < 0.4 or n == capacity}
    content = defaultdict(list)
    placements = sorted(plan(counts, capacity))
    for p, following in zip(placements, [*placements[1:], None]):
        last = following.first if following and following.length == p.length else counts[p.length]
        for i in range(last - p.first):
            content[p.sequence + i // p.each].append((p.offset + i % p.each * p.length, p.length))
    assert sum(map(len, content.values())) == sum(counts.values())
    for pieces in content.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    bound = fewest(counts, capacity)
    assert bound <= len(content) <= 1.06 * bound + 1


def test_plan_of_a_text_corpus_wastes_next_to_nothing():
    counts = {n: 40_000 // (n + 50) + n % 2 for n in range(1, 2048)} | {2048: 9_000}
    last = max(p.sequence for p in plan(counts, 2048))
    assert last < 1.002 * sum(n * c for n, c in counts.items()) / 2048


def test_documents_are_packed_whole(spark):
    rng = random.Random(2)
    texts = [None, "", *ODD, *(" ".join(rng.choices(["one", "Zwei,", "três.", "quatre\n"], k=rng.randrange(200))) for _ in range(60))]
    docs = spark.createDataFrame([(i % 70, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(docs.repartition(5), capacity=32).collect()
    expected = defaultdict(int)
    for i, text in enumerate(texts):
        ids = [*whole_ids(text), 0]
        for start in range(0, len(ids), 32):
            part = ids[start : start + 32]
            expected[i % 70, start // 32, start, len(part), zlib.crc32(array.array("I", part).tobytes())] += 1
    got = defaultdict(int)
    sequences = defaultdict(list)
    for r in rows:
        got[r.id, r.piece, r.start, r.length, r.ids_crc32] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert got == expected
    for pieces in sequences.values():
        ends = [a + b for a, b in sorted(pieces)]
        assert [0, *ends[:-1]] == [a for a, _ in sorted(pieces)] and ends[-1] <= 32


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
