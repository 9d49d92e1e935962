"""Stupid-backoff scores against counts held in plain dictionaries."""

from __future__ import annotations

import cProfile
import math
import pstats
import random
from collections import Counter
from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pytest

from cardwatch.llm import backoff_scores


def slow_score(texts: list[str | None], at: int, order: int = 3) -> tuple[int, float]:
    split = [(t or "").encode().lower().split() for t in texts]
    rest = [w for i, w in enumerate(split) if i != at]
    counts = Counter(tuple(w[i : i + n]) for w in rest for n in range(1, order + 1) for i in range(len(w) - n + 1))
    size, score, words = max(1, sum(map(len, rest))), 0.0, split[at]
    for i in range(len(words)):
        longest = min(order, i + 1)
        for n in range(longest, 0, -1):
            gram = tuple(words[i + 1 - n : i + 1])
            if n == 1 or counts[gram]:
                below = counts[gram[:-1]] if n > 1 else size
                score += math.log(0.4 ** (longest - n) * (counts[gram] or 0.4) / below)
                break
    return len(words), score


@pytest.mark.parametrize(("batch", "order"), [(50, 3), (1 << 20, 3), (1 << 20, 2), (500, 5)])
def test_same_as_plain_counts(spark, monkeypatch, batch, order):
    monkeypatch.setattr(backoff_scores, "BATCH_BYTES", batch)
    rng = random.Random(batch)
    words = ["the", "The", "of", "a", *(f"w{i}" for i in range(60))]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(60)]
    texts += [None, "", " \n", texts[0], texts[0], "alone", "É é"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, gram int")
    got = {r.id: r for r in backoff_scores.backoff_scores(docs, order=order).collect()}
    assert len(got) == len(texts)
    for i in range(len(texts)):
        n, score = slow_score(texts, i, order)
        assert got[i].n_words == n and got[i].log_score == pytest.approx(score)
        assert got[i].mean_log_score == (pytest.approx(score / n) if n else None)


def test_single_and_missing_documents(spark):
    docs = spark.createDataFrame([(None, "one one two")], "doc_id long, text string")
    row = backoff_scores.backoff_scores(docs).first()
    assert row.id is None and row.log_score == pytest.approx(slow_score(["one one two"], 0)[1])
    assert backoff_scores.backoff_scores(docs.limit(0)).collect() == []


def test_short_documents_take_no_steps_of_their_own(monkeypatch):
    """A batch of a thousand documents is sorted and looked up at once."""
    monkeypatch.setattr(backoff_scores, "TaskContext", Mock(**{"get.return_value.partitionId.return_value": 0}))
    rows = pa.record_batch({"id": range(1000), "text": [b"one two three w%d" % (i % 90) for i in range(1000)]})
    batch = pa.Table.from_batches(backoff_scores._pack([rows], limit=1 << 20))
    totals = pa.Table.from_batches(backoff_scores._total(backoff_scores._count([rows], limit=1 << 20, parts=1, order=3)))
    with cProfile.Profile() as calls:
        scored = backoff_scores._score(batch, totals, order=3)
    assert scored.num_rows == 1000
    assert pstats.Stats(calls).total_calls < 20 * 1000


def test_counts_take_little_more_room_than_their_hashes_need(spark):
    """Of 64 bits, the part of the table tells 5.3, and the order of its 5,000 n-grams 10.8."""
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(200_000)))], "doc_id long, text string")
    count = partial(backoff_scores._count, limit=1 << 30, parts=40, order=1)
    rows = docs.selectExpr("doc_id", "cast(text as binary)").mapInArrow(count, "batch long, part long, grams binary")
    assert rows.selectExpr("sum(octet_length(grams))").first()[0] < 200_000 * 6.2
