"""Benchmark items that leaked into training documents, copied, edited or paraphrased.

A few words of an item in a row, also with one word between them left out, are a seed. The items' seeds are
looked up in every document and give passages that might hold an item, even where every third or fourth word
was replaced, added or dropped. Smith-Waterman alignment of the item with the passage then scores how much of it
is there. Only passages that hold too few of the item's words to reach the wanted score are not aligned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
MATCH, MISMATCH, GAP = 2, -1, -1
# Words of benchmark items that are looked up at once; larger benchmarks take several passes.
BLOCK_WORDS = 2_000_000
# Characters of text whose seeds are looked up together; a longer text is a block of its own.
BLOCK_CHARS = 250_000
# Alignments of equal passages that a task remembers.
REMEMBERED = 10_000


def leaked_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    seed_words: int = 4,
    min_score: float = 0.5,
) -> DataFrame:
    """The places where a document holds a benchmark item or an edited copy of one.

    Returns ``id``, ``item_id``, ``first_word`` and ``last_word`` (the matching region, as places in the
    document's sequence of words) and ``score``: the best local alignment as a share of the item's own,
    1 for a full copy. Every passage that shares a seed with an item and reaches ``min_score`` is returned.

    Words are compared without case and punctuation. Items of fewer than ``seed_words`` words can't be
    told from ordinary prose and match nothing; null texts hold nothing. Repeated documents and items
    are compared each by itself, and rows without an id keep the null.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).filter(F.col(text_col).isNotNull())
    listed = items.select(F.col(item_id_col).cast("long"), F.col(item_text_col).cast("string"))
    found = [_leaks(texts, block, seed_words, min_score) for block in _blocks(listed, seed_words)]
    empty = docs.sparkSession.createDataFrame([], "id long, item_id long, first_word long, last_word long, score double")
    return reduce(DataFrame.union, found, empty)


def words_of(text: str) -> list[str]:
    """The words of a text as they are compared."""
    return WORD.findall(text.lower())


def _blocks(items: DataFrame, seed_words: int) -> Iterator[list[tuple[int | None, list[str]]]]:
    """Ids and words of the items, in lists of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        words = words_of(text or "")
        if len(words) >= seed_words:
            block.append((item_id, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _leaks(texts: DataFrame, items: list[tuple[int | None, list[str]]], seed_words: int, min_score: float) -> DataFrame:
    schema = "id long, item_id long, first_word long, last_word long, score double"
    return texts.mapInArrow(_search(items, seed_words, min_score), schema)


def _search(items: list[tuple[int | None, list[str]]], n: int, min_score: float):
    """A function over Arrow batches of ids and texts that gives the passages that hold an item."""

    def run(batches):
        seeds = _ItemSeeds([words for _, words in items], n)
        sizes = [Counter(words) for _, words in items]
        known: dict[tuple[int, str], float] = {}

        def score(item: int, passage: list[str]) -> float:
            words, present = items[item][1], set(passage)
            # No alignment matches more words than the passage has.
            most = sum(count for word, count in sizes[item].items() if word in present) / len(words)
            if most < min_score:
                return most
            key = item, " ".join(passage)
            if key not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[key] = local_alignment(words, passage) / (MATCH * len(words))
            return known[key]

        for batch in batches:
            rows = []
            for docs, words, bounds in _word_blocks(zip(*(c.to_pylist() for c in batch.columns)), n):
                for doc, item, first, last in seeds.passages(words, bounds):
                    begin, end, length = bounds[doc], bounds[doc + 1] - n, len(items[item][1])
                    reached = score(item, words[max(begin, first - length) : min(end, last + 1 + length)])
                    if reached >= min_score:
                        rows.append((docs[doc], items[item][0], first - begin, last - begin, reached))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            columns = zip(*rows) if rows else [[] for _ in kinds]
            names = ["id", "item_id", "first_word", "last_word", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def _word_blocks(rows: Iterable[tuple[int | None, str]], n: int) -> Iterator[tuple[list, list[str], list[int]]]:
    """Ids, words and the place of each text's first word, for blocks of texts.

    Behind every text stand ``n`` empty words, which no seed contains, so none reaches into the next text.
    """
    docs, words, bounds, size = [], [], [0], 0
    for doc, text in rows:
        docs.append(doc)
        words += words_of(text)
        words += [""] * n
        bounds.append(len(words))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield docs, words, bounds
            docs, words, bounds, size = [], [], [0], 0
    if docs:
        yield docs, words, bounds


class _ItemSeeds:
    """The seeds of all items, sorted, with the items that hold each."""

    def __init__(self, items: list[list[str]], n: int):
        self.n = n
        self.lengths = np.array([len(words) for words in items])
        # Words outside the items, and the empty ones between texts, have the number 0.
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for words in items for w in words), 1)}
        flat = [w for words in items for w in [*words, *[""] * n]]
        holder = np.repeat(np.arange(len(items)), self.lengths + n)
        found = [(keys, holder[first]) for first, _, keys in self._seeds(flat)]
        keys, held = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((held, keys))
        keys, held = keys[order], held[order]
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (held[1:] != held[:-1]))
        self.held = held[fresh]
        self.keys, self.starts, self.counts = np.unique(keys[fresh], return_index=True, return_counts=True)

    def _seeds(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First place, last place and key of all seeds, for each way to leave out a word."""
        get = self.numbers.get
        numbers = np.array([get(w, 0) for w in words], dtype=np.uint64)
        ways = [range(self.n), *([k for k in range(self.n + 1) if k != out] for out in range(1, self.n))]
        for places in ways:
            count = max(0, len(numbers) - places[-1])
            first = np.flatnonzero(np.logical_and.reduce([numbers[k : k + count] > 0 for k in places]))
            keys = np.zeros(len(first), dtype=np.uint64)
            for k in places:
                keys = (keys ^ numbers[first + k]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(32)
            yield first, first + places[-1], keys

    def passages(self, words: list[str], bounds: list[int]) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, and the first and last place of the item's seeds there that are less than its length apart."""
        hits = []
        for first, last, keys in self._seeds(words):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[at] == keys
            hits.append((first[hit], last[hit], at[hit]))
        first, last, at = (np.concatenate(part) for part in zip(*hits))
        if not len(first):
            return
        # One row per seed and item that holds it.
        counts = self.counts[at]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        item = self.held[np.repeat(self.starts[at], counts) + within]
        first, last = np.repeat(first, counts), np.repeat(last, counts)
        order = np.lexsort((first, item))
        item, first, last = item[order], first[order], last[order]
        doc = np.searchsorted(bounds, first, side="right") - 1
        far = first[1:] - first[:-1] > self.lengths[item[1:]]
        begins = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | far))
        lasts = np.maximum.reduceat(last, begins)
        yield from zip(doc[begins].tolist(), item[begins].tolist(), first[begins].tolist(), lasts.tolist())


def local_alignment(a: list[str], b: list[str]) -> int:
    """Smith-Waterman score of the best matching regions of two word sequences."""
    codes = {w: i for i, w in enumerate(dict.fromkeys(a))}
    other = np.array([codes.get(w, -1) for w in b])
    steps = GAP * np.arange(len(b))
    above, best = np.zeros(len(b) + 1, dtype=np.int64), 0
    for word in a:
        row = above[:-1] + np.where(other == codes[word], MATCH, MISMATCH)
        row = np.maximum(np.maximum(row, above[1:] + GAP), 0)
        # A gap in the first sequence: the best cell to the left, less the distance to it.
        row = np.maximum.accumulate(row - steps) + steps
        above[1:] = row
        best = max(best, int(row.max()))
    return best
