"""How predictable every document is from the words of all others, by stupid-backoff scores.

The n-grams of all documents are counted in tables partitioned by their hash, and joined back to the
n-grams of each document. A document's own n-grams are taken off the counts, so its score is what the
rest of the corpus says about it.

Documents travel in batches. An n-gram leaves its batch once, with its count there, however often it
occurs; so no n-gram is hot, not even the commonest. The totals come back packed, in the order of the
batch's own n-grams. N-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.sinks.staging import stage

BACKOFF = 0.4
BATCH_BYTES = 8 << 20
# Parts of the count table per shuffle partition; a task holds one part at a time.
PARTS = 8
MIX = np.uint64(0x9E3779B97F4A7C15)

BATCHES_DDL = "batch long, ids array<long>, sizes array<long>, texts binary"
SUMS_DDL = "id long, n_words long, by_counts double, by_size long"


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3) -> DataFrame:
    """The log-probability score of every document under the n-grams of all other documents.

    A word scores count(n-gram that ends in it) / count(the n-gram without it), for the longest n-gram of
    up to ``order`` words that another document has, times 0.4 for every longer one that its place allows.
    A single word scores count(word) / all words; one that no other document has counts as 0.4. Words are
    separated by ASCII white space, and A-Z count as a-z.

    Returns one row per input row: ``id``, ``n_words``, ``log_score`` (the sum of the natural logarithms)
    and ``mean_log_score``, which is null for texts without words. Null texts count as empty. Repeated
    rows are documents of their own, and so are rows without an id.

    ``docs`` is read twice and must come in the same order both times, as files do.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    batches = texts.mapInArrow(partial(_pack, limit=BATCH_BYTES), BATCHES_DDL)
    parts = PARTS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Made from the texts again instead of reading ``batches``, which would take a second Python worker for each task.
    counts = texts.mapInArrow(partial(_count, limit=BATCH_BYTES, parts=parts, order=order), "batch long, part long, grams binary")
    counts = counts.repartition("part").sortWithinPartitions("part")
    totals = counts.mapInArrow(_total, "batch long, part long, totals binary")
    score = partial(_score, order=order)
    scored = batches.groupBy("batch").cogroup(totals.groupBy("batch")).applyInArrow(score, SUMS_DDL)
    sums = stage(scored, "backoff-sums")
    words = sums.agg(F.sum("n_words")).first()[0] or 0
    others = F.greatest(F.lit(words) - F.col("n_words"), F.lit(1))
    log_score = F.col("by_counts") - F.col("by_size") * F.log(others)
    mean = F.when(F.col("n_words") > 0, log_score / F.col("n_words"))
    return sums.select("id", "n_words", log_score.alias("log_score"), mean.alias("mean_log_score"))


def _batches(batches, limit: int) -> Iterator[tuple[int, list, list[int], bytes]]:
    """Name, ids, sizes and joined texts of batches of about ``limit`` bytes.

    The name is a hash of a batch's place and of what it holds.
    """
    ids, texts, size, place = [], [], 0, [TaskContext.get().partitionId(), 0]

    def joined():
        whole, sizes = b"".join(texts), [len(t) for t in texts]
        return xxhash.xxh64_intdigest(whole + repr((ids, sizes, place)).encode()) - (1 << 63), ids, sizes, whole

    for batch in batches:
        for doc, text in zip(*batch.columns):
            ids.append(doc.as_py())
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= limit:
                yield joined()
                ids, texts, size, place[1] = [], [], 0, place[1] + 1
    if ids:
        yield joined()


def _pack(batches, limit: int):
    """Batches as rows, with their texts compressed."""
    kinds = [("batch", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("texts", pa.binary())]
    for name, ids, sizes, texts in _batches(batches, limit):
        row = {"batch": name, "ids": ids, "sizes": sizes, "texts": zstandard.compress(texts, 3)}
        yield pa.RecordBatch.from_pylist([row], schema=pa.schema(kinds))


def _words(sizes: list[int], texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all documents, and how many words each document has."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    ends = np.cumsum(sizes).tolist()
    split = (texts[end - size : end].lower().split() for size, end in zip(sizes, ends))
    found = [np.fromiter(map(numbers.__getitem__, words), np.int64) for words in split]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
    return hashes[np.concatenate(found)], np.array([len(f) for f in found])


def _places(sizes: np.ndarray) -> np.ndarray:
    """The place of every word in its own document, from 0."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _grams(words: np.ndarray, places: np.ndarray, order: int) -> list[np.ndarray]:
    """Signed hashes of the n-grams of one word, two words and so on, each in the order of the text."""
    hashes, found = words, [words.view(np.int64)]
    for n in range(1, order):
        shorter = hashes[:-1]
        mixed = (shorter ^ (shorter >> np.uint64(29))) * MIX + words[n:]
        hashes = (mixed ^ (mixed >> np.uint64(32))) * MIX
        found.append(hashes[places[n:] >= n].view(np.int64))
    return found


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _count(batches, limit: int, parts: int, order: int):
    """The n-grams of each batch with their counts there, packed for each part of the table.

    A part is a range of hashes, so ascending n-grams are in the order of their parts.
    """
    limits = np.array([(part << 64) // parts - (1 << 63) for part in range(parts)], dtype=np.int64)
    for name, _, sizes, texts in _batches(batches, limit):
        words, n_words = _words(sizes, texts)
        grams, counts = np.unique(np.concatenate(_grams(words, _places(n_words), order)), return_counts=True)
        edges = np.append(np.searchsorted(grams, limits), len(grams))
        filled = np.flatnonzero(np.diff(edges))
        packed = [_pack_counts(grams[a:b], counts[a:b]) for a, b in zip(edges[filled], edges[filled + 1])]
        columns = [pa.array(np.full(len(packed), name)), pa.array(filled), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["batch", "part", "grams"])


def _pack_counts(grams: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending n-grams as the steps between them, and their counts."""
    return _compress(np.stack([np.diff(grams, prepend=np.int64(0)), counts]))


def _unpack_counts(packed: bytes) -> np.ndarray:
    """N-grams and counts as two rows."""
    steps, counts = _decompress(packed, 2)
    return np.stack([np.cumsum(steps), counts])


def _compress(rows: np.ndarray) -> bytes:
    """Rows of numbers, with a row's bytes of equal weight side by side.

    Each weight is a block with a code of its own, since high bytes are mostly alike and low ones are not.
    """
    weights = rows.view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1).reshape(len(rows) * 8, -1)
    writer = zstandard.ZstdCompressor(1).compressobj(size=weights.size)
    blocks = [writer.compress(w.tobytes()) + writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) for w in weights]
    return b"".join([*blocks, writer.flush()])


def _decompress(packed: bytes, rows: int) -> np.ndarray:
    weights = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(rows, 8, -1)
    return np.ascontiguousarray(weights.transpose(0, 2, 1)).view(np.int64).reshape(rows, -1)


def _total(batches):
    """Each batch's totals of each part of the table, in the order of its n-grams."""
    rows = ((part, name, grams) for b in batches for name, part, grams in zip(*(c.to_pylist() for c in b.columns)))
    for part, same in groupby(rows, key=itemgetter(0)):
        names, held = [], []
        for _, name, packed in same:
            names.append(name)
            held.append(_unpack_counts(packed))
        edges = np.cumsum([counts.shape[1] for counts in held])[:-1]
        packed = [_compress(t[None]) for t in np.split(_totals(*np.concatenate(held, axis=1)), edges)]
        columns = [pa.array(names, pa.int64()), pa.array(np.full(len(packed), part)), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["batch", "part", "totals"])


def _totals(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every row, the sum of the counts of its n-gram."""
    by_gram = np.argsort(grams)
    first = np.flatnonzero(_changes(grams[by_gram]))
    totals = np.empty_like(counts)
    totals[by_gram] = np.repeat(np.add.reduceat(counts[by_gram], first), np.diff(first, append=len(grams)))
    return totals


def _score(batch: pa.Table, totals_of_parts: pa.Table, order: int) -> pa.Table:
    """Sums of the logarithms for each document, apart from the size of the corpus.

    All documents of a batch are looked up together, since most are too short for steps of their own.
    """
    packed = sorted(zip(totals_of_parts["part"].to_pylist(), totals_of_parts["totals"].to_pylist()))
    totals = np.concatenate([_decompress(t, 1)[0] for _, t in packed] or [np.empty(0, np.int64)])
    rows = []
    for row in batch.to_pylist():
        words, n_words = _words(row["sizes"], zstandard.decompress(row["texts"]))
        places, document = _places(n_words), np.repeat(np.arange(len(n_words), dtype=np.int32), n_words)
        by_length = _grams(words, places, order)
        grams = np.concatenate(by_length)
        grams.sort()
        grams = grams[_changes(grams)]
        if len(grams) != len(totals):
            raise ValueError("the documents came in another order when they were read again")
        in_others = (_in_others(found, document[places >= n], grams, totals) for n, found in enumerate(by_length))
        logs, alone = _logs(in_others, places)
        ends = np.cumsum(n_words)
        for doc, start, end in zip(row["ids"], (ends - n_words).tolist(), ends.tolist()):
            rows.append((doc, end - start, float(logs[start:end].sum()), int(alone[start:end].sum())))
    columns = zip(*rows)
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "n_words", "by_counts", "by_size"])


def _in_others(found: np.ndarray, documents: np.ndarray, grams: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often the n-grams found in the documents occur outside their own one; ``totals`` belong to ``grams``."""
    # Being stable, the sort leaves equal n-grams in the order of their documents.
    by_gram = np.argsort(found, kind="stable")
    found, documents = found[by_gram], documents[by_gram]
    first = np.flatnonzero(_changes(found))
    total = totals[np.searchsorted(grams, found[first])]
    own = np.diff(np.flatnonzero(_changes(found, documents)), append=len(found))
    others = np.empty(len(found), np.int64)
    others[by_gram] = np.repeat(total, np.diff(first, append=len(found))) - np.repeat(own, own)
    return others


def _logs(in_others: Iterator[np.ndarray], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The logarithm of every word's counts, and whether it is to be divided by the size of the corpus."""
    single = next(in_others)
    logs, alone = np.log(np.maximum(single, BACKOFF)), np.full(len(single), True)
    shorter = np.log(np.maximum(single, 1))
    for n, count in enumerate(in_others, 1):
        last = np.flatnonzero(places >= n)
        found, longer = count > 0, np.log(np.maximum(count, 1))
        # The n-gram without its last word ends one place before.
        logs[last] = np.where(found, longer - shorter[last - 1], logs[last] + np.log(BACKOFF))
        alone[last] &= ~found
        shorter = np.zeros(len(single))
        shorter[last] = longer
    return logs, alone
