"""Documents packed into token sequences of a fixed capacity.

Each document is turned into token ids and cut only where it is longer than a sequence. The pieces'
lengths are counted, a plan for the counts is made (``pack_plan``), and every piece then finds its own
place in the plan by its rank among the pieces of its length. Token ids never leave their task.
"""

from __future__ import annotations

import os
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.pack_plan import plan
from cardwatch.llm.token_ids import word_encoder
from cardwatch.sinks.staging import stage

END_ID = (0).to_bytes(4, "little")

PIECES = pa.schema(
    [
        ("id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("task", pa.int32()),
        ("nth", pa.int64()),
    ]
)
PIECES_DDL = "id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
PLACES_DDL = "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Place every document in as few sequences of ``capacity`` tokens as the plan can reach.

    A document is its token ids, without special tokens, and an end id 0. One that is longer than the
    capacity is cut into pieces of the capacity, the last of which may be shorter.

    Returns one row per piece: ``id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset``, its place in the sequence; sequences have no gaps. Null and empty texts are a single end
    id. Repeated rows and rows without an id are packed like any other.

    ``tokenizer_path`` names a file of the ``tokenizers`` library that every executor can read; by
    default the 49k word vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    pieces = stage(source.mapInArrow(_cut(path, capacity), PIECES_DDL), "pieces")

    by_task = pieces.groupBy("task", "length").count()
    # At most one row per length up to the capacity.
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(ranks, ["task", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")
    )
    return ranked.mapInArrow(_place(np.array(plan(counts, capacity), dtype=np.int64).reshape(-1, 5)), PLACES_DDL)


def _cut(path: str, capacity: int):
    """A function over Arrow batches of ids and texts that gives their pieces.

    ``task`` and ``nth`` number the pieces of each length within the task.
    """

    def run(batches):
        encode, task, seen = word_encoder(path), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                for number, ids in enumerate(_pieces(chain(encode(text or ""), [END_ID]), 4 * capacity)):
                    length = len(ids) // 4
                    rows.append((doc, number, number * capacity, length, zlib.crc32(ids), task, seen[length]))
                    seen[length] += 1
            columns = zip(*rows) if rows else [[] for _ in PIECES]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, PIECES.types)], schema=PIECES)

    return run


def _pieces(parts, size: int):
    """Join the parts and cut them anew into pieces of ``size`` bytes; the last may be shorter."""
    held = b""
    for part in parts:
        held += part
        whole = len(held) - len(held) % size
        for at in range(0, whole, size):
            yield held[at : at + size]
        held = held[whole:]
    if held:
        yield held


def _place(placements: np.ndarray):
    """A function over Arrow batches that looks up the place of each piece by length and rank."""
    # Placements of one length follow each other by their first rank.
    order = np.lexsort((placements[:, 1], placements[:, 0]))
    length, first, each, sequence, offset = placements[order].T
    starts = np.searchsorted(length, np.arange(length[-1] + 2)) if len(length) else np.zeros(1, np.int64)

    def run(batches):
        for batch in batches:
            lengths, ranks = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = np.empty(len(lengths), np.int64)
            for n in np.unique(lengths):
                own, low, high = lengths == n, starts[n], starts[n + 1]
                at[own] = low + np.searchsorted(first[low:high], ranks[own], side="right") - 1
            nth = ranks - first[at]
            places = [pa.array(sequence[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * lengths)]
            names = [*batch.schema.names[:5], "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *places], names)

    return run
