"""Exact nearest vectors by inner product, with a vector-approximation file.

Vectors lie in blocks, and each block also holds its vectors as cells of one byte per component. A
query first scans the cells, which bound every vector's score from above. Exact vectors are then read
in the order of these bounds, until no unread vector can reach the best ``k`` any more. Most exact
vectors are never read, and the result is the same as if all were.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
CELLS = 256
# Vectors per block, for candidates and for queries. Two blocks are in memory at a time.
BLOCK, QUERY_BLOCK = 4096, 512
# Candidate blocks are dealt over so many groups, each of which meets all query blocks.
STRIPES = 64

BLOCKS_DDL = "size int, stripe int, ids binary, vectors binary"
VA_DDL = BLOCKS_DDL + ", cells binary, lowest binary, width binary"


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query.

    A component x counts as floor(1024 * x). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer candidates has fewer rows.

    Vectors that are null or hold null or non-finite components take no part, nor do rows without an id.
    A query is compared with all vectors of its own length except those with its id. Of query rows that
    share an id the smallest vector is used; candidates that share an id are ranked each by itself.
    """
    # Blocks of either side meet by the length of their vectors and the stripe.
    candidates = _valid(vectors, id_col, vector_col).mapInArrow(_blocks(BLOCK, True), VA_DDL)
    asked = _valid(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = asked.mapInArrow(_blocks(QUERY_BLOCK, False), BLOCKS_DDL).select(
        "size",
        F.explode(F.sequence(F.lit(0), F.lit(STRIPES - 1))).alias("stripe"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("query_vectors"),
    )
    found = candidates.join(blocks, ["size", "stripe"]).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _valid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part."""
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return own.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def _blocks(limit: int, approximate: bool):
    """A function over Arrow batches of valid vectors that packs those of equal length into blocks."""

    def pack(ids: np.ndarray, values: np.ndarray, number: int) -> dict:
        row = {"size": values.shape[1], "stripe": number % STRIPES, "ids": ids.tobytes(), "vectors": values.tobytes()}
        if approximate:
            lowest = values.min(axis=0)
            width = (values.max(axis=0) - lowest) // CELLS + 1
            row |= {
                "cells": ((values - lowest) // width).astype(np.uint8).tobytes(),
                "lowest": lowest.tobytes(),
                "width": width.tobytes(),
            }
        return row

    def run(batches):
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.diff(vectors.offsets.to_numpy())
            rows = []
            for size in np.unique(lengths):
                own = np.flatnonzero(lengths == size)
                flat = vectors.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False)
                values = np.floor(SCALE * flat).astype(np.int64).reshape(len(own), size)
                for at in range(0, len(own), limit):
                    part = slice(at, at + limit)
                    # The first id deals blocks over the stripes, alike whenever the task runs.
                    rows.append(pack(ids[own][part], values[part], int(ids[own][at])))
            names = (VA_DDL if approximate else BLOCKS_DDL).split(", ")
            kinds = [(n.split()[0], pa.binary() if n.endswith("binary") else pa.int32()) for n in names]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    return run


def _search(k: int):
    """A function over Arrow batches, each row a block of candidates and one of queries."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                long = {name: np.frombuffer(v, np.int64) for name, v in one.items() if isinstance(v, bytes) and name != "cells"}
                size = one["size"]
                query, vec, score = search_block(
                    long["query_ids"],
                    long["query_vectors"].reshape(-1, size) if size else np.zeros((len(long["query_ids"]), 0), np.int64),
                    long["ids"],
                    long["vectors"].reshape(-1, size) if size else np.zeros((len(long["ids"]), 0), np.int64),
                    np.frombuffer(one["cells"], np.uint8).reshape(len(long["ids"]), size),
                    long["lowest"],
                    long["width"],
                    k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(vec), pa.array(score)], ["query_id", "vec_id", "score"])

    return run


def search_block(query_ids, queries, ids, vectors, cells, lowest, width, k):
    """Query ids, vector ids and scores of each query's best ``k`` vectors of one block."""
    # A vector's components lie between its cells' lower edges and the edges plus width - 1.
    edges = (lowest + cells * width).astype(np.float64)
    asked = queries.astype(np.float64)
    bounds = asked @ edges.T + (np.maximum(asked, 0) @ (width - 1))[:, None]
    # Rounding of the sums must not push a bound below the score.
    bounds += 1e-12 * (np.abs(asked) @ np.abs(edges).max(axis=0, initial=0))[:, None] + 0.5
    bounds[query_ids[:, None] == ids[None, :]] = -np.inf

    found = []
    for at, query in enumerate(queries):
        bound = bounds[at]
        read = min(4 * k, len(ids))
        while True:
            if read < len(ids):
                first = np.argpartition(-bound, read - 1)[:read]
                rest = np.partition(-bound, read)[read] * -1
            else:
                first, rest = np.arange(len(ids)), -np.inf
            first = first[np.isfinite(bound[first])]
            scores = vectors[first] @ query
            order = np.lexsort((ids[first], -scores))[:k]
            # Done when no unread vector can reach the last score, not even to tie with it.
            if rest == -np.inf or len(order) == k and rest < scores[order[-1]]:
                break
            read = min(4 * read, len(ids))
        found.append((np.full(len(order), query_ids[at]), ids[first][order], scores[order]))
    return tuple(np.concatenate(part).astype(np.int64) for part in zip(*found))
