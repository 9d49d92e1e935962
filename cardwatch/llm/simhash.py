"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints that differ
in at most ``max_distance`` bits are linked, and linked fingerprints form groups.

Links are found without comparing all pairs. The fingerprint is cut into so few segments
that, whenever two fingerprints are within the distance, one segment differs by at most one
bit. Each segment is indexed once per bit with that bit left out, so such a pair meets under
an equal key and is then verified on all 64 bits. Equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.components import connected_components
from cardwatch.sinks.staging import stage

BITS = 64
SEED = 42
# Fingerprints under one key that are compared in one go; longer runs are cut into blocks.
RUN_LIMIT = 2048
# Bytes of text whose words are held at once.
TEXT_BLOCK = 1 << 22

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: a bit is set when it is set in over half the shingle hashes.

    A-Z count as a-z, and words are separated by ASCII white space. A text of fewer words than a
    shingle is hashed as one sequence; a text without words has fingerprint 0.
    """
    totals, shingles, tail = np.zeros(BITS, dtype=np.int64), 0, []
    for words in _word_blocks(text or b""):
        words = tail + words
        if len(words) >= shingle_words:
            grams = zip(*(words[i:] for i in range(shingle_words)))
            hashes = [xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams]
            totals += _bit_counts(hashes)
            shingles += len(hashes)
            tail = words[len(words) - shingle_words + 1 :]
        else:
            tail = words
    if not shingles:
        if not tail:
            return 0
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED)
    return int(np.packbits(2 * totals > shingles, bitorder="little").view("<u8")[0])


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists that cover about ``TEXT_BLOCK`` bytes each."""
    start = 0
    while start < len(text):
        end = start + TEXT_BLOCK
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[start:end].lower().split()
        start = end


def _bit_counts(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    columns = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and the fingerprint ``fp`` (as a signed long) of every row."""

    def run(batches):
        for batch in batches:
            values = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            fps = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], ["id", "fp"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, "id long, fp long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: ``id``, ``fp`` and ``component``, the smallest id among all rows
    whose fingerprints can be reached over links, the row's own included. Null texts count as empty;
    documents without words have fingerprint 0 and are linked like any other. Repeated ids are judged
    row by row. A row without an id is grouped too, and its component is null only when no row of its
    group has an id. An empty input gives an empty result.
    """
    fps = stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = stage(fps.groupBy("fp").agg(F.min("id").alias("low")), "fingerprint-classes")
    components = connected_components(fingerprint_links(classes, max_distance))
    linked = classes.join(components, F.col("fp") == F.col("node")).select("fp", "component", "low")
    lows = linked.groupBy("component").agg(F.min("low").alias("group_low"))
    reached = linked.join(lows, "component").select("fp", "group_low")
    named = classes.join(reached, "fp", "left").select("fp", F.coalesce("group_low", "low").alias("component"))
    # Dealt anew before the join: adaptive execution splits a hot fingerprint only in a shuffle made for the join.
    return fps.join(named.repartition("fp", "component"), "fp").select("id", "fp", "component")


def fingerprint_links(fps: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within the distance.

    Within a run of fingerprints under one key, the verified pairs are reduced to links that
    connect the same fingerprints, so a large group of near copies gives few rows. A run over
    ``RUN_LIMIT`` is cut into blocks, and every pair of blocks becomes a run of its own.
    """
    keys = F.explode(F.array(*_wildcard_keys(F.col("fp"), max_distance)))
    runs = fps.select(keys.alias("key"), "fp").repartition("key").sortWithinPartitions("key")
    schema = "a long, b long, key long, block int"
    found = stage(runs.mapInArrow(_link_runs(max_distance, RUN_LIMIT), schema), "fingerprint-links")

    long_runs = found.filter("key is not null").select("key", "block", F.col("a").alias("fp"))
    sizes = long_runs.groupBy("key").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    pairs = long_runs.join(sizes, "key").select("key", "fp", "block", other)
    pairs = pairs.select(
        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"), "fp"
    )
    pairs = pairs.repartition("key").sortWithinPartitions("key")
    rest = pairs.mapInArrow(_link_runs(max_distance, None), schema)
    return found.filter("key is null").select("a", "b").union(rest.select("a", "b"))


def _wildcard_keys(fp, max_distance: int) -> list:
    """One key per bit: the bit's segment with that bit cleared, and the bit's number."""
    segments = max(2, max_distance // 2 + 1)
    edges = [round(k * BITS / segments) for k in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        value = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for bit in range(high - low):
            left_out = value.bitwiseAND(F.lit(((1 << (high - low)) - 1) & ~(1 << bit)))
            # The number of the bit takes the lowest six bits; segments are at most 58 bits wide.
            keys.append(F.shiftleft(left_out, 6).bitwiseOR(F.lit(low + bit)))
    return keys


def _link_runs(max_distance: int, limit: int | None):
    """A function over Arrow batches sorted by key that links the fingerprints of each run.

    Rows with links have a null ``key``. Runs over ``limit`` come back unlinked, with their key
    and the number of the block that each fingerprint falls in.
    """

    def run(batches):
        keys, fps, block = np.empty(0, np.int64), np.empty(0, np.uint64), 0
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            fps = np.concatenate([fps, batch.column(1).to_numpy().view(np.uint64)])
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield from closed(keys[:last], fps[:last], block)
            block = 0 if last else block
            keys, fps = keys[last:], fps[last:]
            while limit and len(keys) > limit:
                yield waiting(keys[:limit], fps[:limit], block)
                keys, fps, block = keys[limit:], fps[limit:], block + 1
        yield from closed(keys, fps, block)

    def closed(keys, fps, block):
        """Links of complete runs; the first one continues blocks given back before if ``block``."""
        if block and len(keys):
            end = int(np.searchsorted(keys, keys[0], side="right"))
            yield waiting(keys[:end], fps[:end], block)
            keys, fps = keys[end:], fps[end:]
        if len(keys) < 2:
            return
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= max_distance]
        links = [np.stack([fps[pairs], fps[pairs + 1]])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            members = fps[start : start + size]
            if limit and size > limit:
                for k in range(0, size, limit):
                    part = slice(start + k, min(start + k + limit, start + size))
                    yield waiting(keys[part], fps[part], k // limit)
            else:
                links.append(_spanning_links(members, max_distance))
        a, b = np.concatenate(links, axis=1).view(np.int64)
        yield rows(a, b, None, None)

    def waiting(keys, fps, block):
        return rows(fps.view(np.int64), None, keys, np.full(len(keys), block, np.int32))

    def rows(a, b, key, block):
        empty = lambda kind: pa.nulls(len(a), kind)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(a),
                empty(pa.int64()) if b is None else pa.array(b),
                empty(pa.int64()) if key is None else pa.array(key),
                empty(pa.int32()) if block is None else pa.array(block),
            ],
            ["a", "b", "key", "block"],
        )

    return run


def _spanning_links(fps: np.ndarray, max_distance: int) -> np.ndarray:
    """Two rows of fingerprints: links that connect all pairs within the distance, one per member."""
    waiting, links = fps, []
    while len(waiting) > 1:
        root, waiting = waiting[0], waiting[1:]
        frontier = np.array([root])
        while len(frontier) and len(waiting):
            near = np.zeros(len(waiting), dtype=bool)
            for at in range(0, len(frontier), 256):
                apart = np.bitwise_count(frontier[at : at + 256, None] ^ waiting[None, :])
                near |= (apart <= max_distance).any(axis=0)
            frontier, waiting = waiting[near], waiting[~near]
            links.append(np.stack([frontier, np.full(len(frontier), root)]))
    return np.concatenate(links, axis=1) if links else np.empty((2, 0), np.uint64)
