"""Blocks of lines that repeat across documents, found by every pair of neighbouring lines.

A block of two lines or more repeats exactly where its pairs of neighbouring lines do, wherever it stands
and whatever is around it. Pairs whose digests repeat anywhere in the corpus are compared byte by byte;
the first occurrence stays, and the others are joined to blocks that can be removed.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardwatch.sinks.staging import stage


def line_pairs(text: str) -> list[tuple[int, int, str]]:
    """``(start, finish, content)`` of every two neighbouring lines of a text.

    Blank lines don't count as lines: they belong to the line before them, and to the first line if they
    stand at the top. Spans are in code points and include them; the content ends with the second line.
    The only line of a text stands for a pair, so that copies of the whole text are found.
    """
    lines, at = [], 0
    for line in text.split("\n"):
        if line.strip():
            lines.append((at, at + len(line)))
        at += len(line) + 1
    if len(lines) == 1:
        return [(0, len(text), text[slice(*lines[0])])]
    starts = [0, *(start for start, _ in lines[1:]), len(text)]
    return [(starts[i], starts[i + 2], text[lines[i][0] : lines[i + 1][1]]) for i in range(len(lines) - 1)]


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every block of two lines or more that stands in an earlier place too, by document id and then position.

    Returns ``id``, ``text_hash`` (which tells apart the texts of rows that share an id), ``start`` and
    ``finish`` (offsets in the text, in code points), ``lines`` (without blank ones) and ``first_id``, the
    smallest id of a document that has two lines of the block. Blocks of a document don't overlap. A text of
    one line is a block if all of an earlier text is that line. Null and empty texts have no blocks. Rows
    without an id are left out, and rows that repeat both id and text are taken for one document.

    The earliest place of a line is never in a block, so every line of the corpus survives its removal. A
    block whose lines come from several earlier places survives in those, not in one piece.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), F.xxhash64(text_col).alias("text_hash"))
    texts = texts.dropna()
    digests = texts.mapInArrow(_digests, "digest long")
    common = digests.groupBy("digest").count().filter("count > 1").select("digest")
    listed = texts.mapInArrow(_pairs, "digest long, id long, text_hash long, nth int, start long, finish long, pair string")
    # Only pairs with a repeated digest travel on with their text.
    candidates = stage(listed.join(common, "digest", "left_semi").drop("digest"), "line-pairs")
    place = ["id", "text_hash", "start"]
    # Grouping and joining by the text itself compares the bytes.
    firsts = candidates.groupBy("pair").agg(F.min(F.struct(*place)).alias("first"))
    repeats = (
        candidates.join(firsts, "pair")
        .filter(F.struct(*place) != F.col("first"))
        .select("id", "text_hash", "nth", "start", "finish", F.contains("pair", F.lit("\n")).alias("two"), F.col("first.id").alias("first_id"))
    )
    # Pairs that follow each other keep the same distance between their number and their rank.
    rank = F.dense_rank().over(Window.partitionBy("id", "text_hash").orderBy("nth"))
    return (
        repeats.withColumn("block", F.col("nth") - rank)
        .groupBy("id", "text_hash", "block")
        .agg(
            F.min("start").alias("start"),
            F.max("finish").alias("finish"),
            (F.max("nth") - F.min("nth") + F.when(F.max("two"), 2).otherwise(1)).alias("lines"),
            F.min("first_id").alias("first_id"),
        )
        .drop("block")
    )


def _digest(pair: str) -> int:
    return xxhash.xxh64_intdigest(pair.encode()) - (1 << 63)


def _digests(batches):
    """The digests of the line pairs of each text."""
    for batch in batches:
        found = [_digest(pair) for text in batch.column(1).to_pylist() for *_, pair in line_pairs(text)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["digest"])


def _pairs(batches):
    """The line pairs of each text with their digests, numbers and spans."""
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    names = ["digest", "id", "text_hash", "nth", "start", "finish", "pair"]
    for batch in batches:
        rows = [
            (_digest(pair), doc, version, nth, start, finish, pair)
            for doc, text, version in zip(*(c.to_pylist() for c in batch.columns))
            for nth, (start, finish, pair) in enumerate(line_pairs(text))
        ]
        columns = zip(*rows) if rows else [[] for _ in kinds]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def remove_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the spans cut out of their texts; all rows and columns stay.

    ``spans`` is a result of ``repeated_chunks``; a span is cut only out of the text it was found in. Rows
    without spans keep their text.
    """
    by_doc = spans.groupBy(F.col("id").alias("span_id"), "text_hash").agg(
        F.sort_array(F.collect_set(F.array("start", "finish"))).alias("spans")
    )
    # Renamed while joined, so that columns of the caller may have any name.
    own = docs.toDF(*(f"own{i}" for i in range(len(docs.columns))))
    doc_id, text = (f"own{docs.columns.index(c)}" for c in (id_col, text_col))
    joined = own.join(by_doc, (F.col(doc_id) == F.col("span_id")) & (F.xxhash64(text) == F.col("text_hash")), "left")
    cut = F.when(F.col("spans").isNull(), F.col(text)).otherwise(_cut(F.col(text), F.col("spans")))
    return joined.withColumn(text, cut).select(*own.columns).toDF(*docs.columns)


@F.udf(returnType=StringType(), useArrow=True)
def _cut(text, spans):
    if spans is None or text is None:
        return text
    kept, at = [], 0
    for start, finish in spans:
        kept.append(text[at:start])
        at = max(at, finish)
    return "".join([*kept, text[at:]])
