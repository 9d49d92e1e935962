"""Passages that repeat across documents, found by hashing lines and sentences.

Every text is split into units, each line and sentence. Units are normalised and digested, and the
digests of all documents are grouped. The first occurrence stays, by document id and then position;
the others are reported with their offsets in the original text. Neighbouring repeats form one
passage. Short sentences recur in any language, so shorter passages count only if they are whole lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BOUNDARY = re.compile(r"\n\s*|(?<=[.!?])\s+")
# The last capital behind a word that ends in small letters starts a unit too, since a passage may have been
# pasted into the middle of a sentence.
LAST_CAPITAL = re.compile(r".*[a-z0-9ß-öø-ÿα-ωа-я,;]\s+(?=[A-ZÀ-ÖØ-ÞΑ-ΩА-Я])", re.DOTALL)

UNITS = pa.schema(
    [
        ("id", pa.int64()),
        ("nth", pa.int32()),
        ("start", pa.int64()),
        ("finish", pa.int64()),
        ("words", pa.int32()),
        ("high", pa.int64()),
        ("low", pa.int64()),
        ("again", pa.bool_()),
        ("line", pa.bool_()),
    ]
)
UNITS_DDL = "id long, nth int, start long, finish long, words int, high long, low long, again boolean, line boolean"


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10
) -> DataFrame:
    """The passages that a document repeats from an earlier place.

    These are all of at least ``min_words`` words, and shorter ones that are a whole line in both places;
    so a copied document is reported whatever its length, line by line if it is short.

    Units are equal when their words are, apart from case and white space. Returns ``id``, ``start`` and
    ``finish`` (offsets in the text, in code points), ``words`` and ``first_id``, the smallest id of a
    document that has a unit of the passage. A document that repeats itself has its own id there.

    Null and empty texts have no passages. Rows without an id are left out, and rows that share an id
    are taken for one document, of which each row is reported by itself.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).dropna()
    units = texts.mapInArrow(partial(_units, min_words=min_words), UNITS_DDL)
    firsts = (
        units.filter("not again")
        .groupBy("high", "low")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("documents"))
        .filter("documents > 1")
        .drop("documents")
    )
    repeats = (
        units.join(firsts, ["high", "low"], "left")
        .filter("again or id > first_id")
        .withColumns({"words": F.col("words").cast("long"), "first_id": F.coalesce("first_id", "id")})
        .select("id", "nth", "line", F.struct("start", "finish", "words", "first_id").alias("span"))
    )
    # Units that follow each other keep the same distance between their number and their rank. A repeated
    # line has the number of its first unit, which is repeated too.
    rank = F.dense_rank().over(Window.partitionBy("id").orderBy("nth"))
    passages = (
        repeats.withColumn("passage", F.col("nth") - rank)
        .groupBy("id", "passage")
        .agg(
            F.struct(
                F.min("span.start").alias("start"),
                F.max("span.finish").alias("finish"),
                F.sum(F.when(~F.col("line"), F.col("span.words"))).alias("words"),
                F.min("span.first_id").alias("first_id"),
            ).alias("whole"),
            F.collect_set(F.when(F.col("line"), F.col("span"))).alias("lines"),
        )
    )
    long_enough = F.col("whole.words") >= min_words
    return passages.select("id", F.inline(F.when(long_enough, F.array("whole")).otherwise(F.col("lines"))))


def _units(batches, min_words: int):
    """The units of each text, with a 128-bit digest and whether the text had the unit before.

    Lines of fewer than ``min_words`` words are listed as such too, behind their units.
    """
    for batch in batches:
        columns = [[] for _ in UNITS]
        add = [c.append for c in columns]

        def put(doc, nth, start, finish, n_words, content, seen, line):
            digest = xxhash.xxh3_128_digest(content.encode())
            high, low = (int.from_bytes(d, "little", signed=True) for d in (digest[:8], digest[8:]))
            for put_one, value in zip(add, (doc, nth, start, finish, n_words, high, low, digest in seen, line)):
                put_one(value)
            seen.add(digest)

        for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            start, nth, seen = 0, 0, set()
            line, line_start, line_nth, line_finish = [], 0, 0, 0
            for finish, following in _ends(text):
                words = text[start:finish].lower().split()
                if words:
                    put(doc, nth, start, finish, len(words), " ".join(words), seen, False)
                    if not line:
                        line_start, line_nth = start, nth
                    line += words
                    line_finish = finish
                    nth += 1
                if finish == len(text) or "\n" in text[finish:following]:
                    if 0 < len(line) < min_words:
                        # The line break tells a line from a sentence of the same words.
                        put(doc, line_nth, line_start, line_finish, len(line), " ".join(line) + "\n", seen, True)
                    line = []
                start = following
            if len(columns[0]) > 100_000:
                yield _batch(columns)
                for c in columns:
                    c.clear()
        yield _batch(columns)


def _ends(text: str) -> Iterator[tuple[int, int]]:
    """Where each unit ends and the next one starts."""
    start = 0
    for finish, following in chain(((m.start(), m.end()) for m in BOUNDARY.finditer(text)), [(len(text), len(text))]):
        if late := LAST_CAPITAL.match(text, start, finish):
            yield late.end(), late.end()
        yield finish, following
        start = following


def _batch(columns: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, UNITS.types)], schema=UNITS)
