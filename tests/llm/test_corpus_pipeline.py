"""The stages' decisions on a small corpus, and their handling of odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents with planted copies, insults (made up) and a benchmark item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(1)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    item = prose(40)
    texts, labels = {}, []
    for i in range(200):
        bad = i % 10 == 3
        texts[i] = prose(150) + (" grumblor zworfel grumblor" if bad else "")
        labels.append((i, 1, int(bad)))
    texts[300] = texts[1].replace(" ", "  ", 1)
    texts[301] = "\n".join(prose(9) for _ in range(30))
    texts[302] = texts[301]
    texts[303] = f"{prose(60)} {item} {prose(60)}"
    texts[304] = None
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(0, item)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_each_stage_decides(spark, corpus):
    docs = spark.read.parquet(os.path.join(corpus, "documents.parquet"))
    everything = {r.doc_id for r in docs.collect()}
    removed = []
    for name, apply in pipeline.STAGES[:-1]:
        before = docs
        docs = pipeline.stage(apply(spark, docs, corpus), name)
        assert docs.columns == before.columns
        removed.append({r.doc_id for r in before.collect()} - {r.doc_id for r in docs.collect()})
        if name == "line_dedup":
            texts = {r.doc_id: (r.text, r.n_chars) for r in docs.filter("doc_id > 300").collect()}
            assert texts[302] == ("", 0) and texts[301][1] > 0 and texts[304] == (None, None)
    assert removed == [{i for i in everything if i < 200 and i % 10 == 3}, set(), {300, 304}, {303}]
    packed = pipeline.run(spark, corpus)
    assert {r.doc_id for r in packed.collect()} == everything.difference(*removed)


@pytest.mark.parametrize("name, apply", pipeline.STAGES)
def test_odd_and_empty_tables(spark, corpus, odd, name, apply):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    nameless = docs.limit(5).withColumn("doc_id", F.lit(None).cast("long"))
    extra = docs.union(nameless).union(docs.limit(9)).withColumn("id", F.lit("x")).withColumn("component", F.lit(1))
    result = apply(spark, extra, odd)
    assert name == "packing" or result.columns == extra.columns
    assert result.count() > 800
    assert apply(spark, extra.limit(0), odd).count() == 0
