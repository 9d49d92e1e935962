"""The fraud model trains on months before June and scores June only."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardwatch import catalog


def test_train_and_score(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    facts = catalog.facts_from(spark, base)
    metrics = catalog.fraud_model_train(spark, base).first()
    june = facts.where(F.col("transaction_month") == F.lit("2018-06-01").cast("date")).count()
    assert metrics.train_rows == facts.count() - june
    assert metrics.test_rows == june
    assert 0.5 < metrics.test_auc <= 1.0
    scores = catalog.fraud_score(spark, base)
    rows = scores.collect()
    assert len(rows) == june
    assert all(0.0 <= r.fraud_score <= 1.0 for r in rows)
    assert {r.TransactionDT.month for r in rows} == {6}


def test_quality_on_the_following_month(spark, data_root):
    assert catalog.fraud_model_train(spark, os.path.join(data_root, "sf0.1")).first().test_auc >= 0.72
