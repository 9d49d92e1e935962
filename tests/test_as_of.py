"""Monthly summaries as of each batch against the corrected table after that batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardwatch import catalog
from cardwatch.operators.upsert import upsert
from cardwatch.plans.as_of import monthly_summary_as_of
from cardwatch.plans.reports import monthly_fraud_summary
from cardwatch.sources.tables import read_updates


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_states_equal_the_table_after_each_batch(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = catalog.monthly_summary_as_of(spark, base).collect()
    facts, updates = catalog.facts_from(spark, base), read_updates(spark, base)
    batches = [None, *sorted(r[0] for r in updates.select("batch_id").distinct().collect())]
    assert {(r.batches_applied, r.batch_id) for r in rows} == set(enumerate(batches))
    for n in {0, 1, len(batches) // 2, len(batches) - 1}:
        then = upsert(facts, updates.where(F.col("batch_id") <= batches[n])) if n else facts
        assert [tuple(r)[2:] for r in rows if r.batches_applied == n] == [tuple(r) for r in monthly_fraud_summary(then).collect()]


def test_no_batches_leave_the_first_state(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    facts = catalog.facts_from(spark, base)
    rows = monthly_summary_as_of(facts, read_updates(spark, base).limit(0)).collect()
    assert [tuple(r)[2:] for r in rows] == [tuple(r) for r in monthly_fraud_summary(facts).collect()]
