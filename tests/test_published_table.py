"""Report views over a published table: they follow its versions, and never show half of one."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cardwatch import catalog
from cardwatch.operators.upsert import upsert
from cardwatch.plans import reports, views
from cardwatch.session import new_run_dir
from cardwatch.sinks.published_table import create_published_table, publish


@pytest.fixture
def table(spark):
    name = f"facts_{uuid.uuid4().hex}"
    create_published_table(spark, name, new_run_dir(spark, "published"))
    return name


def test_only_touched_months_are_written_and_read(spark, data_root, table):
    facts = catalog.facts_from(spark, os.path.join(data_root, "sf0.001"))
    publish(facts, table)
    months = sorted(r[0] for r in facts.select("transaction_month").distinct().collect())
    publish(facts.where("isFraud = 1"), table, months[:1])
    publish(facts.limit(0), table, months[1:2])
    written = spark.table(f"{table}_loads").select("load", "transaction_month").distinct()
    assert written.count() == len(months) + 1
    expected = facts.where(~F.col("transaction_month").isin(months[:2]) | ((F.col("isFraud") == 1) & (F.col("transaction_month") == months[0])))
    assert reports.monthly_fraud_summary(spark.table(table)).collect() == reports.monthly_fraud_summary(expected).collect()
    plan = spark.table(table)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_failed_load_changes_nothing(spark, data_root, table):
    facts = catalog.facts_from(spark, os.path.join(data_root, "sf0.001"))
    publish(facts, table)
    before = spark.table(table).count()
    broken = facts.withColumn("card4", F.when(F.col("isFraud") == 1, F.raise_error(F.lit("stopped"))).otherwise("x"))
    with pytest.raises(Exception, match="stopped"):
        publish(broken, table)
    assert spark.table(table).count() == before == spark.table(table).where("card4 <> 'x'").count()
