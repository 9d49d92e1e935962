"""Report views answer SQL the same way the report functions do."""

from __future__ import annotations

import os

from cardwatch import catalog
from cardwatch.plans import reports, views


def test_views_match_reports(spark, data_root):
    facts = catalog.facts_from(spark, os.path.join(data_root, "sf0.01"))
    names = views.register_views(facts)
    assert "vw_fraud_summary" in names
    got = views.run_sql(spark, "SELECT * FROM vw_fraud_summary").collect()
    assert got == reports.monthly_fraud_summary(facts).collect()
    n = views.run_sql(
        spark,
        "SELECT count(*) AS n FROM transactions_partitioned WHERE isFraud = 1 AND TransactionAmt > :t",
        {"t": 1000},
    ).first()["n"]
    assert n == reports.high_risk_count(facts).first()["flagged_count"]


def test_procedures_called_from_sql(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    facts = catalog.facts_from(spark, base)
    rows = {(r.procedure, r.argument): (r.row_count, r.fraud_rate_pct) for r in catalog.procedure_calls(spark, base).collect()}
    assert len(rows) == 5
    for day in ("2018-01-01", "2018-02-15", "2018-07-01"):
        assert rows["refresh_fraud_stats", day] == tuple(reports.month_stats(facts, day).first())[1:]
    for amount in ("1000.00", "250.00"):
        assert rows["flag_high_risk_transactions", amount] == (reports.high_risk_count(facts, amount).first().flagged_count, None)
    assert views.run_sql(spark, "SELECT flagged_count FROM flag_high_risk_transactions()").first()[0] == rows[
        "flag_high_risk_transactions", "1000.00"][0]
