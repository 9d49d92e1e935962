"""Named SQL views over the fact table, and running SQL against them.

Dashboards and analysts query the reports by name. The views are session
temporary views defined by the report functions over a DataFrame. Over a published
table (:mod:`cardwatch.sinks.published_table`) they show every new load by themselves;
over the files of one load they stay with that load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans import reports
from cardwatch.schema import MONTH_COLUMN

# The fact table's SQL name and the report views, under the names SQL clients use.
FACT_VIEW = "transactions_partitioned"
REPORT_VIEWS = {
    "vw_fraud_summary": reports.monthly_fraud_summary,
    "vw_fraud_by_card": reports.fraud_by_card,
    "vw_high_value_fraud": reports.high_value_fraud,
}


def register_views(facts: DataFrame) -> list[str]:
    """Register the fact table and the report views; returns the registered names."""
    facts.createOrReplaceTempView(FACT_VIEW)
    for name, report in REPORT_VIEWS.items():
        report(facts).createOrReplaceTempView(name)
    return [FACT_VIEW, *REPORT_VIEWS]


def view_totals(spark: SparkSession, state: str) -> DataFrame:
    """The number of rows and the total amount that each report view shows, named by ``state``."""
    amounts = {"vw_fraud_summary": "total_fraud_amt", "vw_fraud_by_card": "max_amt", "vw_high_value_fraud": "TransactionAmt"}
    totals = (
        f"SELECT :state AS state, '{name}' AS view_name, count(*) AS view_rows, "
        f"double(coalesce(sum(cast({amount} AS decimal(28, 2))), 0)) AS amt_sum FROM {name}"
        for name, amount in amounts.items()
    )
    return run_sql(spark, " UNION ALL ".join(totals), {"state": state})


def register_procedures(facts: DataFrame) -> None:
    """Let SQL call the monthly fraud statistics and the high-risk count with its own arguments.

    ``refresh_fraud_stats(date)`` gives the rows and fraud rate of the date's month, and
    ``flag_high_risk_transactions(amount)`` the number of fraud rows above the amount. Both write nothing.
    """
    spark = facts.sparkSession
    facts.createOrReplaceTempView(FACT_VIEW)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION refresh_fraud_stats(target_date DATE DEFAULT DATE '2018-01-01')
        RETURNS TABLE (target_month DATE, total_transactions BIGINT, fraud_rate_pct DOUBLE)
        RETURN SELECT refresh_fraud_stats.target_date, total, sign(fraud) * ((20000 * abs(fraud) + total) DIV nullif(2 * total, 0)) / 100D
        FROM (SELECT count(*) AS total, sum(isFraud) AS fraud FROM {FACT_VIEW}
              WHERE {MONTH_COLUMN} = trunc(refresh_fraud_stats.target_date, 'MONTH'))
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION flag_high_risk_transactions(amount DECIMAL(12, 2) DEFAULT 1000.00)
        RETURNS TABLE (amt_threshold DECIMAL(12, 2), flagged_count BIGINT)
        RETURN SELECT flag_high_risk_transactions.amount, flagged
        FROM (SELECT count(*) AS flagged FROM {FACT_VIEW}
              WHERE isFraud = 1 AND TransactionAmt > flag_high_risk_transactions.amount)
        """
    )


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL (Spark dialect) against the registered views, with named parameters."""
    return spark.sql(text, args=args)
