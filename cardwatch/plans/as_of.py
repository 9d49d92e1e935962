"""Monthly fraud summaries as they stood after each correction batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.metrics import fraud_amount, rate_pct, round2
from cardwatch.functions.timecols import utc_month
from cardwatch.operators.upsert import BATCH, transaction_versions
from cardwatch.schema import MONTH_COLUMN


def monthly_summary_as_of(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """The monthly fraud summary of the fact table before any batch of ``updates`` and after each one.

    Every version of a transaction is added to its month with the batch that brings it and taken off with
    the one that replaces it. The table itself isn't built for any state: its changes are summed per month
    and batch, and then over the batches.
    """
    versions = transaction_versions(facts, updates).withColumn(MONTH_COLUMN, utc_month(F.col("TransactionDT")))
    amount, flag = F.col("TransactionAmt"), F.col("isFraud")
    fraud = fraud_amount(amount, flag)
    sign = F.col("change.sign")
    changes = F.array(
        F.struct(F.col("valid_from_batch").alias(BATCH), F.lit(1).alias("sign")),
        F.struct(F.col("valid_to_batch").alias(BATCH), F.when(F.col("valid_to_batch").isNotNull(), -1).alias("sign")),
    )
    sums = {
        "rows": F.sum(sign),
        "fraud_rows": F.sum(flag * sign),
        "amounts": F.sum(F.when(amount.isNotNull(), sign)),
        "amount": F.sum(amount * sign),
        "fraud_amounts": F.sum(F.when(fraud.isNotNull(), sign)),
        "fraud_amount": F.sum(fraud * sign),
    }
    per_batch = (
        versions.withColumn("change", F.explode(changes))
        .where(sign.isNotNull())
        .groupBy(MONTH_COLUMN, F.col(f"change.{BATCH}").alias(BATCH))
        .agg(*[total.alias(name) for name, total in sums.items()])
    )
    # A month has a row for every state, also where the batch changed nothing in it.
    batches = updates.where(F.col(BATCH).isNotNull()).agg(F.sort_array(F.collect_set(F.col(BATCH).cast("long"))).alias("all"))
    states = F.concat(F.array(F.lit(None).cast("long")), batches.scalar())
    grid = per_batch.select(MONTH_COLUMN).distinct().select(MONTH_COLUMN, F.posexplode(states).alias("batches_applied", "state"))
    totals = Window.partitionBy(MONTH_COLUMN).orderBy("batches_applied")
    then = (
        grid.join(per_batch.withColumnRenamed(MONTH_COLUMN, "month"),
                  (F.col("month") == F.col(MONTH_COLUMN)) & F.col("state").eqNullSafe(F.col(BATCH)), "left")
        .select("batches_applied", F.col("state").alias(BATCH), MONTH_COLUMN,
                *[F.coalesce(F.sum(name).over(totals), F.lit(0)).alias(name) for name in sums])
        .where(F.col("rows") > 0)
    )
    mean = F.try_divide(F.col("amount"), F.col("amounts").cast("decimal(38,0)"))
    return then.select(
        F.col("batches_applied").cast("long").alias("batches_applied"),
        BATCH,
        MONTH_COLUMN,
        F.col("rows").alias("total_transactions"),
        F.col("fraud_rows").cast("long").alias("total_fraud"),
        rate_pct(F.col("fraud_rows"), F.col("rows")).alias("fraud_rate_pct"),
        round2(mean).alias("avg_transaction_amt"),
        F.when(F.col("fraud_amounts") > 0, round2(F.col("fraud_amount"))).alias("total_fraud_amt"),
    ).orderBy("batches_applied", MONTH_COLUMN)
