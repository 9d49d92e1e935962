"""Fraud reports over the fact table.

Each report takes a fact DataFrame (the nine fact columns plus
``transaction_month``; see :func:`cardwatch.operators.fact.fact_rows`) and returns a
DataFrame. Amount arithmetic stays in exact decimals and is rounded half away from
zero once, at the end, then presented as double. Row order is set last.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.metrics import exact_mean, fraud_amount, fraud_sum, rate_pct, round2
from cardwatch.functions.timecols import utc_date, utc_hour
from cardwatch.operators.fact import row_digest
from cardwatch.operators.identity import device_type
from cardwatch.operators.quantiles import exact_quantile
from cardwatch.operators.sequence import running_sum, with_neighbour
from cardwatch.schema import FACT_COLUMNS, MONTH_COLUMN, PERIOD_MONTHS, UNKNOWN

ROW_ORDER = ["TransactionDT", "TransactionID"]



def _amt() -> F.Column:
    return F.col("TransactionAmt")


def _flag() -> F.Column:
    return F.col("isFraud")


def _volume() -> list:
    return [F.count(F.lit(1)).alias("total_transactions"), F.sum(_flag()).cast("bigint").alias("total_fraud")]


def _rate() -> F.Column:
    return rate_pct(F.col("total_fraud"), F.col("total_transactions"))


def _row_order() -> list:
    return [F.col(c).asc() for c in ROW_ORDER]


# --- grouped summaries ----------------------------------------------------------


def monthly_fraud_summary(facts: DataFrame) -> DataFrame:
    """Per UTC month with rows: volume, fraud count and rate, mean amount, fraud amount."""
    return (
        facts.groupBy(MONTH_COLUMN)
        .agg(*_volume(), exact_mean(_amt()).alias("avg_transaction_amt"), fraud_sum(_amt(), _flag()).alias("total_fraud_amt"))
        .select(
            MONTH_COLUMN,
            "total_transactions",
            "total_fraud",
            _rate().alias("fraud_rate_pct"),
            "avg_transaction_amt",
            "total_fraud_amt",
        )
        .orderBy(MONTH_COLUMN)
    )


def fraud_by_card(facts: DataFrame) -> DataFrame:
    """Per (card network, card kind): volume, fraud count and rate, mean and largest amount."""
    return (
        facts.groupBy(F.col("card4").alias("card_network"), F.col("card6").alias("card_type"))
        .agg(*_volume(), exact_mean(_amt()).alias("avg_amt"), round2(F.max(_amt())).alias("max_amt"))
        .select(
            "card_network",
            "card_type",
            "total_transactions",
            "total_fraud",
            _rate().alias("fraud_rate_pct"),
            "avg_amt",
            "max_amt",
        )
        .orderBy(F.col("fraud_rate_pct").desc_nulls_last(), "card_network", "card_type")
    )


def fraud_by_network_month(facts: DataFrame) -> DataFrame:
    """Per (month, card network): volume, fraud count and rate, fraud amount."""
    return (
        facts.groupBy(MONTH_COLUMN, F.col("card4").alias("card_network"))
        .agg(*_volume(), fraud_sum(_amt(), _flag()).alias("total_fraud_amt"))
        .select(
            MONTH_COLUMN,
            "card_network",
            "total_transactions",
            "total_fraud",
            _rate().alias("fraud_rate_pct"),
            "total_fraud_amt",
        )
        .orderBy(MONTH_COLUMN, "card_network")
    )


def fraud_by_product(facts: DataFrame) -> DataFrame:
    """Per product code: volume, fraud count and rate, mean amount."""
    return (
        facts.groupBy(F.col("ProductCD").alias("product_code"))
        .agg(*_volume(), exact_mean(_amt()).alias("avg_amt"))
        .select("product_code", "total_transactions", "total_fraud", _rate().alias("fraud_rate_pct"), "avg_amt")
        .orderBy("product_code")
    )


def fraud_by_email_domain(facts: DataFrame) -> DataFrame:
    """Per purchaser e-mail domain, exactly as stored: volume, fraud count and rate."""
    return (
        facts.groupBy(F.col("P_emaildomain").alias("purchaser_domain"))
        .agg(*_volume())
        .select("purchaser_domain", "total_transactions", "total_fraud", _rate().alias("fraud_rate_pct"))
        .orderBy("purchaser_domain")
    )


def daily_fraud_trend(facts: DataFrame) -> DataFrame:
    """Per UTC day with rows: volume, fraud count and rate, fraud amount."""
    return (
        facts.groupBy(utc_date(F.col("TransactionDT")).alias("transaction_date"))
        .agg(*_volume(), fraud_sum(_amt(), _flag()).alias("total_fraud_amt"))
        .select(
            "transaction_date", "total_transactions", "total_fraud", _rate().alias("fraud_rate_pct"), "total_fraud_amt"
        )
        .orderBy("transaction_date")
    )


def fraud_by_hour(facts: DataFrame) -> DataFrame:
    """Per UTC hour of day (0-23) with rows: volume, fraud count and rate."""
    return (
        facts.groupBy(utc_hour(F.col("TransactionDT")).alias("hour_of_day"))
        .agg(*_volume())
        .select("hour_of_day", "total_transactions", "total_fraud", _rate().alias("fraud_rate_pct"))
        .orderBy("hour_of_day")
    )


def avg_fraud_amount_monthly(facts: DataFrame) -> DataFrame:
    """Per month with fraud: fraud count and mean fraud amount."""
    return (
        facts.where(_flag() == 1)
        .groupBy(MONTH_COLUMN)
        .agg(F.count(F.lit(1)).alias("fraud_count"), exact_mean(_amt()).alias("avg_fraud_amt"))
        .orderBy(MONTH_COLUMN)
    )


def fraud_rate_change(facts: DataFrame) -> DataFrame:
    """Monthly fraud rate against the previous month present (rounded rates subtracted).

    The window runs over the monthly summary, one row per month, so it is tiny.
    """
    monthly = monthly_fraud_summary(facts).select(MONTH_COLUMN, "fraud_rate_pct")
    prev = F.lag("fraud_rate_pct").over(Window.orderBy(MONTH_COLUMN))
    return (
        monthly.withColumn("prev_fraud_rate_pct", prev)
        .withColumn(
            "rate_change_pct",
            round2(F.col("fraud_rate_pct").cast("decimal(20,2)") - F.col("prev_fraud_rate_pct").cast("decimal(20,2)")),
        )
        .orderBy(MONTH_COLUMN)
    )


def month_stats(facts: DataFrame, target_month: _dt.date | str = _dt.date(2018, 1, 1)) -> DataFrame:
    """One row for the calendar month holding ``target_month``: count and fraud rate.

    The argument is echoed untruncated. The filter is on ``transaction_month``, so a
    read of the partitioned fact table only touches that month's folder.
    """
    target = F.lit(target_month).cast("date")
    month = facts.where(F.col(MONTH_COLUMN) == F.trunc(target, "month"))
    return month.agg(*_volume()).select(
        target.alias("target_month"),
        F.col("total_transactions"),
        rate_pct(F.col("total_fraud"), F.col("total_transactions")).alias("fraud_rate_pct"),
    )


def month_stats_all(facts: DataFrame, months: list[_dt.date] = PERIOD_MONTHS) -> DataFrame:
    """Count and fraud rate for each month of the fact period, empty months included."""
    spark = facts.sparkSession
    calendar = spark.createDataFrame([(m,) for m in months], "target_month date")
    counts = facts.groupBy(F.col(MONTH_COLUMN).alias("target_month")).agg(*_volume())
    return (
        calendar.join(counts, "target_month", "left")
        .select(
            "target_month",
            F.coalesce(F.col("total_transactions"), F.lit(0)).cast("bigint").alias("total_transactions"),
            rate_pct(F.col("total_fraud"), F.col("total_transactions")).alias("fraud_rate_pct"),
        )
        .orderBy("target_month")
    )


def high_risk_count(facts: DataFrame, amt_threshold: Decimal | str = Decimal("1000.00")) -> DataFrame:
    """One row: the threshold and the number of fraud rows strictly above it."""
    threshold = F.lit(Decimal(str(amt_threshold))).cast("decimal(12,2)")
    flagged = facts.where((_flag() == 1) & (_amt() > threshold))
    return flagged.agg(F.count(F.lit(1)).alias("flagged_count")).select(
        threshold.alias("amt_threshold"), "flagged_count"
    )


def review_queue(facts: DataFrame, amt_threshold: Decimal | str = Decimal("1000.00")) -> DataFrame:
    """Every fraud row strictly above the threshold, with the nine fact columns."""
    threshold = F.lit(Decimal(str(amt_threshold))).cast("decimal(12,2)")
    return facts.where((_flag() == 1) & (_amt() > threshold)).select(*FACT_COLUMNS).orderBy(_amt().desc(), *_row_order())


def repeated_fraud_amounts(facts: DataFrame, min_count: int = 5) -> DataFrame:
    """(month, cent amount) pairs of fraud rows occurring at least ``min_count`` times."""
    return (
        facts.where((_flag() == 1) & _amt().isNotNull())
        .groupBy(MONTH_COLUMN, "TransactionAmt")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= min_count)
        .orderBy(MONTH_COLUMN, F.col("occurrences").desc(), "TransactionAmt")
    )


# --- percentiles ----------------------------------------------------------------


def fraud_rows(facts: DataFrame) -> DataFrame:
    return facts.where(_flag() == 1)


def p95_fraud_amount(facts: DataFrame, q: float = 0.95) -> DataFrame:
    """One row, ``p``: the exact continuous percentile of non-null fraud amounts.

    Computed by two counting passes (see :mod:`cardwatch.operators.quantiles`), so no
    task holds all distinct amounts; :func:`high_value_fraud_approx` needs one pass.
    """
    return exact_quantile(fraud_rows(facts), "TransactionAmt", q).select(F.col("value").alias("p"))


HIGH_VALUE_COLUMNS = ["TransactionID", "TransactionDT", "TransactionAmt", "card4", "card6", "ProductCD", "P_emaildomain"]


def high_value_fraud(facts: DataFrame, q: float = 0.95) -> DataFrame:
    """Fraud rows strictly above the exact ``q`` percentile of fraud amounts, largest first."""
    threshold = p95_fraud_amount(facts, q).scalar()
    return (
        fraud_rows(facts)
        .where(_amt().cast("double") > threshold)
        .select(*HIGH_VALUE_COLUMNS)
        .orderBy(_amt().desc(), *_row_order())
    )


def high_value_fraud_approx(facts: DataFrame, q: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """As :func:`high_value_fraud` with a sketch threshold (rank error about n / accuracy).

    ``percentile_approx`` keeps a fixed-size summary per task and merges summaries,
    so it needs bounded memory whatever the number of rows or distinct amounts.
    """
    threshold = fraud_rows(facts).agg(F.percentile_approx(_amt().cast("double"), F.lit(q), F.lit(accuracy))).scalar()
    return (
        fraud_rows(facts)
        .where(_amt().cast("double") > threshold)
        .select(*HIGH_VALUE_COLUMNS)
        .orderBy(_amt().desc(), *_row_order())
    )


def high_value_summary(facts: DataFrame, q: float = 0.95) -> DataFrame:
    """One row: the percentile threshold, how many fraud rows exceed it, their mean amount."""
    fraud = fraud_rows(facts)
    threshold = p95_fraud_amount(facts, q)
    above = fraud.where(_amt().cast("double") > threshold.scalar()).agg(
        F.count(F.lit(1)).alias("high_value_count"), exact_mean(_amt()).alias("avg_high_value_amt")
    )
    return above.select(
        threshold.scalar().alias("p95_fraud_amt"), "high_value_count", "avg_high_value_amt"
    )


def high_value_fraud_by_network(facts: DataFrame, q: float = 0.95) -> DataFrame:
    """High-value fraud rows grouped by card network: count, total and largest amount."""
    return (
        high_value_fraud(facts, q)
        .groupBy(F.col("card4").alias("card_network"))
        .agg(
            F.count(F.lit(1)).alias("high_value_count"),
            round2(F.sum(_amt())).alias("total_high_value_amt"),
            round2(F.max(_amt())).alias("max_high_value_amt"),
        )
        .orderBy("card_network")
    )


def amount_quantiles_by_network(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per card network with amounts: exact count and sketch p50, p90 and p99.

    One aggregation with map-side merge of fixed-size sketches, so a network holding
    most rows costs no more memory than a small one.
    """
    qs = F.percentile_approx(_amt().cast("double"), F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), F.lit(accuracy))
    return (
        facts.where(_amt().isNotNull())
        .groupBy(F.col("card4").alias("card_network"))
        .agg(F.count(_amt()).alias("amount_count"), qs.alias("_q"))
        .select(
            "card_network",
            "amount_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
        .orderBy("card_network")
    )


# --- rank within month ------------------------------------------------------------


def _ranked_fraud(facts: DataFrame, k: int) -> DataFrame:
    # Null amounts rank first, ties share a rank; the rank filter lets Spark keep only
    # the top rows per month inside each task before the shuffle.
    w = Window.partitionBy(MONTH_COLUMN).orderBy(_amt().desc_nulls_first())
    return fraud_rows(facts).withColumn("rank_in_month", F.rank().over(w)).where(F.col("rank_in_month") <= k)


def top_fraud_per_month(facts: DataFrame, k: int = 5) -> DataFrame:
    """Fraud rows ranked by amount within their month, ranks up to ``k`` (ties kept)."""
    return (
        _ranked_fraud(facts, k)
        .select("TransactionID", "TransactionDT", "TransactionAmt", "card4", MONTH_COLUMN, "rank_in_month")
        .orderBy(MONTH_COLUMN, "rank_in_month", *_row_order())
    )


def top_fraud_full_rows(facts: DataFrame, k: int = 5) -> DataFrame:
    """As :func:`top_fraud_per_month` with the nine fact columns and no month column."""
    return _ranked_fraud(facts, k).select(*FACT_COLUMNS, "rank_in_month")


# --- neighbours on the same card network -----------------------------------------


def _known_network(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("card4") != F.lit(UNKNOWN))


def _previous_columns(df: DataFrame, prev: str = "prev_transaction_amt") -> DataFrame:
    ratio = F.when(F.col(prev) != 0, round2(F.try_divide(_amt(), F.col(prev))))
    return df.select(
        "TransactionID",
        "TransactionDT",
        "TransactionAmt",
        "card4",
        "isFraud",
        F.col(prev).alias("prev_transaction_amt"),
        (_amt() - F.col(prev)).alias("amt_delta"),
        ratio.alias("amt_ratio_vs_prev"),
    )


# All that the ordered reports read; other columns would be shuffled and stored for nothing.
SEQUENCE_COLUMNS = ["TransactionID", "TransactionDT", "TransactionAmt", "card4", "isFraud"]


def previous_amount(facts: DataFrame, limit: int = 100) -> DataFrame:
    """Each of the first ``limit`` rows (known networks) with the previous amount on its network.

    A row's predecessor on its network comes earlier in row order, so it is among the
    first ``limit`` rows too: taking the top rows first and then the window is exact,
    and the window runs over ``limit`` rows only.
    """
    first = _known_network(facts).orderBy(*_row_order()).limit(limit)
    w = Window.partitionBy("card4").orderBy(*_row_order())
    return _previous_columns(first.withColumn("prev_transaction_amt", F.lag(_amt()).over(w))).orderBy(*_row_order())


def previous_amount_all(facts: DataFrame, segments: int | None = None) -> DataFrame:
    """Every known-network row with the previous amount on its network, change and ratio."""
    known = _known_network(facts).select(*SEQUENCE_COLUMNS)
    with_prev = with_neighbour(
        known, ["card4"], ROW_ORDER, {"TransactionAmt": "prev_transaction_amt"}, "previous", segments
    )
    return _previous_columns(with_prev)


def next_transaction(facts: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` rows (known networks) with the next amount and label on their network.

    The first rows hold at most ``limit`` of one network, so their successors are among the first
    ``limit + 1`` of each network, which every task picks out before the shuffle.
    """
    w = Window.partitionBy("card4").orderBy(*_row_order())
    early = _known_network(facts).select(*SEQUENCE_COLUMNS, F.row_number().over(w).alias("_n")).where(F.col("_n") <= limit + 1)
    following = {"next_transaction_amt": F.lead(_amt()).over(w), "next_is_fraud": F.lead(_flag()).over(w)}
    return early.drop("_n").withColumns(following).orderBy(*_row_order()).limit(limit)


def next_transaction_all(facts: DataFrame, segments: int | None = None) -> DataFrame:
    """Every known-network row with the next amount and label on its network."""
    known = _known_network(facts).select(*SEQUENCE_COLUMNS)
    out = with_neighbour(
        known,
        ["card4"],
        ROW_ORDER,
        {"TransactionAmt": "next_transaction_amt", "isFraud": "next_is_fraud"},
        "next",
        segments,
    )
    return out.select(
        "TransactionID", "TransactionDT", "TransactionAmt", "card4", "isFraud", "next_transaction_amt", "next_is_fraud"
    )


def probe_then_fraud(
    facts: DataFrame,
    small: Decimal | str = Decimal("5.00"),
    large: Decimal | str = Decimal("500.00"),
    segments: int | None = None,
) -> DataFrame:
    """Small probes (0 < amount <= small) whose next row on the network is a large fraud."""
    known = _known_network(facts).select(*SEQUENCE_COLUMNS)
    out = with_neighbour(
        known,
        ["card4"],
        ROW_ORDER,
        {
            "TransactionID": "next_transaction_id",
            "TransactionDT": "next_transaction_dt",
            "TransactionAmt": "next_transaction_amt",
            "isFraud": "_next_flag",
        },
        "next",
        segments,
    )
    small_c = F.lit(Decimal(str(small)))
    large_c = F.lit(Decimal(str(large)))
    return (
        out.where(
            (_amt() > 0) & (_amt() <= small_c) & (F.col("_next_flag") == 1) & (F.col("next_transaction_amt") >= large_c)
        )
        .select(
            "TransactionID",
            "TransactionDT",
            "TransactionAmt",
            "card4",
            "next_transaction_id",
            "next_transaction_dt",
            "next_transaction_amt",
        )
        .orderBy(*_row_order())
    )


def fraud_spikes(facts: DataFrame, top: int = 20, segments: int | None = None) -> DataFrame:
    """The ``top`` largest amount ratios between consecutive fraud rows of a network.

    Fraud rows are taken first, so the previous row is the previous fraud row; all
    networks count, 'unknown' included. Ties on the ratio go by row order.
    """
    fraud = fraud_rows(facts).select("TransactionID", "TransactionDT", "TransactionAmt", "card4")
    with_prev = with_neighbour(fraud, ["card4"], ROW_ORDER, {"TransactionAmt": "prev_amt"}, "previous", segments)
    ratio = F.when(F.col("prev_amt") != 0, round2(F.try_divide(_amt(), F.col("prev_amt"))))
    return (
        with_prev.withColumn("spike_ratio", ratio)
        .orderBy(F.col("spike_ratio").desc_nulls_last(), *_row_order())
        .limit(top)
        .select("TransactionID", "TransactionAmt", "prev_amt", "spike_ratio")
    )


# --- running exposure --------------------------------------------------------------


def _exposure_sums() -> dict:
    return {
        "cumulative_fraud_amt": fraud_amount(_amt(), _flag()),
        "running_fraud_count": _flag().cast("bigint"),
    }


def _exposure_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return df.select(
        "TransactionID",
        "TransactionDT",
        "TransactionAmt",
        "isFraud",
        *(extra or []),
        F.col("cumulative_fraud_amt").cast("double").alias("cumulative_fraud_amt"),
        F.col("running_fraud_count").cast("bigint").alias("running_fraud_count"),
    )


def running_exposure(facts: DataFrame, limit: int = 100) -> DataFrame:
    """Cumulative fraud amount and count over all rows in row order, first ``limit`` rows.

    The frame only looks back, so the first rows are taken first and the running sums
    run over ``limit`` rows.
    """
    first = facts.orderBy(*_row_order()).limit(limit)
    w = Window.orderBy(*_row_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {k: F.sum(v).over(w) for k, v in _exposure_sums().items()}
    return _exposure_columns(first.withColumns(sums)).orderBy(*_row_order())


def running_exposure_all(facts: DataFrame, segments: int | None = None) -> DataFrame:
    """Cumulative fraud amount and count over all rows in row order, for every row."""
    return _exposure_columns(running_sum(facts.select(*SEQUENCE_COLUMNS), [], ROW_ORDER, _exposure_sums(), segments))


def monthly_running_exposure(facts: DataFrame, segments: int | None = None) -> DataFrame:
    """Cumulative fraud amount and count that restart at every UTC month."""
    out = running_sum(facts.select(*SEQUENCE_COLUMNS, MONTH_COLUMN), [MONTH_COLUMN], ROW_ORDER, _exposure_sums(), segments)
    return _exposure_columns(out, [MONTH_COLUMN])


# --- identity ----------------------------------------------------------------------


def fraud_by_device(enriched: DataFrame) -> DataFrame:
    """Volume, fraud count and rate per device type of identity-enriched fact rows."""
    return (
        device_type(enriched)
        .groupBy("device_type")
        .agg(*_volume())
        .select("device_type", "total_transactions", "total_fraud", _rate().alias("fraud_rate_pct"))
        .orderBy("device_type")
    )


def identity_coverage_monthly(enriched: DataFrame) -> DataFrame:
    """Per month: rows, rows with a matched identity, and fraud rates with and without one."""
    matched = F.col("identity_status") == "matched"
    return (
        enriched.groupBy(MONTH_COLUMN)
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(matched).alias("with_identity"),
            F.sum(F.when(matched, _flag())).alias("_fw"),
            F.sum(F.when(~matched, _flag())).alias("_fo"),
        )
        .select(
            MONTH_COLUMN,
            "total_transactions",
            "with_identity",
            rate_pct(F.col("_fw"), F.col("with_identity")).alias("fraud_rate_with_identity_pct"),
            rate_pct(F.col("_fo"), F.col("total_transactions") - F.col("with_identity")).alias(
                "fraud_rate_without_identity_pct"
            ),
        )
        .orderBy(MONTH_COLUMN)
    )


# --- per card ------------------------------------------------------------------------


def card_fraud_profile(cleaned: DataFrame, key_columns: list[str] | None = None) -> DataFrame:
    """Per card1 over distinct cleaned rows: volume, fraud count and rate, amount, networks.

    Rows identical in every column count once. They are told apart by a digest, so copies
    collapse before the shuffle and only four columns travel.
    """
    keys = key_columns or ["TransactionID", "TransactionDT"]
    wanted = ["card1", "isFraud", "TransactionAmt", "card4"]
    rows = cleaned.select(*dict.fromkeys([*keys, *wanted]), row_digest(cleaned).alias("_digest")).distinct()
    finite = F.when(~F.col("TransactionAmt").isin(float("inf"), float("-inf")), F.col("TransactionAmt"))
    return (
        rows.groupBy("card1")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("isFraud").cast("bigint").alias("fraud_transactions"),
            F.coalesce(F.sum(finite), F.lit(0.0)).alias("total_amt"),
            F.count_distinct("card4").alias("networks"),
        )
        .select(
            "card1",
            "transactions",
            "fraud_transactions",
            rate_pct(F.col("fraud_transactions"), F.col("transactions")).alias("fraud_rate_pct"),
            "total_amt",
            "networks",
        )
        .orderBy(F.col("transactions").desc(), "card1")
    )


# --- amount bands ----------------------------------------------------------------------

# Amount bands in cents-exact bounds: (name, lower bound inclusive, upper bound exclusive).
AMOUNT_BANDS = [
    ("refund", None, Decimal("0")),
    ("0-10", Decimal("0"), Decimal("10")),
    ("10-100", Decimal("10"), Decimal("100")),
    ("100-1000", Decimal("100"), Decimal("1000")),
    ("1000+", Decimal("1000"), None),
]


def _band() -> F.Column:
    band = F.when(_amt().isNull(), F.lit("missing"))
    for name, lo, hi in AMOUNT_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (_amt() >= F.lit(lo))
        if hi is not None:
            cond = cond & (_amt() < F.lit(hi))
        band = band.when(cond, F.lit(name))
    return band


def fraud_by_amount_band(facts: DataFrame) -> DataFrame:
    """Volume, fraud count, fraud rate and fraud amount per amount band (refunds and missing apart).

    Shows where fraud concentrates by value: card testing sits in the lowest band,
    account takeover in the highest.
    """
    order = F.array_position(F.array(*[F.lit(n) for n, _, _ in AMOUNT_BANDS], F.lit("missing")), F.col("amount_band"))
    return (
        facts.groupBy(_band().alias("amount_band"))
        .agg(*_volume(), fraud_sum(_amt(), _flag()).alias("total_fraud_amt"))
        .select("amount_band", "total_transactions", "total_fraud", _rate().alias("fraud_rate_pct"), "total_fraud_amt")
        .orderBy(order)
    )
