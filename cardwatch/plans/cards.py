"""Reports on single cards: signs that a card number is being tried out."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.fact import fact_rows
from cardwatch.schema import KEY_COLUMNS

DAY = 86_400
WEEK = 7 * DAY
# 2017-12-01T00:00:00Z, from which transaction times are counted.
EPOCH = 1_512_086_400


def with_card(raw: DataFrame) -> DataFrame:
    """Fact rows with the card number of their raw row; rows that share a key are copies."""
    cards = raw.select("TransactionID", F.timestamp_seconds(F.col("TransactionDT") + EPOCH).alias("TransactionDT"), "card1")
    return fact_rows(raw).join(cards.distinct(), KEY_COLUMNS)


def card_testing_cards(
    facts: DataFrame, small: Decimal | str = Decimal("5.00"), min_probes: int = 3
) -> DataFrame:
    """Cards with a fraud that ``min_probes`` small amounts precede by at most a day.

    ``facts`` are fact rows with ``card1``. A probe is an amount above 0 and at most ``small``. Returns per
    card: ``hits`` (such frauds), ``probes`` (different probes in the day before any hit), ``first_hit_dt``
    and ``hit_amt``.

    A card that makes up much of the table is spread over as many tasks as it has weeks.
    """
    second, amount = F.unix_seconds("TransactionDT"), F.col("TransactionAmt")
    rows = facts.select(
        "card1",
        "TransactionDT",
        "TransactionAmt",
        second.alias("at"),
        F.coalesce((amount > 0) & (amount <= F.lit(Decimal(str(small)))), F.lit(False)).alias("probe"),
        (F.col("isFraud") == 1).alias("fraud"),
    ).where("probe or fraud")
    counted = _with_past(rows, {"earlier": (F.col("probe").cast("long"), DAY)})
    marked = counted.withColumn("hit", F.col("fraud") & (F.col("earlier") >= min_probes)).drop("earlier", "latest")
    # With the time turned round, what follows a row lies before it.
    back = marked.withColumn("at", -F.col("at"))
    tested = _with_past(back, {"later": (F.col("hit").cast("long"), DAY)}).withColumn("tested", F.col("probe") & (F.col("later") > 0))
    return (
        tested.where("hit or tested")
        .groupBy("card1")
        .agg(
            F.count_if("hit").alias("hits"),
            F.count_if("tested").alias("probes"),
            F.min(F.when(F.col("hit"), F.col("TransactionDT"))).alias("first_hit_dt"),
            F.coalesce(F.sum(F.when(F.col("hit"), amount)), F.lit(Decimal(0))).cast("decimal(22,2)").alias("hit_amt"),
        )
    )


def card_velocity(facts: DataFrame) -> DataFrame:
    """For every fact row with ``card1``, how often and for how much the card was used before.

    Rows of the same second don't count. A card that makes up much of the table is spread over as many
    tasks as it has weeks.
    """
    rows = facts.select("TransactionID", "TransactionDT", "card1", "TransactionAmt", F.unix_seconds("TransactionDT").alias("at"))
    one, amount = F.lit(1).cast("long"), F.col("TransactionAmt")
    counts = {"txns_1h": (one, 3600), "txns_24h": (one, DAY), "txns_7d": (one, WEEK)}
    amounts = {"amt_24h": (amount, DAY), "amt_7d": (amount, WEEK)}
    return _with_past(rows, counts | amounts).select(
        "TransactionID",
        "TransactionDT",
        "card1",
        *counts,
        *[F.col(c).cast("decimal(22,2)").alias(c) for c in amounts],
        (F.col("at") - F.col("latest")).alias("seconds_since_last"),
    )


def _with_past(rows: DataFrame, sums: dict[str, tuple[Column, int]]) -> DataFrame:
    """Adds sums over the earlier rows of the same ``card1``, and ``latest``, the second of the last of them.

    ``sums`` gives the value to add up and for how many seconds after ``at`` a row counts. Every row enters
    running totals at its second and leaves them when its time is up, so the work grows with the number of
    rows, however many of them lie close together. The totals run within weeks, and each week goes on from
    the totals of the weeks before it.
    """
    step = F.col("step")
    totals = {name: F.sum(F.when(step == 0, value).when(step == seconds, -value)) for name, (value, seconds) in sums.items()}
    latest = F.max(F.when(step == 0, F.col("at")))
    steps = sorted({0, *(seconds for _, seconds in sums.values())})
    moved = rows.withColumn("step", F.explode(F.array(*map(F.lit, steps)))).withColumn("time", F.col("at") + step)
    moved = moved.withColumn("week", F.floor(F.col("time") / WEEK))

    within = Window.partitionBy("card1", "week").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    own = moved.withColumns({name: total.over(within) for name, total in totals.items()} | {"latest": latest.over(within)})
    weeks = moved.groupBy("card1", "week").agg(*[total.alias(name) for name, total in totals.items()], latest.alias("latest"))
    before = Window.partitionBy("card1").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    carried = weeks.select(
        "card1", "week", *[F.sum(name).over(before).alias(f"{name}_before") for name in sums], F.max("latest").over(before).alias("latest_before")
    )
    return own.where(step == 0).join(carried, ["card1", "week"]).select(
        *rows.columns,
        *[(F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))).alias(name) for name in sums],
        F.coalesce("latest", "latest_before").alias("latest"),
    )
