"""Ordered window operators that stay balanced whatever the shape of the data.

The reports look at the previous or next row of the same card network, or keep a
running total in time order. Written directly, ``Window.partitionBy("card4")`` puts
each network (a handful of values, one of them most of the data) into one task, and
an unpartitioned running total moves every row into a single partition. Splitting
by fixed time buckets does not help when one bucket (a burst, or many rows at one
instant) holds a large share of the rows.

Here rows are range-partitioned on the full sort key (partition columns, then the
order columns, which make the order total). Spark samples the key to choose the
range bounds, so every segment gets a similar number of rows even when one network,
one hour or one instant dominates. Each segment is a contiguous slice of the global
order, so:

* within a segment, a window ordered by the full key gives each row its neighbour;
* a segment's first row takes the last row of the previous non-empty segment (its
  last row takes the first row of the next one), from a summary with one row per
  segment, broadcast back because its size is bounded by the segment count;
* the neighbour counts only when it has the same partition key;
* a running sum adds the totals of all earlier segments of the same key.

Each segment is identified by its range partition; the segmented rows are
checkpointed to the shared checkpoint folder, so the rows and the segment summary
read the same assignment (and the lineage before it is cut).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import ensure_checkpoint_dir

_SEG = "_segment"
_EDGE = "_edge"
_KEY = "_key"


def default_segments(df: DataFrame) -> int:
    """Segment count: the session's shuffle partition count (at least 2)."""
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _segmented(df: DataFrame, sort_cols: list[str], segments: int) -> DataFrame:
    ranged = df.repartitionByRange(segments, *[F.col(c).asc_nulls_first() for c in sort_cols])
    # The segment id is the range partition. Hash-partitioning on it lets every window
    # below run per segment, and the checkpoint fixes the assignment: the rows and the
    # segment summary must see the same range bounds, which a recomputed (re-sampled)
    # range shuffle would not guarantee.
    segmented = ranged.withColumn(_SEG, F.spark_partition_id()).repartition(segments, _SEG)
    ensure_checkpoint_dir(df.sparkSession)
    return segmented.checkpoint(eager=True)


def _key(partition_cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in partition_cols]) if partition_cols else F.lit(0)


def with_neighbour(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    value_cols: dict[str, str],
    direction: str = "previous",
    segments: int | None = None,
) -> DataFrame:
    """Add the value of the previous (or next) row of the same partition key.

    ``value_cols`` maps an input column to the output column that receives its
    neighbour's value; the first (or last) row of a key gets null. ``order_cols``
    must make the order within a key total. Nulls among the neighbour's values are
    returned as they are, not skipped.
    """
    segments = segments or default_segments(df)
    sort_cols = [*partition_cols, *order_cols]
    data = _segmented(df.withColumn(_KEY, _key(partition_cols)), sort_cols, segments)
    within = Window.partitionBy(_SEG).orderBy(*[F.col(c).asc_nulls_first() for c in sort_cols])
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    previous = direction == "previous"
    shift = F.lag if previous else F.lead
    edge_value = F.last if previous else F.first
    carried = {_KEY: "_n_key", **{src: f"_n_{dst}" for src, dst in value_cols.items()}}
    windowed = data.select(
        *df.columns,
        _SEG,
        _KEY,
        # A segment's first row (previous) or last row (next) takes its neighbour across the edge.
        shift(F.lit(1)).over(within).isNull().alias(_EDGE),
        *[shift(F.col(src)).over(within).alias(dst) for src, dst in carried.items()],
        *[edge_value(F.col(src)).over(whole).alias(f"_e{dst}") for src, dst in carried.items()],
    )
    summary = windowed.where(F.col(_EDGE)).select(_SEG, *[F.col(f"_e{dst}") for dst in carried.values()])
    across = Window.orderBy(_SEG)
    carry = summary.select(
        _SEG,
        F.lit(True).alias(_EDGE),
        *[shift(F.col(f"_e{dst}")).over(across).alias(f"_c{dst}") for dst in carried.values()],
    )
    # One row per non-empty segment: bounded by the segment count, so broadcast.
    joined = windowed.join(F.broadcast(carry), [_SEG, _EDGE], "left")

    def neighbour(dst: str) -> Column:
        return F.when(F.col(_EDGE), F.col(f"_c{dst}")).otherwise(F.col(dst))

    same_key = neighbour("_n_key").eqNullSafe(F.col(_KEY))
    return joined.select(
        *df.columns,
        *[F.when(same_key, neighbour(f"_n_{dst}")).alias(dst) for dst in value_cols.values()],
    )


def running_sum(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    sums: dict[str, Column],
    segments: int | None = None,
) -> DataFrame:
    """Add running sums (rows up to and including the current one, in order) per partition key.

    ``sums`` maps an output column to the per-row value to accumulate. As with SQL
    ``SUM`` over a ROWS frame, nulls add nothing and the total stays null until the
    first non-null value. With no ``partition_cols`` the sum runs over all rows, still
    spread over all segments.
    """
    segments = segments or default_segments(df)
    sort_cols = [*partition_cols, *order_cols]
    data = _segmented(df.withColumns({f"_x_{k}": v for k, v in sums.items()}), sort_cols, segments)
    within = (
        Window.partitionBy(_SEG, *partition_cols)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = data.select(
        *data.columns, *[F.sum(F.col(f"_x_{k}")).over(within).alias(f"_local_{k}") for k in sums]
    )
    # Totals per (segment, key): a segment holds a contiguous slice of keys, so this has
    # about one row per segment plus one per key, never one per row.
    totals = data.groupBy(_SEG, *partition_cols).agg(*[F.sum(F.col(f"_x_{k}")).alias(f"_tot_{k}") for k in sums])
    earlier = Window.partitionBy(*partition_cols).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _SEG, *partition_cols, *[F.sum(F.col(f"_tot_{k}")).over(earlier).alias(f"_off_{k}") for k in sums]
    )
    joined = local.join(offsets, [_SEG, *partition_cols], "left")
    return joined.select(
        *df.columns,
        *[
            F.coalesce(
                F.col(f"_local_{k}") + F.col(f"_off_{k}"), F.col(f"_local_{k}"), F.col(f"_off_{k}")
            ).alias(k)
            for k in sums
        ],
    )
