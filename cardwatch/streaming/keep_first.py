"""Exactly-once "first row per key wins" for micro-batches.

Structured Streaming hands each micro-batch to :class:`KeepFirstWriter`, which

* sets aside rows that failed a check (with their reason);
* keeps, per key, the earliest row in stream order, unless an earlier micro-batch
  already kept one for that key, however long ago;
* records every later row of a kept key: identical repeats are dropped, differing
  ones are set aside as ``duplicate_key``, and all are listed as re-deliveries.

Kept rows are appended to a month-partitioned table. Every output is written under
a ``_batch=<id>`` partition with dynamic overwrite and earlier keys are read only
from batches below the current id, so when Spark re-runs a micro-batch after a
failure the batch replaces its own output and nothing is lost or counted twice. A
marker written after all outputs of a micro-batch makes a re-run of a completed
batch a no-op, so readers of the kept table never see its files twice.
Earlier rows are read from the kept table itself, and only from the partitions that
the micro-batch's own keys fall in.

Reports are tables of what is worth telling about newly kept rows, such as alerts.
They are written with the micro-batch that kept the rows, so each row is reported once,
however late it came.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.session import path_exists

BATCH_COLUMN = "_batch"
ORDER = "_order"


class KeepFirstWriter:
    """``foreachBatch`` function; see the module docstring.

    ``batch`` rows carry the key columns, ``_order`` (a sortable stream position),
    the value columns compared between repeats, ``reason`` (null when the row passed
    its checks), ``partition_by`` columns for the kept table and any ``extra`` columns
    copied to the kept, set-aside and re-delivery tables.
    """

    def __init__(
        self,
        out_dir: str,
        key_columns: list[str],
        value_columns: list[str],
        partition_by: list[str],
        extra_columns: list[str] | None = None,
        quarantine_differing: bool = False,
        reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self.kept_path = os.path.join(out_dir, "kept")
        self.reports = {os.path.join(out_dir, name): report for name, report in (reports or {}).items()}
        self.rejects_path = os.path.join(out_dir, "quarantine")
        self.repeats_path = os.path.join(out_dir, "redelivered")
        self.done_path = os.path.join(out_dir, "_written_batches")
        self.keys = key_columns
        self.values = value_columns
        self.partition_by = partition_by
        self.extra = extra_columns or []
        self.quarantine_differing = quarantine_differing
        # Partition columns that are functions of the key (the month of TransactionDT) join
        # along, so reading earlier kept keys prunes to the months the micro-batch touches.
        self._join_keys = [*key_columns, *[c for c in partition_by if c not in key_columns]]

    def _earlier_kept(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        spark = batch.sparkSession
        if not path_exists(spark, self.kept_path):
            return None
        columns = [*dict.fromkeys([*self._join_keys, ORDER, *self.values])]
        # Declared, because a table without any kept row yet has no file to take it from.
        schema = T.StructType([*(batch.schema[c] for c in columns), T.StructField(BATCH_COLUMN, T.LongType())])
        kept = spark.read.schema(schema).parquet(self.kept_path).where(F.col(BATCH_COLUMN) < batch_id)
        for column in self.partition_by:
            # A few values (months), as literals, so that only their folders are read.
            kept = kept.where(F.col(column).isin([r[0] for r in batch.select(column).distinct().collect()]))
        return kept.select(
            *self._join_keys, F.col(ORDER).alias("_kept_order"), F.struct(*self.values).alias("_kept_values")
        )

    @staticmethod
    def _write(df: DataFrame, path: str, partition_by: list[str]) -> None:
        spark = df.sparkSession
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    def _marker(self, batch_id: int) -> str:
        return os.path.join(self.done_path, f"batch={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A micro-batch whose outputs were all written is not written again when Spark
        # re-runs it after a failure, so streams reading the kept table never see a
        # second copy of its files.
        if path_exists(spark, os.path.join(self._marker(batch_id), "_SUCCESS")):
            return
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()
        spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("overwrite").parquet(self._marker(batch_id))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN)
        failed = batch.where(F.col("reason").isNotNull())
        ok = batch.where(F.col("reason").isNull())
        firsts = ok.groupBy(*self._join_keys).agg(
            F.min(F.struct(F.col(ORDER), *[F.col(v) for v in self.values])).alias("_f")
        )
        earlier = self._earlier_kept(batch, batch_id)
        if earlier is not None:
            firsts = firsts.join(earlier, self._join_keys, "left")
        else:
            firsts = firsts.withColumn("_kept_order", F.lit(None).cast(ok.schema[ORDER].dataType)).withColumn(
                "_kept_values", F.lit(None)
            )
        first_order = F.coalesce(F.col("_kept_order"), F.col("_f." + ORDER))
        first_values = F.when(F.col("_kept_order").isNotNull(), F.col("_kept_values")).otherwise(
            F.struct(*[F.col("_f." + v).alias(v) for v in self.values])
        )
        rows = ok.join(
            firsts.select(
                *self._join_keys,
                first_order.alias("_first_order"),
                first_values.alias("_first_values"),
                F.col("_kept_order").isNotNull().alias("_kept_before"),
            ),
            self._join_keys,
        )
        is_kept = ~F.col("_kept_before") & (F.col(ORDER) == F.col("_first_order"))
        kept = rows.where(is_kept)
        repeats = rows.where(~is_kept)
        differs = ~F.struct(*self.values).eqNullSafe(F.col("_first_values"))

        keep_cols = [*self.keys, ORDER, *self.values, *self.extra]
        set_aside = failed.select(*self.keys, ORDER, *self.extra, "reason")
        if self.quarantine_differing:
            set_aside = set_aside.unionByName(
                repeats.where(differs).select(*self.keys, ORDER, *self.extra, F.lit("duplicate_key").alias("reason"))
            )
        self._write(set_aside.select("*", tag), self.rejects_path, [BATCH_COLUMN])
        self._write(
            repeats.select(*self.keys, ORDER, F.col("_first_order").alias("_first_order"), differs.alias("differs"), *self.extra, tag),
            self.repeats_path,
            [BATCH_COLUMN],
        )
        for path, report in self.reports.items():
            self._write(report(kept).select("*", tag), path, [BATCH_COLUMN])
        # Kept rows go last: other streams read this table.
        self._write(
            kept.select(*dict.fromkeys(keep_cols + self.partition_by), tag), self.kept_path, [*self.partition_by, BATCH_COLUMN]
        )
