"""A fact table in the catalogue that is published in versions, for views that stay valid.

``<table>_loads`` holds the rows that were ever loaded, in partitions by load and month. Each row of
``<table>_versions`` is a version of the table: which load every month is read from. The view ``<table>``
shows the newest version, so a load becomes visible as a whole when its version is added, and months that
a correction doesn't touch aren't written again. One job at a time may publish.
"""

from __future__ import annotations

import datetime as _dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.schema import FACT_COLUMNS, FACT_SCHEMA, MONTH_COLUMN
from cardwatch.sinks.fact_table import CLUSTER_COLUMNS

MONTHS = f"ARRAY<STRUCT<{MONTH_COLUMN}: DATE, load: STRING>>"


def create_published_table(spark: SparkSession, table: str, path: str) -> None:
    """Create the table, without rows, with its files below ``path``."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA)
    loads, versions = (os.path.join(path, name) for name in ("loads", "versions"))
    spark.sql(
        f"CREATE TABLE {table}_loads ({columns}, load STRING, {MONTH_COLUMN} DATE) USING parquet "
        f"PARTITIONED BY (load, {MONTH_COLUMN}) LOCATION '{loads}'"
    )
    spark.sql(
        f"CREATE TABLE {table}_versions (months {MONTHS}, version BIGINT) USING parquet "
        f"PARTITIONED BY (version) LOCATION '{versions}'"
    )
    # The comparison lets Spark read only the partitions that the version names.
    spark.sql(
        f"""
        CREATE VIEW {table} AS
        SELECT {', '.join(FACT_COLUMNS)}, {MONTH_COLUMN} FROM {table}_loads
        JOIN (SELECT * FROM (SELECT inline(max_by(months, version)) FROM {table}_versions) WHERE load > '')
        USING (load, {MONTH_COLUMN})
        """
    )


def publish(facts: DataFrame, table: str, months: list[_dt.date] | None = None) -> None:
    """Make ``facts`` the content of the table, or only that of the given months.

    A month that is given but has no rows is emptied. A run that fails changes nothing that readers see.
    """
    spark, load = facts.sparkSession, uuid.uuid4().hex
    rows = facts if months is None else facts.where(F.col(MONTH_COLUMN).isin(months))
    (
        rows.select(*FACT_COLUMNS, F.lit(load).alias("load"), MONTH_COLUMN)
        .hint("rebalance", MONTH_COLUMN)
        .sortWithinPartitions(MONTH_COLUMN, *CLUSTER_COLUMNS)
        .write.insertInto(f"{table}_loads")
    )
    written = spark.table(f"{table}_loads").where(F.col("load") == load).select(MONTH_COLUMN, "load").distinct()
    listed = [tuple(r) for r in written.collect()]
    if months is not None:
        current = spark.table(f"{table}_versions").select(F.inline(F.max_by("months", "version")))
        listed += [tuple(r) for r in current.collect() if r[0] not in months]
    version = spark.createDataFrame([(listed, time.time_ns())], f"months {MONTHS}, version BIGINT")
    version.coalesce(1).write.insertInto(f"{table}_versions")
