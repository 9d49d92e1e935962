"""The month-partitioned fact table on Parquet.

Rows are written under ``transaction_month=<first day>`` folders, balanced across
tasks (a large month is split over several files rather than one task) and sorted
within each file by flag, network and amount so Parquet row-group statistics let
selective reads skip data. A full load is a folder of its own that is published in one
step; earlier loads stay until someone removes them. Rows can be added as loads of their
own, published in the same way. Corrections replace single months of the current load with
dynamic overwrite, which swaps each month in at commit.
"""

from __future__ import annotations

import datetime as _dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.timecols import utc_timestamp
from cardwatch.schema import FACT_SCHEMA, MONTH_COLUMN
from cardwatch.session import path_exists

FACT_TABLE_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField(MONTH_COLUMN, T.DateType(), True)])
CLUSTER_COLUMNS = ["isFraud", "card4", "TransactionAmt"]
LOADS, PUBLISHED = "loads", "_published"
# Ends the names of loads that add rows to those before them.
ADDED = "-added"


def write_fact_table(facts: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` by fact rows (with ``transaction_month``).

    The rows go to a new load folder, which becomes the table when its name is published as an empty
    file. A run that fails before leaves the previous load in place.
    """
    load = _new_load()
    _write_months(facts, _folder(path, load), "static")
    _publish(facts.sparkSession, path, load)


def add_facts(facts: DataFrame, path: str, beside: dict[str, DataFrame]) -> None:
    """Add fact rows to the table, and rows to the tables that are kept beside it, in one step.

    Nothing is visible before all of it is. What a stopped run has written is never read.
    """
    load = _new_load() + ADDED
    for name, rows in beside.items():
        rows.write.parquet(os.path.join(path, name, load))
    _write_months(facts, _folder(path, load), "static")
    _publish(facts.sparkSession, path, load)


def read_beside(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    """All rows added to a table kept beside the fact table; none if there is no such table yet."""
    added = [os.path.join(path, name, load) for load in _published(spark, path) if load.endswith(ADDED)]
    return spark.read.schema(schema).parquet(*added) if added else spark.createDataFrame([], schema)


def read_last_beside(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame | None:
    """The rows last added to a table kept beside the fact table, since its last full load."""
    loads = _published(spark, path)
    full = max((load for load in loads if not load.endswith(ADDED)), default="")
    folders = (os.path.join(path, name, load) for load in reversed(loads) if load > full)
    last = next((folder for folder in folders if path_exists(spark, folder)), None)
    return spark.read.schema(schema).parquet(last) if last else None


def replace_months(facts: DataFrame, path: str) -> None:
    """Replace only the months that ``facts`` has rows of, in the current load.

    Rows that were added since the last full load are first written as one load with it.
    """
    unite_loads(facts.sparkSession, path)
    _write_months(facts, current_load(facts.sparkSession, path), "dynamic")


def rewrite_months(facts: DataFrame, path: str) -> None:
    """Replace the months that ``facts`` has rows of, where ``facts`` come from the table itself.

    The rows are not dealt anew, since the files that they come from are already balanced. Months are
    swapped in after all rows are written, so the table can be read meanwhile. It must be a single load
    (:func:`unite_loads`).
    """
    _write_sorted(facts, current_load(facts.sparkSession, path), "dynamic")


def unite_loads(spark: SparkSession, path: str) -> None:
    """Write the last full load and the rows added since as one load, if there are any."""
    if len(current_loads(spark, path)) > 1:
        write_fact_table(read_fact_table(spark, path), path)


def current_load(spark: SparkSession, path: str) -> str:
    """The folder of the last full load; ``path`` itself if it is a plain partitioned folder."""
    return current_loads(spark, path)[0]


def current_loads(spark: SparkSession, path: str) -> list[str]:
    """The folders that make up the table: the last full load and those added since."""
    loads = _published(spark, path)
    full = max((load for load in loads if not load.endswith(ADDED)), default="")
    return [_folder(path, load) for load in loads if load >= full] or [path]


def _folder(path: str, load: str) -> str:
    # As the folder of a partition, so that several loads can be read as one table.
    return os.path.join(path, LOADS, f"load={load}")


def _new_load() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _publish(spark: SparkSession, path: str, load: str) -> None:
    fs, name = _file_system(spark, os.path.join(path, PUBLISHED, load))
    fs.create(name).close()


def _published(spark: SparkSession, path: str) -> list[str]:
    fs, published = _file_system(spark, os.path.join(path, PUBLISHED))
    return sorted(f.getPath().getName() for f in fs.listStatus(published)) if fs.exists(published) else []


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _write_months(facts: DataFrame, path: str, overwrite: str) -> None:
    _write_sorted(facts.hint("rebalance", MONTH_COLUMN), path, overwrite)


def _write_sorted(facts: DataFrame, path: str, overwrite: str) -> None:
    (
        facts.sortWithinPartitions(MONTH_COLUMN, *CLUSTER_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .partitionBy(MONTH_COLUMN)
        .parquet(path)
    )


def read_fact_table(spark: SparkSession, path: str, schema: T.StructType = FACT_TABLE_SCHEMA) -> DataFrame:
    """The fact table with its declared schema (month folders read as dates)."""
    reader, loads = spark.read.schema(schema), current_loads(spark, path)
    if len(loads) > 1:
        reader = reader.option("basePath", os.path.join(path, LOADS))
    return reader.parquet(*loads).select(*schema.names)


def read_time_range(spark: SparkSession, path: str, lo: _dt.datetime | str, hi: _dt.datetime | str) -> DataFrame:
    """Fact rows with lo <= TransactionDT < hi, reading only the months that overlap.

    The filter on the partition column prunes month folders; the filter on the time
    itself is pushed into the Parquet scan.
    """
    lo_ts, hi_ts = utc_timestamp(lo), utc_timestamp(hi)
    table = read_fact_table(spark, path)
    months = (F.col(MONTH_COLUMN) >= _month_of(lo)) & (F.col(MONTH_COLUMN) <= _month_of(hi, before=True))
    return table.where(months).where((F.col("TransactionDT") >= lo_ts) & (F.col("TransactionDT") < hi_ts))


def _month_of(value: _dt.datetime | str, before: bool = False) -> F.Column:
    """First day of the UTC month of an instant, or of the last instant before it."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc)
    if before:
        value -= _dt.timedelta(microseconds=1)
    return F.lit(_dt.date(value.year, value.month, 1))
