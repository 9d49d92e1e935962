"""Readers for the Parquet tables the jobs consume."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.quality import validate_source
from cardwatch.session import path_exists


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; later projections and filters are pushed into the scan.

    A missing table raises ``FileNotFoundError`` naming its path.
    """
    path = table_path(base_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return spark.read.parquet(path)


def read_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw transaction file (``txn_raw``)."""
    return read_table(spark, base_dir, "txn_raw")


def read_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device and identity records (``txn_identity``)."""
    return read_table(spark, base_dir, "txn_identity")


def read_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly correction and late-arrival batches (``txn_updates``)."""
    return read_table(spark, base_dir, "txn_updates")


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authorisation feed messages (``txn_feed``) as a batch."""
    return read_table(spark, base_dir, "txn_feed")


def read_drop_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the daily CSV drop files (``txn_files``)."""
    return read_table(spark, base_dir, "txn_files")


def read_validated(spark: SparkSession, path: str, fmt: str = "parquet", source_name: str | None = None, **options) -> DataFrame:
    """Read any Spark source and check it is non-empty with at least two columns."""
    df = spark.read.format(fmt).options(**options).load(path)
    validate_source(df, source_name or path)
    return df
