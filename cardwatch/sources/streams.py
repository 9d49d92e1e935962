"""Streaming readers: a table folder read as a stream of files.

In production the authorisation feed would come from a message bus and the
transaction file from a landing folder that grows; both arrive here as Parquet
files, read with Structured Streaming's file source so every downstream operator
is the same one a bus source would feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import is_folder
from cardwatch.sources.tables import table_path


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``base_dir`` in arrival (modification) order.

    The table may be a folder of files or a single file.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return stream_folder(spark, path, schema, max_files_per_trigger)
    # A stream reads folders, so a single file is picked out of the one it lies in.
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(base_dir)


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a (possibly partitioned) table folder written by a job."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
