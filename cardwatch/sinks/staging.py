"""Intermediate tables in the shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.session import new_run_dir


def stage(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return the written table.

    What reads the result later neither recomputes ``df`` nor depends on the executors
    that computed it. ``file_rows`` is the most rows that a file may have; 0 sets no limit.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
