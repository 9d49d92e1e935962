"""The daily load: new CSV drop files are added to the fact table, each exactly once.

A ledger beside the table has one row per file that was offered. Ledger, fact rows and set-aside rows
become visible in one step, so a stopped run leaves no trace and the next one starts at the first file
that isn't in the ledger. All new files are loaded together, with the same result as one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timecols import utc_month
from cardwatch.operators.cleaning import clean_transactions
from cardwatch.operators.fact import REASON, conform, fact_projection, row_struct
from cardwatch.plans.run_record import recorded
from cardwatch.schema import FACT_COLUMNS, KEY_COLUMNS, MONTH_COLUMN
from cardwatch.session import ensure_utc, path_exists
from cardwatch.sinks.fact_table import add_facts, read_beside, read_fact_table
from cardwatch.sinks.staging import stage
from cardwatch.sources.csv_drop import file_status, read_drop_files

LEDGER, REJECTS = "file_ledger", "file_rejects"
LEDGER_SCHEMA = "file_name string, status string, rows_read bigint, rows_added bigint, rows_repeated bigint, rows_rejected bigint"
FILE = "file_name"
_VALUE_COLUMNS = [c for c in FACT_COLUMNS if c not in KEY_COLUMNS]


def read_ledger(spark: SparkSession, table_path: str) -> DataFrame:
    """What each file brought to the fact table at ``table_path``."""
    return read_beside(spark, table_path, LEDGER, LEDGER_SCHEMA)


def load_new_files(lines: DataFrame, table_path: str, max_files: int | None = None) -> DataFrame:
    """Add the rows of files that aren't in the ledger, and return the ledger.

    A row is rejected if it lacks its id, time or label or fails a fact check, or if its key has other
    values in the same file or in the table; it is repeated if the same row is there already. Files that
    the reader rejects add nothing. ``max_files`` commits only so many files, the first by name.
    """
    spark = lines.sparkSession
    ensure_utc(spark)
    new = lines.join(read_ledger(spark, table_path).select(FILE), FILE, "left_anti")
    if max_files:
        new = new.join(new.select(FILE).distinct().orderBy(FILE).limit(max_files), FILE, "left_semi")
    if not new.isEmpty():
        with recorded("daily files", table_path):
            new = stage(new, "new-files")
            cleaned = clean_transactions(read_drop_files(new), keep_amount_text=True, strict=False)
            rows = stage(conform(cleaned, carry=[FILE, "line_no"]), "file-rows")
            stored = read_fact_table(spark, table_path) if path_exists(spark, table_path) else None
            judged = stage(judge_keys(rows, stored), "file-keys")
            added = judged.where("added").select(*FACT_COLUMNS, utc_month(F.col("TransactionDT")).alias(MONTH_COLUMN))
            add_facts(added, table_path, {REJECTS: _rejects(rows, judged), LEDGER: _ledger(file_status(new), judged)})
    return read_ledger(spark, table_path)


def judge_keys(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Per file and key: the fact row, the number of rows, whether they are ``accepted`` and one is ``added``.

    The row that settles a key is the stored one, or else that of the first file in which all rows of the
    key are equal and pass the checks.
    """
    values = F.struct(*_VALUE_COLUMNS)
    keys = rows.groupBy(FILE, *KEY_COLUMNS).agg(
        F.min(row_struct()).alias("lo"), F.max(row_struct()).alias("hi"), F.count(F.lit(1)).alias("rows")
    )
    sound = F.col("lo").eqNullSafe(F.col("hi")) & F.col(f"lo.{REASON}").isNull()
    keys = keys.select(FILE, "rows", sound.alias("sound"), *fact_projection("lo"))
    settled = keys.where("sound").groupBy(*KEY_COLUMNS).agg(
        F.min(FILE).alias("first_file"), F.min_by(values, F.col(FILE)).alias("settled")
    )
    if stored is not None:
        # The months are a few values, so that only their folders are read.
        months = settled.select(utc_month(F.col("TransactionDT")).alias("month")).distinct()
        stored = stored.where(F.col(MONTH_COLUMN).isin([r.month for r in months.collect()]))
        settled = settled.join(stored.select(*KEY_COLUMNS, values.alias("stored")), KEY_COLUMNS, "left").select(
            *KEY_COLUMNS,
            F.when(F.col("stored").isNull(), F.col("first_file")).alias("first_file"),
            F.coalesce("stored", "settled").alias("settled"),
        )
    judged = keys.join(settled, KEY_COLUMNS, "left")
    accepted = F.col("sound") & values.eqNullSafe(F.col("settled"))
    added = accepted & F.col(FILE).eqNullSafe(F.col("first_file"))
    return judged.select(FILE, "rows", accepted.alias("accepted"), added.alias("added"), *FACT_COLUMNS)


def _ledger(status: DataFrame, judged: DataFrame) -> DataFrame:
    """The ledger rows of the files in ``status``."""
    added = F.col("added").cast("bigint")
    counts = judged.groupBy(FILE).agg(
        F.sum("rows").alias("rows_read"),
        F.sum(added).alias("rows_added"),
        F.sum(F.when(F.col("accepted"), F.col("rows") - added)).alias("rows_repeated"),
        F.sum(F.when(~F.col("accepted"), F.col("rows"))).alias("rows_rejected"),
    )
    outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("status")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[1:]]
    return status.join(counts, FILE, "left").select(FILE, outcome, *numbers)


def _rejects(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """The rejected rows with their file, line and first reason."""
    bad = judged.where(~F.col("accepted")).select(FILE, *KEY_COLUMNS, F.lit("duplicate_key").alias("_clash"))
    joined = rows.join(bad, [FILE, *KEY_COLUMNS], "left")
    reason = F.coalesce(F.col(REASON), F.col("_clash"))
    return joined.where(reason.isNotNull()).select(FILE, "line_no", *FACT_COLUMNS, reason.alias(REASON))
