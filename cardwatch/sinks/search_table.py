"""A copy of the fact table for searches by label, card network or amount alone.

Rows are cut into ranges of label, network and amount, and sorted by them. Labels and networks are few, so
a label or network stands in a few runs of rows, and an amount in one short run for each pair of them.
Small Parquet pages with their own value ranges let a search skip the rest, inside files as well.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.schema import FACT_COLUMNS, MONTH_COLUMN
from cardwatch.sinks.fact_table import CLUSTER_COLUMNS

PAGE_ROWS = 2_000


class Search(NamedTuple):
    """What rows must meet; None allows any value."""

    label: int | None = None
    amounts: tuple[str, str] | None = None
    network: str | None = None


def write_search_table(facts: DataFrame, path: str) -> None:
    """Write the fact rows to a new folder. The transaction id splits values that very many rows share."""
    order = [*CLUSTER_COLUMNS, "TransactionID"]
    ranges = facts.select(*FACT_COLUMNS, MONTH_COLUMN).repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)


def find(table: DataFrame, search: Search) -> DataFrame:
    """The rows that meet all conditions of a search; a null amount is in no range."""
    if search.label is not None:
        table = table.where(F.col("isFraud") == F.lit(search.label).cast("smallint"))
    if search.amounts is not None:
        low, high = (F.lit(Decimal(a)).cast("decimal(12,2)") for a in search.amounts)
        table = table.where(F.col("TransactionAmt").between(low, high))
    if search.network is not None:
        table = table.where(F.col("card4") == search.network)
    return table


def find_all(table: DataFrame, searches: dict[str, Search]) -> DataFrame:
    """What each search finds, with its name; a row that several find appears for each."""
    found = [find(table, search).select(F.lit(name).alias("search_name"), "*") for name, search in searches.items()]
    return reduce(DataFrame.unionByName, found)
