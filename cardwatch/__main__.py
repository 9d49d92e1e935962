"""Run one named job from the command line.

    python -m cardwatch <job> <base_dir> [--month DATE] [--amount N] [--out PATH] [--show N]
    python -m cardwatch load_csv <file.csv> --out <landing table>
    python -m cardwatch load_database <file.csv> [--identity <file.csv>] --url <JDBC address> [--property NAME=VALUE]

``<job>`` is a function of :mod:`cardwatch.catalog` (for example
``monthly_fraud_summary`` or ``load_fact_table``); ``base_dir`` holds the input
tables. The result is written as Parquet to ``--out`` or shown on the console.
``--month`` and ``--amount`` go to the jobs that take them, such as ``month_stats``
and ``review_queue``. ``load_csv`` cleans an exported CSV file into a landing table, and
``load_database`` into the table ``transactions`` of a database, with identity records beside it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cardwatch import catalog
from cardwatch.plans.databases import load_csv_files
from cardwatch.plans.jobs import load_transaction_csv
from cardwatch.session import build_session


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="cardwatch", description="Run a cardwatch job over a folder of tables.")
    parser.add_argument("job", choices=[*sorted(known), "load_csv", "load_database"])
    parser.add_argument("base_dir", help="folder of tables, or the CSV file to load")
    parser.add_argument("--month", help="a date of the month to report")
    parser.add_argument("--amount", help="review threshold")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--identity", help="CSV file of identity records for load_database")
    parser.add_argument("--url", help="JDBC address of the database for load_database")
    parser.add_argument("--property", action="append", default=[], help="connection property, such as user=loader")
    args = parser.parse_args(argv)
    if args.job == "load_database":
        if not args.url:
            parser.error("load_database needs --url, the address of the database")
        properties = dict(p.split("=", 1) for p in args.property)
        has_infinity = not args.url.startswith("jdbc:derby:")
        load_csv_files(build_session(), args.url, args.base_dir, args.identity, properties, has_infinity=has_infinity)
        return 0
    if args.job == "load_csv":
        if not args.out:
            parser.error("load_csv needs --out, the landing table to replace")
        load_transaction_csv(build_session(), args.base_dir, args.out).show(args.show, truncate=False)
        return 0
    given = {name: value for name in ("month", "amount") if (value := getattr(args, name)) is not None}
    if unknown := given.keys() - inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} takes no --{min(unknown)}")
    result = known[args.job](build_session(), args.base_dir, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
