"""DuckDB statements of what the reports return, used to test them.

Each ``<name>.sql`` beside the code it checks states one query, over the raw
tables (``txn_raw``, ``txn_identity``) or over a view ``facts``; ``fact_rows.sql``
states the fact rows over ``txn_raw``. They are
written independently of the Spark code, in another engine, so a test comparing the
two checks the semantics rather than repeating the implementation.
"""

from __future__ import annotations

import os
import re

_PACKAGE = os.path.dirname(os.path.dirname(__file__))
# Folders holding the statements, beside the code they state.
_FOLDERS = [os.path.join(_PACKAGE, "plans"), os.path.join(_PACKAGE, "operators"), os.path.join(_PACKAGE, "streaming")]
# Shared row sets a statement may read, by the name it uses and the statement defining it.
_PRELUDES = {"facts": "fact_rows", "feed_rows": "feed_rows"}


def _path(name: str) -> str:
    for folder in _FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            return path
    raise KeyError(name)


def sql_text(name: str) -> str:
    with open(_path(name), encoding="utf-8") as fh:
        return fh.read()


def over_facts(name: str) -> str:
    """A complete statement for ``name``; shared row sets it reads (``facts``, ``feed_rows``) become CTEs."""
    body = sql_text(name).strip().rstrip(";")
    used = [(alias, source) for alias, source in _PRELUDES.items() if re.search(rf"\b{alias}\b", body)]
    if not used:
        return body
    ctes = ",\n".join(f"{alias} AS (\n{sql_text(source).strip().rstrip(';')}\n)" for alias, source in used)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    names = {f[:-4] for folder in _FOLDERS for f in os.listdir(folder) if f.endswith(".sql")}
    return sorted(names - set(_PRELUDES.values()))
