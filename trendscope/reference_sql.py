"""DuckDB reference SQL for the queries whose results SQL can state.

Each query's SQL lives in a ``<name>.sql`` file beside the operator code. It is
written independently of the Spark plan and serves as its test: run it in
DuckDB over the same tables (registered as views under their names) and compare.
``{name}`` placeholders are report parameters, or another query's SQL
inlined as a subquery.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_SQL_DIRS = [_HERE / "operators" / "sql", _HERE / "sources" / "sql", _HERE / "plans" / "sql"]


def sql_file(name: str) -> Path:
    for folder in _SQL_DIRS:
        candidate = folder / f"{name}.sql"
        if candidate.exists():
            return candidate
    raise KeyError(f"no reference SQL named {name!r}")


def has_reference_sql(name: str) -> bool:
    return any((folder / f"{name}.sql").exists() for folder in _SQL_DIRS)


class _Params(dict):
    def __missing__(self, key):
        return reference_sql(key, **self)


def reference_sql(name: str, **params) -> str:
    """The SQL text of ``name`` with parameters and nested queries filled in."""
    text = sql_file(name).read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return body.format_map(_Params(params)).strip().rstrip(";")
