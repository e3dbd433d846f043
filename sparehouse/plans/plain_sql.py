"""Reference implementations of the jobs in plain DuckDB SQL, not designed to scale.

Each package's `sql` directory has one file per result. A query can reference other files by name as if
they were tables. The files under `functions` are macros with a single argument, `$1`, and are called by
name. The tests compare the output of the Spark jobs against these queries.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_ROOT = Path(__file__).resolve().parent.parent
SQL_EXPRESSIONS_DIR = PACKAGE_ROOT / "functions" / "sql"


def build_query(name: str, *extra_roots: Path) -> str:
    """Build a self-contained query over the raw tables for the named result, with its dependencies as CTEs."""
    paths = [
        path
        for root in (PACKAGE_ROOT, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    ]
    queries = {
        path.stem: _read_sql_without_comments(path)
        for path in paths
        if path.parent != SQL_EXPRESSIONS_DIR
    }
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[query_name]):
            if dependency in queries and dependency not in ctes:
                add_cte(dependency)
        ctes[query_name] = f"{query_name} AS MATERIALIZED (\n{queries[query_name]}\n)"

    add_cte(name)
    return _inline_expressions(
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
    )


def _read_sql_without_comments(path: Path) -> str:
    return re.sub(
        r"^ *--.*\n", "", path.read_text(encoding="utf-8"), flags=re.MULTILINE
    ).strip()


def _inline_expressions(sql: str) -> str:
    """Expand each macro call into its SQL expression. The argument must be a column reference."""
    macros = {
        path.stem: _read_sql_without_comments(path)
        for path in SQL_EXPRESSIONS_DIR.glob("*.sql")
    }
    call_pattern = re.compile(rf"\b({'|'.join(macros)})\(([\w.]+)\)")
    while call_pattern.search(sql):
        sql = call_pattern.sub(
            lambda match: "(" + macros[match[1]].replace("$1", match[2]) + ")", sql
        )
    return sql
