"""Reference SQL that specifies each job's output.

The files in the ``sql`` directories use DuckDB's dialect and favour clarity over scalability.
They define the exact expected results, and the tests compare each job's output against them.

A file may reference another file's result as a table. The directive ``-- Reads X in place of Y.``
makes its upstream queries read from X instead of the source table Y.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION_PATTERN = re.compile(
    r"^-- Reads (\w+) in place of (\w+)\.$", re.MULTILINE
)


@cache
def _load_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_statement(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Estimates and trained models have none."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a single query over the source tables, with its dependencies inlined as CTEs."""
    sql_by_name = _load_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes or cte_name not in sql_by_name:
            return
        substitutions = _SUBSTITUTION_PATTERN.findall(sql_by_name[cte_name])
        if substitutions and cte_name != name:
            ctes[cte_name] = build_statement(cte_name)
            return
        for replacement, table in substitutions:
            add_cte(replacement)
            ctes[table] = f"SELECT * FROM {replacement}"
        for table in _TABLE_REF_PATTERN.findall(sql_by_name[cte_name]):
            add_cte(table)
        ctes[cte_name] = sql_by_name[cte_name]

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
