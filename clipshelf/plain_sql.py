"""DuckDB reference queries over the input tables, for every result that can be specified exactly.

The queries favor clarity over scale and share no code with the Spark plans. They define each entry
point's expected output under the default settings, and the tests check the entry points against them.
``<package>/sql/<name>.sql`` is the query for entry point ``<name>``; shared views are in the
top-level ``sql`` directory.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _read_sql_files(package: str) -> dict[str, str]:
    sql_dir = files(package) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_dir.iterdir()
    }


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> dict[str, str]:
    """Return the views a statement depends on, directly or transitively, in topological order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        if name in views:
            dependencies |= _resolve_view_dependencies(views[name], views) | {
                name: views[name]
            }
    return dependencies


def inline_views(statement: str) -> str:
    """Prepend the shared views that a statement depends on as CTEs."""
    views = _resolve_view_dependencies(statement, _read_sql_files("clipshelf"))
    ctes = ",\n".join(f"{name} AS (\n{view})" for name, view in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if views else statement


def build_duckdb_statements() -> dict[str, str]:
    """Return a self-contained statement for each entry point, keyed by entry point name."""
    statements = (
        _read_sql_files("clipshelf.plans")
        | _read_sql_files("clipshelf.jobs")
        | _read_sql_files("clipshelf.streaming")
    )
    return {name: inline_views(statements[name]) for name in sorted(statements)}
