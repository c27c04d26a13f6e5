"""Registry of queries and their reference SQL, keyed by query name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage's ``queries`` module, by name."""
    queries = {}
    for path in sorted(_PLANS_DIR.glob("*/queries.py")):
        module = import_module(f"{__package__}.{path.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_reference_sql() -> dict[str, str]:
    """Map query names to equivalent DuckDB statements over the input tables."""
    return {
        sql_path.stem: expand_sql(sql_path.read_text(encoding="utf-8"))
        for module_path in sorted(_PLANS_DIR.glob("*/queries.py"))
        for sql_path in sorted(module_path.parent.glob("*.sql"))
    }


def expand_sql(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with its subquery from ``shared_sql``."""
    template = Template(sql)
    subqueries = {}
    for name in template.get_identifiers():
        subquery_sql = (_PLANS_DIR / "shared_sql" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        subqueries[name] = f"(\n{expand_sql(subquery_sql)})"
    return template.safe_substitute(subqueries)
