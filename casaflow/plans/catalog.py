"""Registry of named queries, with independent reference SQL for most of them."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from casaflow.plans import crawls, history, live, market, models, requests, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (history, crawls, live, requests, market, streams, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_FOLDER = files(__package__) / "sql"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and model-based queries have none."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Return the named statement and its transitive dependencies, in dependency order.

    A statement declares dependencies in a `-- uses: a, b = c` line, where `b = c` aliases the statement or input
    table `c` as `b` for the shared statements that read `b`.
    """
    statement = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    declarations = "".join(re.findall(r"^-- uses: (.*)$", statement, re.MULTILINE))
    resolved = {}
    for alias, dependency in re.findall(r"(?:(\w+) = )?(\w+)", declarations):
        if has_sql(dependency):
            resolved |= _resolve_sql_dependencies(dependency)
        if alias:
            resolved[alias] = f"FROM {dependency}\n"
    return resolved | {name: statement}


def build_reference_sql(name: str) -> str:
    """Build a single DuckDB statement that computes the named query's result from the input tables by brute force."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statement})"
        for cte_name, statement in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
