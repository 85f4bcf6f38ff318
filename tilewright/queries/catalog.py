"""Registry of queries by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tilewright.queries import (
    areas,
    cubes,
    demand,
    files,
    fleet,
    hotspots,
    joins,
    neighbors,
    ranges,
    statistics,
    streams,
    tiles,
    updates,
)

_QUERY_MODULES = (
    files,
    ranges,
    neighbors,
    tiles,
    joins,
    areas,
    cubes,
    hotspots,
    statistics,
    demand,
    fleet,
    updates,
    streams,
)


@dataclass(frozen=True)
class Query:
    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return every public function in the query modules by name, with its summary and any reference SQL."""
    return {
        name: Query(
            function,
            inspect.getdoc(function).splitlines()[0],
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
