"""Registry of all named queries and, where available, their DuckDB reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from webindex.queries import (
    build,
    cells,
    graph,
    learning,
    reports,
    search,
    steps,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (build, cells, upkeep, reports, search, graph, learning, streams, steps)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}

SQL_STATEMENTS: dict[str, str] = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
