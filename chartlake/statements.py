"""Reference SQL for the queries, in DuckDB's dialect.

A query function `NAME` may have `sql/NAME.sql` next to its module. The SQL reads the tables of a
data directory as views of the same name and assumes the UTC time zone. It favors readability over
performance, and the tests compare the query's output against it.
"""

import sys
from collections.abc import Callable
from importlib import resources


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    package = sys.modules[query.__module__].__package__
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
