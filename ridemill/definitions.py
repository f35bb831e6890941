"""Reference SQL definitions of the named queries.

A query whose result can be specified exactly has a `sql/<name>.sql` file next to its module. The SQL
(DuckDB dialect, over views named after the tables) defines the expected result and is not written
to scale. The tests compare the Spark job's output against it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS = Path(__file__).parent / "sql" / "shared_views.sql"


def _sql_file(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def has_sql_definition(query: Callable) -> bool:
    return _sql_file(query).exists()


def sql_definition(query: Callable) -> str:
    """Return a self-contained SQL statement that produces the same rows as `query`."""
    return with_shared_views(_sql_file(query).read_text("utf-8"))


def with_shared_views(select_sql: str) -> str:
    """Wrap `select_sql` in a statement that has the views from `sql/shared_views.sql` in scope."""
    return f"{_SHARED_VIEWS.read_text('utf-8')}SELECT * FROM (\n{select_sql})"
