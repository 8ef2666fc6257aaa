"""Reference DuckDB SQL that defines the expected results of queries.

A query `name` whose result can be specified exactly has a file `sql/name.sql` next to its module. These
statements are written for clarity rather than speed, and the tests validate the Spark queries against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_LAYERS = Path(__file__).with_name("trip_layers.sql")


def has_plain_sql(query: Callable) -> bool:
    return _statement_file(query).exists()


def plain_sql(query: Callable) -> str:
    """Return the full reference SQL for `query` over the exported tables, using the run date in `trip_layers.sql`."""
    return with_trip_layers(_statement_file(query).read_text())


def with_trip_layers(statement: str) -> str:
    """Prepend the shared CTEs in `trip_layers.sql` to a statement that references them."""
    return f"{_SHARED_LAYERS.read_text()}SELECT * FROM (\n{statement})"


def _statement_file(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
