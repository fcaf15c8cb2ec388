"""Reference implementations of the dataset queries in plain DuckDB SQL.

The statements use the most direct method, such as testing a point against every edge, and share no
algorithm with the Spark code. Tests compare the two. Each input table must be registered as a view.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_DEFINITIONS_PATH = (
    Path(__file__).parent / "operators" / "sql" / "shared_definitions.sql"
)


def load_plain_sql(query: Callable) -> str | None:
    """Load ``sql/<name>.sql`` from the directory of the query's module, or return None if it does not exist."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_definitions(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_definitions(statement: str) -> str:
    """Prepend the shared common table expressions (features, edges, covering, etc.) to a statement."""
    return f"{_SHARED_DEFINITIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
