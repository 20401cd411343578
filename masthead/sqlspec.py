"""Reference SQL for validating query results against DuckDB.

Each statement is in the ``sql`` folder next to the query's code and expects each table as a view
of the same name. A ``{{name}}`` placeholder expands to another statement, as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``statement`` with the named subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )
