"""Reference DuckDB SQL for the built-in queries, written against views named after the tables.

The statements favour clarity over performance, using iteration and plain joins where the Spark
code uses closed forms, so that tests can cross-check the two implementations. ``${name}`` expands
to the statement in ``name.sql`` as a subquery.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def has_sql_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return (_SQL_DIR / f"{name}.sql").exists()


def statement(name: str) -> str:
    """Load a SQL statement and recursively expand its subquery placeholders."""
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])})", text)
