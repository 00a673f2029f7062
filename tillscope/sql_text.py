"""Reference SQL (DuckDB dialect) that defines each query's expected result.

Each statement lives in the ``sql`` directory next to its query's code, and the tests compare their results.
A ``{{name}}`` placeholder expands to the statement in ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query ``name`` has reference SQL."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the SQL statement ``name`` and recursively expand its placeholders."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), template)
