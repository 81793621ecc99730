"""Reference SQL statements (DuckDB dialect) that the tests compare job results against."""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent


@cache
def statement(name: str) -> str:
    """Load ``name.sql``, recursively inlining each ``{{other}}`` file reference as a subquery."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )


def has_sql_statement(name: str) -> bool:
    """Return whether the job ``name`` has a reference SQL statement."""
    return any(_PACKAGE_DIR.rglob(f"{name}.sql"))
