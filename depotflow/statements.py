"""Reference SQL for the reports, written in DuckDB's dialect against the raw tables.

Statements live in the ``sql`` directory next to the code they describe. The library does not run
them; the tests compare each report with its statement. ``{name}`` references another statement.
"""

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_find_sql_files())


def load(name: str) -> str:
    """Load a statement, inlining the statements it references as subqueries."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"(\n{load(match[1])}\n)", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
