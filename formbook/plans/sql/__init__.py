"""Reference implementations of the jobs, with their default options, in plain DuckDB SQL.

The statements favor readability over scalability, and the tests compare job output against them.
A ``{{name}}`` placeholder inlines another statement, from this directory or ``parts``, as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a fully expanded SQL statement that queries views named after the input tables."""
    file = _SQL_DIR / f"{name}.sql"
    return expand_placeholders(
        (file if file.is_file() else _SQL_DIR / "parts" / file.name).read_text(
            encoding="utf-8"
        )
    )


def expand_placeholders(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
