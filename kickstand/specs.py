"""Reference DuckDB SQL that defines each job's expected output, stored in the `sql` folder next to the job's code.

The statements are naive implementations that ignore scalability, and the tests validate the Spark jobs against
them. They read a dataset's tables as views and reference each other as `$name`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\$([a-z_]+)")


def names() -> set[str]:
    """Return the names of all statements."""
    return set(_find_sql_files())


def statement(name: str) -> str:
    """Return the named statement with all references expanded."""
    return expand_references(_find_sql_files()[name].read_text())


def expand_references(sql: str) -> str:
    """Recursively inline each `$name` reference as a subquery."""
    return _REFERENCE_PATTERN.sub(lambda match: f"(\n{statement(match.group(1))})", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
