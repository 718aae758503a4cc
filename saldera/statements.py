"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each package stores them in its ``sql`` directory. They define a job's expected output, favouring clarity over
scalability, and the tests compare the Spark jobs against them. ``${name}`` includes another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` in ``sql`` with the named statement in parentheses."""
    return _INCLUDE.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load the named statement and expand its includes so that it references only the input tables."""
    return expand_includes(statement_files()[name].read_text(encoding="utf-8"))
