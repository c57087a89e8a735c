"""Reference DuckDB SQL for the queries, written for clarity rather than scale.

Each statement is stored in a `sql` directory next to its query and reads the snapshot's tables by
name. `{{ name }}` includes another statement. The tests compare every query with its reference SQL.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{ (\w+) \}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> frozenset[str]:
    """Return the names of all reference statements."""
    return frozenset(_files())


def statement(name: str) -> str:
    """Load the named statement with its includes expanded."""
    return expand_includes(_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each `{{ name }}` placeholder with the named statement as a subquery."""
    return _INCLUDE.sub(lambda match: f"(\n{statement(match[1])})", sql)
