"""Reference definitions of the queries in DuckDB SQL, used as documentation and to test the Spark jobs.

Each package keeps its statements in a ``sql`` directory. They are written for clarity rather than
scale and refer to tables by name. A ``{{name}}`` placeholder expands to the text of another statement.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("operators", "plans", "streaming")


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (
        files("sensorlake") / package / "sql" / f"{name}.sql" for package in _PACKAGES
    )
    return next((file for file in candidates if file.is_file()), None)


def is_defined(name: str) -> bool:
    return _find_sql_file(name) is not None


def load_definition(name: str) -> str:
    """Load ``name.sql`` and recursively expand its references to other statements."""
    file = _find_sql_file(name)
    if file is None:
        raise KeyError(f"no SQL definition of {name}")
    return expand_references(file.read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{load_definition(match[1])}", sql)
