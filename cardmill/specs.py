"""Load the reference SQL specifications for queries.

If a query's full result can be expressed in SQL, its package contains ``sql/<function name>.sql``, written in
DuckDB's dialect for clarity rather than scale. The tests compare each query's output against its specification.
A ``{{name}}`` placeholder includes another SQL file from the same directory.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def read_spec(query: Callable[..., object], name: str | None = None) -> str | None:
    """Return the SQL for ``query`` or the sibling file ``name`` with includes expanded, or ``None`` if missing."""
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (
            sql_file := files(package) / "sql" / f"{name or query.__name__}.sql"
        ).is_file()
    ):
        return None
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: read_spec(query, match[1]),
        sql_file.read_text(encoding="utf-8"),
    )
