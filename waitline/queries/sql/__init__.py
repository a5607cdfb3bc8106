"""DuckDB SQL reference implementations of the exact queries, written for clarity rather than scale.

The tests compare the Spark query results against these statements. Input tables must be registered
as views with the same names, and a ``{{name}}`` placeholder expands to the statement in ``name.sql``.
"""

import re
from importlib.resources import files


def render_sql(name: str) -> str:
    """Return the named SQL statement with its placeholders recursively expanded into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
