"""DuckDB reference SQL for the queries, written against views named after the tables.

The statements follow the textbook definitions rather than the Spark plans, and are intended for
small datasets. An ``@name`` placeholder expands to the subquery or expression in
``shared/name.sql``.
"""

import re
from importlib import resources

_FOLDER = resources.files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    filenames = [file.name for file in _FOLDER.iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL for the query ``name`` with all placeholders expanded."""
    template = _FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"@(\w+)", lambda match: f"(\n{statement('shared/' + match[1])})", template
    )
