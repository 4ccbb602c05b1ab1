"""Reference DuckDB SQL for the reports, not optimised for scale.

Each report's SQL is stored next to its module, in a file named after the report. It may use the
CTEs in ``shared_definitions.sql``. The tests compare each report with its reference SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def with_shared_definitions(query: str) -> str:
    """Wrap a query in a single statement that defines the shared CTEs."""
    ctes = (
        files(__package__)
        .joinpath("shared_definitions.sql")
        .read_text(encoding="utf-8")
    )
    return f"{ctes}\nSELECT * FROM (\n{query}\n)"


def sql_definition(report: Callable) -> str | None:
    """Return a report's reference SQL, or None if the report has no exact expected result.

    The SQL reads from views named after the source tables.
    """
    package = report.__module__.rpartition(".")[0]
    if not package:
        return None
    path = files(package).joinpath(f"{report.__name__}.sql")
    return (
        with_shared_definitions(path.read_text(encoding="utf-8"))
        if path.is_file()
        else None
    )
