"""Reference SQL for the named queries, for checking results with DuckDB.

``clean_tables.sql`` states the cleaned tables and shared counts as common
table expressions over the raw feeds; each ``<query>.sql`` is the final
SELECT of one query over them. :func:`reference_sql` joins the two into one
statement that DuckDB runs with the raw feeds registered as views named
``g_patent``, ``g_inventor`` and so on. These statements are plain
single-machine SQL written for clarity, not for scale.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "clean_tables"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> tuple[str, ...]:
    """Names of the queries that have reference SQL."""
    names = [
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != f"{_PREFIX}.sql"
    ]
    return tuple(sorted(names))


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    return f"WITH\n{_read(_PREFIX)}\n{_read(name)}"
