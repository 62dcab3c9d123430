"""Jobs that read a data folder and return DataFrames, one function per query.

Beside the job modules, ``<query>.sql`` files state in plain SQL (DuckDB
dialect, over the tables as views) what a query returns wherever SQL can say
it exactly; the tests compare each job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of a query, read from ``<name>.sql`` in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
