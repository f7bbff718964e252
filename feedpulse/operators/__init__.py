"""DataFrame operators: each takes log DataFrames plus parameters and returns a DataFrame."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns over the raw tables (default parameters).

    The files live in ``feedpulse/operators/sql`` and serve as independent checks of the
    Spark operators in the test suite.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
