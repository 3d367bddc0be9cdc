"""Named jobs: each function takes a SparkSession and the folder holding the tables and
returns the job's result as a DataFrame.

Reference SQL for a job, where one states its result, lives in a ``.sql`` file named
after the job beside the module that builds it; :func:`reference_sql` loads it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named after the tables."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
