"""Ready-to-run jobs and their reference SQL.

``jobs`` holds one function per job taking ``(spark, tables_folder)``. Many
jobs also have a reference statement in ``sql/<job>.sql``, written for DuckDB
over the same tables registered as views under their names; the test suite
compares each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of a job, or KeyError when it has none."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    if not path.is_file():
        raise KeyError(name)
    return path.read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
