"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside this module reads the stored tables as views
named after them; the tests run it with DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def sql_for(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
