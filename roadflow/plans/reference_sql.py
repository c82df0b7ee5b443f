"""Plain SQL statements of what several jobs compute.

Each ``sql/<name>.sql`` file states, over views named like the stored tables,
the result of the job of the same name with its default parameters. They are
written for DuckDB and serve as an independent statement of the expected
answer in tests.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files("roadflow.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("roadflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
