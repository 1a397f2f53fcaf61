"""DuckDB statements that state what a job returns, over the stored tables
registered as views under their names. Tests run them beside the Spark jobs
and compare the rows; they are never used to compute results."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
