"""Reference SQL for the deterministic jobs, one ``.sql`` file per job in ``sql/``.

Each file is a standalone query over views named after the stored tables (``match_history``,
``odds_quotes``, ...). It states what the Spark job returns in plain SQL, and the test suite runs it on an
embedded engine over the same Parquet files to check the job row for row.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}
