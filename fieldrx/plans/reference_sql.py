"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes the same result as the job of that name
from the raw tables, registered as views under their table names. The tests
run them in DuckDB and compare the outputs with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


QUERIES: dict[str, str] = {name: load(name) for name in available()}
