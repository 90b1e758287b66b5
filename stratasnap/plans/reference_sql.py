"""DuckDB statements that state what some jobs return, over the input tables as views.

They serve as independent checks of the Spark jobs: same tables in, same
rows out. Each statement lives in ``sql/<job name>.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
