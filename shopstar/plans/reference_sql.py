"""Reference SQL for the jobs: DuckDB queries over the raw tables (views
named like the tables) that state what a job returns. They serve as an
independent test of the Spark jobs; see `sql/<job name>.sql`."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
