"""DuckDB statements of job results, read from the .sql files beside the jobs."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = load_sql()
