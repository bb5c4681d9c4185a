"""Plain-SQL statements of what some queries return, for checking the Spark jobs.

Each ``operators/sql/<query>.sql`` file is DuckDB SQL over the stored tables registered as
views under their own names. Only queries whose result plain SQL can state exactly have one.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def oracle_sql() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
