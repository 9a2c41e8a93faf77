"""Reference SQL for the jobs whose result SQL can state.

Each ``<query>.sql`` file beside the jobs is a DuckDB statement over the
project's tables registered as views under their table names. Tests run it and
compare its rows with the job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
