"""DuckDB SQL that states what a job returns, for checking the Spark jobs.

Each statement runs in DuckDB over the tables registered as views under their names.  The
SQL files live in ``plans/sql`` and are named after the job whose result they state.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
