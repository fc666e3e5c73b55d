"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file beside this module is DuckDB SQL over the
tables ``flights``, ``airlines`` and ``airports`` (and ``flight_files``)
registered as views.  Tests run a query with Spark and its SQL with DuckDB
on the same tables and compare the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_oracles() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in ``sql/``."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
