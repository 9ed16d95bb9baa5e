"""Plain-SQL statements of what each report returns, for checking the Spark jobs.

Each ``<report>.sql`` file beside the report modules states one report's
answer in plain SQL over the source tables, with the tables as views under
their own names (DuckDB dialect). Tests run them on a second engine and
compare the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Report name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
