"""SQL statements of what the reports return, for comparison in tests.

Each ``sql/<report>.sql`` file beside the operator modules states one report's result in
DuckDB SQL over views named like the tables, written join-then-aggregate so that it checks
the aggregate-then-join plans independently.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def expected_sql() -> dict[str, str]:
    """Report name to SQL text, for every report with a statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
