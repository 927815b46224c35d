"""Reference SQL of the reports, for checking them against a second engine.

Each ``<report>.sql`` file beside the report modules states in DuckDB SQL
what the report of that name returns, over the source tables registered as
views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_oracles() -> dict[str, str]:
    """Report name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
