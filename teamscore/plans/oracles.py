"""DuckDB statements of what the jobs return, used by the test suite.

Each ``sql/<job>.sql`` file is one SELECT over the input tables registered as
views under their names. They are written independently of the Spark code, in
plain joins, so that a test comparing the two checks the logic twice.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job with a fixed result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
