"""Reference SQL (DuckDB dialect) stating exactly what some queries return.

Each ``sql/<query>.sql`` reads the input tables as views named after them.
Tests run both sides over the same Parquet tables and compare the rows.
"""

from pathlib import Path
from typing import Dict

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> Dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
