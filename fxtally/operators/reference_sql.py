"""DuckDB statements of what the reports return, used to test the Spark plans.

Each report's SQL is the shared pipeline prefix (``sql/pipeline_prefix.sql``)
followed by the report's own ``sql/<report>.sql``; both run over views named
accounts, ledger_entries, trades and rates.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "pipeline_prefix"


def report_names() -> list[str]:
    """Reports that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PREFIX)


def reference_sql(report: str) -> str:
    """The full DuckDB statement of `report`."""
    body = (SQL_DIR / f"{report}.sql").read_text()
    prefix = (SQL_DIR / f"{PREFIX}.sql").read_text().rstrip()
    return prefix + "\n" + body
