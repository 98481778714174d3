"""Readers and writers: Parquet tables, CSV files and raw ledger export lines."""

from fxtally.sources.tables import (
    LEDGER_COLUMNS,
    SCHEMAS,
    ExchangeTables,
    load_exchange,
    read_table,
)

__all__ = ["LEDGER_COLUMNS", "SCHEMAS", "ExchangeTables", "load_exchange", "read_table"]
