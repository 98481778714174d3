"""Structured Streaming jobs over arriving ledger rows, quotes and export files."""
