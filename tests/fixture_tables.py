"""A small hand-worked exchange, invented for the tests.

Customers 1..5; every row exercises one rule of the pipeline (see the
expected values in test_pipeline_fixture.py).
"""

from __future__ import annotations

from datetime import datetime, timezone

from fxtally.sources.tables import ACCOUNTS, LEDGER, RATES, TRADES, ExchangeTables


def _t(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


ACCOUNT_ROWS = [(1, 1, "XBT", None), (1, 1, "XBT", None), (2, 2, "XBT", None), (3, 3, "XBT", None),
                (4, 4, "XBT", None), (5, 5, "XBT", None)]

TRADE_ROWS = [(101, "XBT", "ZAR"), (102, "XBT", "ZAR"), (103, "XBT", "MYR"), (104, "ETH", "XBT"),
              (105, "XBT", "ZAR"), (106, "XBT", "ZAR"), (107, "XBT", "ZAR"), (108, "XBT", "MYR"),
              (109, "XBT", None), (110, "XBT", "ZAR")]

RATE_ROWS = [("XBT", "2020-01-10 10:05:00", 8000.0), ("XBT", "2020-01-10 10:55:00", 8200.0),
             ("ZAR", "2020-01-10 10:10:00", 0.07), ("XBT", "2020-01-10 11:10:00", 9000.0),
             ("XBT", "2020-01-10 12:10:00", 10000.0), ("XBT", "2020-02-05 09:20:00", 9000.0),
             ("XBT", "2020-03-01 00:15:00", 8000.0), ("XBT", "2020-03-15 14:00:00", 5000.0)]

LEDGER_ROWS = [
    (1, 1, 101, "XBT", 0.01, "2020-01-10 10:30:00"),
    (2, 1, 101, "ZAR", -1100.0, "2020-01-10 10:30:00"),
    (2, 1, 101, "ZAR", -1100.0, "2020-01-10 10:30:00"),
    (3, 2, 102, "XBT", 0.02, "2020-01-10 11:30:00"),
    (4, 5, 102, "XBT", -0.02, "2020-01-10 11:30:01"),
    (5, 3, 103, "XBT", 0.01, "2020-02-05 08:45:00"),
    (6, 3, 103, "MYR", -380.0, "2020-02-05 08:45:00"),
    (7, 1, 104, "XBT", -0.05, "2020-02-29 23:45:00"),
    (8, 1, 105, "XBT", 0.01, "2020-03-15 14:10:00"),
    (9, 1, 106, "XBT", 0.01, "2020-03-15 14:10:00"),
    (10, 2, 107, "XBT", 0.06, "2020-03-15 14:20:00"),
    (11, 4, 108, "XBT", 0.01, "2020-03-20 06:00:00"),
    (12, 3, 900, "ZAR", 500.0, "2020-03-02 12:00:00"),
    (13, 99, 107, "XBT", 1.0, "2020-03-15 14:00:00"),
    (14, 3, 109, "XBT", 0.01, "2020-03-15 14:00:00"),
    (15, 1, 110, "XBT", 0.01, "2020-01-10 11:00:00"),
]


def fixture_tables(spark) -> ExchangeTables:
    ledger = [(i, a, f, c, d, _t(ts), _t(ts), f"Trade {c}") for i, a, f, c, d, ts in LEDGER_ROWS]
    rates = [(c, _t(ts), p) for c, ts, p in RATE_ROWS]
    return ExchangeTables(
        accounts=spark.createDataFrame(ACCOUNT_ROWS, ACCOUNTS),
        ledger=spark.createDataFrame(ledger, LEDGER),
        trades=spark.createDataFrame(TRADE_ROWS, TRADES),
        rates=spark.createDataFrame(rates, RATES),
    )
