"""Trading-fee revenue worked out by hand."""

from __future__ import annotations

from datetime import datetime, timezone

from fxtally.operators.revenue import trading_fee_revenue
from fxtally.sources.tables import ACCOUNTS, LEDGER, TRADES


def test_redelivered_corrected_and_refunded_fees(spark):
    at = lambda day, hour=12: datetime(2020, 3, day, hour, tzinfo=timezone.utc)
    # Made up for the test: entry 1 comes twice, entry 2 is corrected, entry 3 is a refund.
    ledger = [
        (1, 10, 5, "ZAR", -2.0, at(1), at(1), "Trading fee ZAR"),
        (1, 10, 5, "ZAR", -2.0, at(1), at(2), "Trading fee ZAR"),
        (2, 10, 5, "ZAR", -9.0, at(1), at(1), " trading FEE ZAR"),
        (2, 10, 5, "ZAR", -3.0, at(1), at(3), " trading FEE ZAR"),
        (3, 10, 5, "ZAR", 1.0, at(1), at(1), "Trading fee ZAR refund"),
        (4, 10, 5, "ZAR", -50.0, at(1), at(1), "Sold ZAR"),
    ]
    rates = spark.createDataFrame([("ZAR", at(1), 0.5)], "currency string, hour_start timestamp, rate double")
    got = trading_fee_revenue(
        spark.createDataFrame(ledger, LEDGER),
        spark.createDataFrame([(10, 7, "ZAR", at(1))], ACCOUNTS),
        spark.createDataFrame([(5, "XBT", "ZAR")], TRADES),
        rates,
    ).collect()
    assert [tuple(r) for r in got] == [("ZAR", "2020-03", 3, 1, 4.0, 2.0, 0)]
