"""Reports on a few rows made up for the test, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from fxtally.operators import balances, cohorts, lifecycle, prices
from fxtally.operators.valuation import hourly_rates
from fxtally.sources.tables import ACCOUNTS, LEDGER, RATES


def _t(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def active(spark):
    # 1 stays, 2 leaves after January and is back in March, 3 comes in February and leaves
    rows = [(1, "2020-01"), (1, "2020-02"), (1, "2020-03"), (2, "2020-01"), (2, "2020-03"), (3, "2020-02")]
    return spark.createDataFrame(rows, "user_id long, year_month string")


def test_transitions(active):
    assert _rows(cohorts.status_transition_matrix(lifecycle.lifecycle_status(active))) == [
        ("2020-02", "None", "New", 1),
        ("2020-02", "Returning", "Churned", 1),
        ("2020-02", "Returning", "Returning", 1),
        ("2020-03", "Churned", "Reactivated", 1),
        ("2020-03", "New", "Churned", 1),
        ("2020-03", "Returning", "Returning", 1),
    ]


def test_retention_and_gaps(active):
    assert _rows(cohorts.cohort_retention(active)) == [
        ("2020-01", "2020-01", 0, 2, 2, 1.0),
        ("2020-01", "2020-02", 1, 2, 1, 0.5),
        ("2020-01", "2020-03", 2, 2, 2, 1.0),
        ("2020-02", "2020-02", 0, 1, 1, 1.0),
        ("2020-02", "2020-03", 1, 1, 0, 0.0),
    ]
    assert [tuple(r)[:2] for r in cohorts.reactivation_gaps(lifecycle.lifecycle_detail(active)).collect()] == [(1, 1)]


def test_lifetimes_and_churned_volume(spark, active):
    statuses = lifecycle.lifecycle_status(active)
    facts = spark.createDataFrame([(1, "2020-01", 30.0), (2, "2020-01", 10.0), (2, "2020-03", None)], "user_id long, year_month string, usd_volume double")
    assert _rows(cohorts.customer_lifetime_summary(statuses, facts)) == [
        (1, "2020-01", "2020-03", 3, 0, 0, 1, 1, 30.0),
        (2, "2020-01", "2020-03", 2, 1, 1, 2, 1, 10.0),
        (3, "2020-02", "2020-02", 1, 1, 0, 0, 0, 0.0),
    ]
    lost = _rows(cohorts.churned_prior_volume(statuses, facts))
    assert lost == [("2020-02", 1, 10.0, 0.25), ("2020-03", 1, 0.0, None)]


def test_candles(spark):
    legs = [
        (1, 5, "XBT", 2.0, "2020-01-01 10:00", False), (1, 5, "ZAR", -200.0, "2020-01-01 10:00", False), (1, 5, "ZAR", -900.0, "2020-01-01 10:00", True),
        (2, 5, "XBT", -1.0, "2020-01-01 23:59", False), (2, 6, "ZAR", 90.0, "2020-01-01 23:59", False),
        (3, 5, "XBT", 1.0, "2020-01-02 00:00", False),  # no counter amount
        (4, 5, "XBT", 4.0, "2020-01-01 12:00", False), (4, 5, "ZAR", -480.0, "2020-01-01 12:00", False),
    ]
    df = spark.createDataFrame([(*r[:4], _t(r[4]), r[5], "XBT/ZAR") for r in legs], "foreign_id long, user_id long, currency string, balance_delta double, timestamp_at timestamp, fee boolean, market_pair string")
    assert _rows(prices.pair_daily_candles(prices.trade_prices(df))) == [("XBT/ZAR", date(2020, 1, 1), 100.0, 120.0, 90.0, 90.0, 7.0, 3)]


def test_balances(spark):
    ledger = [
        (1, 1, None, "XBT", 5.0, _t("2020-01-31 23:00"), _t("2020-02-01 00:00"), None),
        (1, 1, None, "XBT", 3.0, _t("2020-01-31 23:00"), _t("2020-02-02 00:00"), None),  # corrects the first
        (2, 1, None, "XBT", -1.0, _t("2020-03-01 00:00"), _t("2020-03-01 00:00"), None),
        (3, 2, None, "ZAR", 10.0, _t("2020-03-05 00:00"), _t("2020-03-05 00:00"), None),
        (4, 9, None, "ZAR", 10.0, _t("2020-04-05 00:00"), _t("2020-04-05 00:00"), None),  # nobody's account
        (5, 2, None, "ZAR", float("nan"), _t("2020-04-05 00:00"), _t("2020-04-05 00:00"), None),
    ]
    accounts = spark.createDataFrame([(1, 7, "XBT", None), (1, 7, "XBT", _t("2020-01-01")), (1, 8, "XBT", None), (2, 7, "ZAR", None)], ACCOUNTS)
    rates = hourly_rates(spark.createDataFrame([("XBT", _t("2020-02-10 05:00"), 100.0), ("XBT", _t("2020-02-11 05:00"), 200.0)], RATES))
    found = _rows(balances.customer_month_balances(spark.createDataFrame(ledger, LEDGER), accounts, rates))
    assert found == [
        (7, "XBT", "2020-01", 3.0, None), (7, "XBT", "2020-02", 3.0, 600.0), (7, "XBT", "2020-03", 2.0, 400.0), (7, "ZAR", "2020-03", 10.0, None),
        (8, "XBT", "2020-01", 3.0, None), (8, "XBT", "2020-02", 3.0, 600.0), (8, "XBT", "2020-03", 2.0, 400.0),
    ]
