"""The pipeline on a hand-worked exchange, and lifecycle rules on small cohorts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fixture_tables import fixture_tables
from fxtally.operators import cohorts, comparison, distributions, lifecycle, volumes
from fxtally.plans.analytics import ExchangeAnalytics


@pytest.fixture(scope="module")
def fx(spark):
    return ExchangeAnalytics(fixture_tables(spark))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_row_counts(fx):
    assert fx.priced_legs.count() == 12
    assert fx.facts.count() == 9
    assert fx.activity.count() == 11


def test_customer_activity_rows(fx):
    got = sorted(
        (r["year_month"], r["user_id"], r["status"], r["market_pair"],
         None if r["usd_volume"] is None else round(r["usd_volume"], 6),
         None if r["timestamp_at"] is None else r["timestamp_at"].strftime("%d %H:%M"))
        for r in fx.activity.collect()
    )
    expected = sorted([
        ("2020-01", 1, "Returning", "XBT/ZAR", 79.0, "10 10:30"),
        ("2020-01", 1, "Returning", "XBT/ZAR", 90.0, "10 11:00"),
        ("2020-01", 2, "Returning", "XBT/ZAR", 200.0, "10 11:30"),
        ("2020-02", 3, "New", "XBT/MYR", 90.0, "05 08:45"),
        ("2020-02", 1, "Returning", "ETH/XBT", 400.0, "29 23:45"),
        ("2020-02", 2, "Churned", "-", 0.0, None),
        ("2020-02", 5, "Churned", "-", 0.0, None),
        ("2020-03", 1, "Returning", "XBT/ZAR", 50.0, "15 14:10"),
        ("2020-03", 2, "Reactivated", "XBT/ZAR", 300.0, "15 14:20"),
        ("2020-03", 4, "New", "XBT/MYR", None, "20 06:00"),
        ("2020-03", 3, "Churned", "-", 0.0, None),
    ])
    assert got == expected


def test_churn_rows_have_null_time_fields(fx):
    churn = fx.activity.where(F.col("status") == "Churned")
    assert churn.where(F.col("timestamp_at").isNotNull() | F.col("day").isNotNull()
                       | F.col("hour").isNotNull()).count() == 0


def test_hourly_volume_march(fx):
    got = dict(_rows(volumes.hourly_volume(fx.facts).where("year_month = '2020-03'"), "hour", "usd_volume"))
    assert got[6] == 0.0
    assert math.isclose(got[14], 400.0)


def test_pair_month_volume_march_merges_twins(fx):
    got = {r[0]: r[1] for r in _rows(fx.pair_months.where("year_month = '2020-03'"), "market_pair", "usd_volume")}
    assert math.isclose(got["XBT/ZAR"], 350.0)
    assert got["XBT/MYR"] == 0.0
    assert got["-"] == 0.0


def test_pair_count_distribution_counts_churn_pair(fx):
    dist = volumes.pair_count_distribution(volumes.pairs_per_client(fx.activity))
    assert _rows(dist, "pairs", "customers") == [(1, 2), (2, 3)]


def test_month_average_includes_churn_zeros(fx):
    got = dict(_rows(comparison.month_average(fx.activity), "year_month", "avg_monthly_volume"))
    assert math.isclose(got["2020-01"], 123.0)
    assert math.isclose(got["2020-02"], 122.5)
    assert math.isclose(got["2020-03"], 350.0 / 3)


def test_status_mean_is_mean_of_customer_means(fx):
    sma = fx.status_avgs.where("year_month = '2020-01' AND status = 'Returning'").first()
    assert math.isclose(sma["avg_monthly_status_volume"], 142.25)
    below = comparison.clients_below_mean(fx.client_avgs, fx.status_avgs)
    row = below.where("year_month = '2020-01' AND status = 'Returning'").first()
    assert (row["customers"], row["below"], row["pct_below"]) == (2, 1, 50.0)


def test_churn_pair_share_is_null(fx):
    shares = volumes.pair_share_by_month(fx.pair_months).where("market_pair = '-'")
    assert [r["usd_percentage"] for r in shares.collect()] == [None, None]


def test_churn_rate_uses_current_month(fx):
    got = {r["year_month"]: r["churn_rate"] for r in lifecycle.churn_rate(fx.segments).collect()}
    assert got == {"2020-01": None, "2020-02": 1.0, "2020-03": pytest.approx(1 / 3)}


def test_density_bandwidth_and_grid(fx):
    dens = distributions.client_volume_density(fx.client_avgs).where(
        "year_month = '2020-01' AND status = 'Returning'"
    )
    rows = sorted(dens.collect(), key=lambda r: r["point"])
    assert len(rows) == 500
    assert rows[0]["bandwidth"] == pytest.approx(71.0986, abs=1e-4)
    assert rows[0]["value"] == pytest.approx(84.5)
    assert rows[-1]["value"] == pytest.approx(199.769, abs=1e-3)


def _active(spark, rows):
    return spark.createDataFrame(rows, "user_id long, year_month string")


def test_lifecycle_gap_and_year_boundary(spark):
    active = _active(spark, [(1, "2019-11"), (1, "2020-02"), (2, "2019-12"), (3, "2020-03"), (4, "2019-11"),
                             (4, "2019-12"), (4, "2020-01"), (4, "2020-02"), (4, "2020-03")])
    detail = lifecycle.lifecycle_detail(active)
    got = _rows(detail, "user_id", "year_month", "status")
    assert got == [
        (1, "2019-11", "Returning"), (1, "2019-12", "Churned"), (1, "2020-02", "Reactivated"),
        (1, "2020-03", "Churned"),
        (2, "2019-12", "New"), (2, "2020-01", "Churned"),
        (3, "2020-03", "New"),
        (4, "2019-11", "Returning"), (4, "2019-12", "Returning"), (4, "2020-01", "Returning"),
        (4, "2020-02", "Returning"), (4, "2020-03", "Returning"),
    ]
    gaps = _rows(cohorts.reactivation_gaps(detail), "gap_months", "reactivations", "customers")
    assert gaps == [(2, 1, 1)]


def test_segment_counts_fill_empty_months(spark):
    active = _active(spark, [(1, "2020-01"), (2, "2020-04")])
    segs = lifecycle.segment_counts(lifecycle.lifecycle_status(active))
    got = _rows(segs, "year_month", "active", "new", "returning", "reactivated", "churned")
    assert got == [
        ("2020-01", 1, 0, 1, 0, 0),
        ("2020-02", 0, 0, 0, 0, 1),
        ("2020-03", 0, 0, 0, 0, 0),
        ("2020-04", 1, 1, 0, 0, 0),
    ]


def test_published_cohort_counts(spark):
    rows, uid = [], 0
    for count, months in [(11, "JFM"), (2, "JF"), (2, "JM"), (3, "FM"), (1, "F"), (2, "M")]:
        for _ in range(count):
            uid += 1
            rows += [(uid, {"J": "2020-01", "F": "2020-02", "M": "2020-03"}[m]) for m in months]
    segs = lifecycle.segment_counts(lifecycle.lifecycle_status(_active(spark, rows)))
    got = _rows(segs, "year_month", "active", "returning", "new", "reactivated", "churned")
    assert got == [("2020-01", 15, 15, 0, 0, 0), ("2020-02", 17, 13, 4, 0, 2), ("2020-03", 18, 14, 2, 2, 3)]
    rate = {r["year_month"]: r["churn_rate"] for r in lifecycle.churn_rate(segs).collect()}
    assert rate["2020-02"] == pytest.approx(2 / 17)
    assert rate["2020-03"] == pytest.approx(3 / 18)


def test_window_parameter_limits_history(spark):
    active = _active(spark, [(1, "2019-12"), (1, "2020-01"), (2, "2020-02")])
    got = _rows(lifecycle.lifecycle_status(active, "2020-01", "2020-03"), "user_id", "year_month", "status")
    assert got == [
        (1, "2020-01", "Returning"), (1, "2020-02", "Churned"), (2, "2020-02", "New"), (2, "2020-03", "Churned"),
    ]
