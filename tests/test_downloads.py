"""Dashboard downloads: every file holds the rows of its report for the selection."""

from __future__ import annotations

from pyspark.sql import functions as F

from fxtally.operators import comparison, volumes
from fxtally.plans.analytics import ExchangeAnalytics
from fxtally.plans.downloads import Selection, default_selection, write_downloads


def test_downloads_match_their_reports(spark, sf_small, scratch):
    a = ExchangeAnalytics.open(spark, sf_small)
    sel = Selection(year_month="2020-03", market_pair="XBT/ZAR", status="New", user_id=11)
    summary = {r["download"]: r for r in write_downloads(spark, a, scratch, sel).collect()}
    assert len(summary) == 13
    month = F.col("year_month") == "2020-03"
    expected = {
        "customer_activity": a.activity.count(),
        "month_trades_by_hour": a.facts.where(month).count(),
        "month_trades_by_day": a.facts.where(month).count(),
        "hourly_volume_share": volumes.hourly_volume(a.facts).where(month).count(),
        "daily_volume_share": volumes.daily_volume(a.facts).where(month).count(),
        "month_share_by_pair": volumes.without_churn_pair(a.pair_months).where(month).count(),
        "pair_count_distribution": volumes.pair_count_distribution(volumes.pairs_per_client(a.activity)).count(),
        "pair_share_by_month": a.pair_months.where("market_pair = 'XBT/ZAR'").count(),
        "pair_volume_by_month": a.pair_months.where("market_pair = 'XBT/ZAR'").count(),
        "client_share_by_pair": volumes.client_pair_volume(a.activity).where("user_id = 11").count(),
        "status_share_by_pair": volumes.status_pair_volume(a.activity).where("status = 'New'").count(),
        "client_comparison": comparison.client_month_average(a.activity).where("user_id = 11").count(),
        "month_returning_clients": comparison.client_month_average(a.activity)
        .where(month & (F.col("status") == "Returning"))
        .count(),
    }
    for name, rows in expected.items():
        assert summary[name]["rows"] == rows, name
    shares = spark.read.option("header", True).csv(summary["client_share_by_pair"]["path"])
    if shares.count():
        total = shares.agg(F.sum(F.col("usd_vol_pct").cast("double"))).first()[0]
        assert total is None or abs(total - 1.0) < 1e-6


def test_default_selection_is_the_busiest(spark, sf_small):
    a = ExchangeAnalytics.open(spark, sf_small)
    sel = default_selection(a.facts)
    assert sel.year_month == a.facts.select(F.max("year_month")).first()[0]
    by_pair = a.facts.groupBy("market_pair").agg(F.sum("usd_volume").alias("v")).orderBy(F.desc("v")).first()
    assert sel.market_pair == by_pair["market_pair"]
    assert sel.status == "Returning"
