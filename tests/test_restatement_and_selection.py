"""Month closings, customer groups and dashboard selections against plainer statements of them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxtally.functions import month_key
from fxtally.operators import grouping, volumes
from fxtally.operators.restatement import month_close_restatement
from fxtally.plans import jobs
from fxtally.plans.analytics import ExchangeAnalytics
from fxtally.plans.runs import current_run
from fxtally.sources.tables import ExchangeTables


@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_closings_equal_one_run_for_each_month(spark, request, tables):
    a = ExchangeAnalytics.open(spark, request.getfixturevalue(tables))
    found = {(r.year_month, r.status): tuple(r)[2:] for r in month_close_restatement(a.priced, a.statuses, a.facts).collect()}
    expected = {}

    def add(run, at, months):
        for r in run.statuses.where(F.col("year_month").isin(months)).groupBy("year_month", "status").count().collect():
            expected.setdefault((r.year_month, r.status), [0, 0, 0.0, 0.0])[at] = r["count"]
        volume = F.coalesce(F.sum("usd_volume"), F.lit(0.0)).alias("v")
        for r in run.facts.where(F.col("year_month").isin(months)).groupBy("year_month", "status").agg(volume).collect():
            expected[r.year_month, r.status][2 + at] = r.v

    months = sorted({m for m, _ in found})
    add(a, 1, months)
    for month in months:
        known = a.tables.ledger.where(month_key(F.col("created_at")) <= month)
        add(ExchangeAnalytics(ExchangeTables(a.tables.accounts, known, a.tables.trades, a.tables.rates)), 0, [month])
    assert found.keys() == expected.keys()
    for key, figures in expected.items():
        assert found[key] == pytest.approx(figures), key


def test_customer_groups_are_tight_and_numbered(spark, sf_mid, scratch):
    rows = jobs.customer_groups(spark, sf_mid, scratch).toPandas()
    assert len(rows) == ExchangeAnalytics.open(spark, sf_mid).facts.select("user_id").distinct().count() == rows["user_id"].nunique()
    points = np.column_stack([np.log1p(rows["trades"]), np.log1p(rows["mean_usd_volume"]), rows["days_since_last_trade"]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    own = sum(((p - p.mean(axis=0)) ** 2).sum() for g in range(1, 5) if len(p := points[rows["customer_group"] == g]))
    assert own <= 0.45 * (points**2).sum()
    means = rows.groupby("customer_group")["trades"].mean()
    assert list(means.index) == [1, 2, 3, 4] and means.is_monotonic_decreasing


def test_customer_groups_of_few_customers(spark, scratch):
    few = spark.createDataFrame([(1, 5, 2.0, 0), (2, 5, 2.0, 0)], "user_id long, trades long, mean_usd_volume double, days_since_last_trade int")
    assert {r.customer_group for r in grouping.group_customers(few, scratch).collect()} == {1}
    assert grouping.group_customers(few.limit(0), scratch).count() == 0


def test_selection_picks_rows_of_whole_reports(spark, sf_small, scratch):
    a = ExchangeAnalytics.open(spark, sf_small)
    found = jobs.dashboard_selection(spark, sf_small, month="2020-03", pair="XBT/ZAR", status="New", customer=11, out_dir=scratch).collect()
    figures = {(r.report, r.label): (r.value, r.share) for r in found}
    assert len(figures) == len(found)
    shares = volumes.month_share_by_pair(a.pair_months).where("year_month = '2020-03'").collect()
    assert {k[1] for k in figures if k[0] == "month_pairs"} == {r.market_pair for r in shares}
    for r in shares:
        assert figures["month_pairs", r.market_pair] == pytest.approx((r.usd_volume, r.usd_percentage))
    assert sum(v for (report, _), (v, _) in figures.items() if report == "day_trades") == a.facts.where("year_month = '2020-03'").count()
    assert [k[1] for k in figures if k[0] == "below_mean"] == ["Returning"]
    times = [r[0] for r in spark.read.option("header", True).csv(f"{current_run(spark, scratch)}/customer_activity").select("timestamp_at").collect() if r[0] != "-"]
    assert times == sorted(times)
