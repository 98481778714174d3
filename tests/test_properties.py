"""Laws of the lifecycle and the shares, and invariance to repeated or reordered input."""

from __future__ import annotations

from pyspark.sql import functions as F

from fxtally.operators import volumes
from fxtally.plans.analytics import ExchangeAnalytics
from fxtally.sources.tables import ExchangeTables, load_exchange


def test_lifecycle_laws(spark, sf_mid):
    a = ExchangeAnalytics.open(spark, sf_mid)
    st = a.statuses
    assert st.groupBy("user_id", "year_month").count().where("count > 1").count() == 0
    active = a.active.groupBy("year_month").agg(F.count(F.lit(1)).alias("n"))
    seg = {r["year_month"]: r for r in a.segments.collect()}
    act = {r["year_month"]: r["n"] for r in active.collect()}
    months = sorted(seg)
    for m in months:
        assert seg[m]["active"] == act.get(m, 0)
        assert seg[m]["active"] == seg[m]["new"] + seg[m]["returning"] + seg[m]["reactivated"]
    for prev, cur in zip(months, months[1:]):
        assert seg[cur]["returning"] + seg[cur]["churned"] == seg[prev]["active"]


def test_shares_sum_to_one(spark, sf_mid):
    a = ExchangeAnalytics.open(spark, sf_mid)
    checks = [
        (volumes.pair_share_by_month(a.pair_months), "market_pair", "usd_percentage"),
        (volumes.month_share_by_pair(a.pair_months), "year_month", "usd_percentage"),
        (volumes.hourly_volume_share(volumes.hourly_volume(a.facts)), "year_month", "usd_percentage"),
        (volumes.status_share_by_pair(volumes.status_pair_volume(a.activity)), "status", "usd_vol_pct"),
        (volumes.client_share_by_pair(volumes.client_pair_volume(a.activity)), "user_id", "usd_vol_pct"),
    ]
    for df, key, col in checks:
        sums = df.where(F.col(col).isNotNull()).groupBy(key).agg(F.sum(col).alias("s"))
        assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_repeated_and_reordered_ledger_rows_change_nothing(spark, sf_small):
    t = load_exchange(spark, sf_small)
    noisy = ExchangeTables(
        t.accounts.unionByName(t.accounts),
        t.ledger.unionByName(t.ledger).repartition(7),
        t.trades.unionByName(t.trades),
        t.rates,
    )
    base = ExchangeAnalytics(t).activity
    again = ExchangeAnalytics(noisy).activity
    def r(df):
        return df.select(*[F.round(c, 9).alias(c) if k == "double" else F.col(c) for c, k in df.dtypes])

    assert r(base).exceptAll(r(again)).count() == 0
    assert r(again).exceptAll(r(base)).count() == 0
