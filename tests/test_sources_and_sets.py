"""CSV round trips, report slicing, and the lifecycle as set operations."""

from __future__ import annotations

from pyspark.sql import functions as F

from fxtally.operators import lifecycle
from fxtally.operators.slicing import monthly_series, slice_report
from fxtally.plans.analytics import ExchangeAnalytics


def test_slice_after_share(spark, sf_small):
    from fxtally.operators import volumes

    a = ExchangeAnalytics.open(spark, sf_small)
    shares = volumes.month_share_by_pair(a.pair_months)
    month = shares.select(F.max("year_month")).first()[0]
    sliced = slice_report(shares, year_month=month)
    assert abs(sliced.agg(F.sum("usd_percentage")).first()[0] - 1.0) < 1e-9
    series = monthly_series(slice_report(a.pair_months, market_pair="XBT/ZAR")).collect()
    assert [r["year_month"] for r in series] == sorted(r["year_month"] for r in series)


def test_lag_lead_lifecycle_equals_set_operations(spark, sf_mid):
    a = ExchangeAnalytics.open(spark, sf_mid)
    active = a.active
    parts = [
        lifecycle.new_users(active).withColumn("status", F.lit("New")),
        lifecycle.returning_users(active).withColumn("status", F.lit("Returning")),
        lifecycle.reactivated_users(active).withColumn("status", F.lit("Reactivated")),
        lifecycle.churned_users(active).withColumn("status", F.lit("Churned")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    st = a.statuses.select("user_id", "year_month", "status")
    assert union.exceptAll(st).count() == 0 and st.exceptAll(union).count() == 0


def test_mask_churn_fields(spark, sf_small):
    a = ExchangeAnalytics.open(spark, sf_small)
    masked = lifecycle.mask_churn_fields(a.activity)
    churn = masked.where("status = 'Churned'")
    assert churn.where("timestamp_at != '-' OR day != '-' OR hour != '-'").count() == 0
    assert masked.where("status != 'Churned' AND (timestamp_at = '-' OR day = '-')").count() == 0
