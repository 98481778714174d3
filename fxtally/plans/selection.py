"""Every figure of the dashboard for one month, market pair, status and customer."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.operators import comparison, distributions, volumes
from fxtally.plans.downloads import Selection


def opening_selection(activity: DataFrame, **chosen) -> Selection:
    """The selection of the activity download's first row, with what was `chosen` in its place."""
    churned = F.col("status") == "Churned"
    order = ["year_month", F.when(~churned, F.col("timestamp_at")).asc_nulls_last(), "user_id", "market_pair", F.asc_nulls_last("usd_volume")]
    first = activity.orderBy(*order).select("year_month", "market_pair", "status", "user_id").first()
    return replace(Selection(*(first or [None] * 4)), **{k: v for k, v in chosen.items() if v is not None})


def selected_figures(facts: DataFrame, activity: DataFrame, sel: Selection) -> DataFrame:
    """One row per report and label with its value and share: report, label, value, share.

    Shares and means are those of the whole tables; the selection only picks rows.
    """
    month, pair, status, customer = (
        F.col(name) == F.lit(value)
        for name, value in (("year_month", sel.year_month), ("market_pair", sel.market_pair), ("status", sel.status), ("user_id", sel.user_id))
    )
    nothing = F.lit(None).cast("double")

    def rows(report: str, df: DataFrame, chosen: Column, label: str, value: str, share: Column | str = nothing) -> DataFrame:
        share = F.col(share) if isinstance(share, str) else share
        figures = (F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value"), share.cast("double").alias("share"))
        return df.where(chosen).select(F.lit(report).alias("report"), *figures)

    trades = distributions.trade_histogram(facts)
    pair_months = volumes.pair_month_volume(activity)
    client_avgs = comparison.client_month_average(activity)
    compared = comparison.client_comparison(activity)
    below = comparison.clients_below_mean(client_avgs, comparison.status_month_average(client_avgs))
    pair_counts = volumes.pair_count_share(volumes.pair_count_distribution(volumes.pairs_per_client(activity)))
    parts = [
        rows("hour_trades", trades, month & (F.col("timeframe") == "hour"), "bin", "trades", "probability"),
        rows("day_trades", trades, month & (F.col("timeframe") == "day"), "bin", "trades", "probability"),
        rows("hour_volume", volumes.hourly_volume_share(volumes.hourly_volume(facts)), month, "hour", "usd_volume", "usd_percentage"),
        rows("day_volume", volumes.daily_volume_share(volumes.daily_volume(facts)), month, "day", "usd_volume", "usd_percentage"),
        rows("month_pairs", volumes.month_share_by_pair(pair_months), month, "market_pair", "usd_volume", "usd_percentage"),
        rows("pair_months", volumes.pair_share_by_month(pair_months), pair, "year_month", "usd_volume", "usd_percentage"),
        rows("status_pairs", volumes.status_share_by_pair(volumes.status_pair_volume(activity)), status, "market_pair", "usd_volume", "usd_vol_pct"),
        rows("client_pairs", volumes.client_share_by_pair(volumes.client_pair_volume(activity)), customer, "market_pair", "usd_volume", "usd_vol_pct"),
        rows("pair_counts", pair_counts, F.lit(True), "pairs", "customers", "share"),
        rows("client_average", compared, customer, "year_month", "avg_client_volume"),
        rows("status_average", compared, customer, "year_month", "avg_monthly_status_volume"),
        rows("month_average", compared, customer, "year_month", "avg_monthly_volume"),
        rows("below_mean", below, month & (F.col("status") == "Returning"), "status", "below", F.col("pct_below") / 100),
    ]
    return reduce(DataFrame.unionByName, parts)
