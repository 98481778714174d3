"""Customer means against their status peers and the month.

There are two kinds of mean.  A status mean weighs each customer once (a
mean of customer means); a month mean is over activity rows, churn zeros
included.  Peer and month means are grouped aggregates with one row per
month and status, so they are joined back as broadcasts: their size is
bounded by the number of months times four statuses, whatever the number of
customers, and a month's customers are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions import month_label, ratio, round9


def _v():
    return F.col("usd_volume")


def client_month_average(activity: DataFrame) -> DataFrame:
    """Mean volume and activity rows per customer, month and status (churn rows give 0)."""
    return activity.groupBy("user_id", "year_month", "status").agg(
        F.avg(_v()).alias("avg_client_volume"), F.count(F.lit(1)).alias("rows")
    )


def month_average(activity: DataFrame) -> DataFrame:
    """Mean volume per activity row and month, churn zeros lowering it."""
    return activity.groupBy("year_month").agg(F.avg(_v()).alias("avg_monthly_volume"))


def status_month_average(client_avgs: DataFrame) -> DataFrame:
    """Unweighted mean of customer means per month and status, and how many there are."""
    x = F.col("avg_client_volume")
    return client_avgs.groupBy("year_month", "status").agg(
        F.avg(x).alias("avg_monthly_status_volume"), F.count(x).alias("customers")
    )


def clients_below_mean(client_avgs: DataFrame, status_avgs: DataFrame) -> DataFrame:
    """Customers strictly below their status mean (both rounded to 9 decimals), and the percentage."""
    means = status_avgs.select(
        "year_month", "status", F.col("avg_monthly_status_volume").alias("status_mean")
    )
    joined = client_avgs.join(F.broadcast(means), ["year_month", "status"])
    x, m = F.col("avg_client_volume"), F.col("status_mean")
    counted = joined.groupBy("year_month", "status").agg(
        F.max(m).alias("status_mean"),
        F.count(x).alias("customers"),
        F.count_if(round9(x) < round9(m)).alias("below"),
    )
    return counted.select(
        "year_month",
        "status",
        "status_mean",
        "customers",
        "below",
        (F.lit(100.0) * ratio(F.col("below"), F.col("customers"))).alias("pct_below"),
    )


def client_comparison(activity: DataFrame, user_id=None) -> DataFrame:
    """Each customer's monthly mean beside their status peers' mean and the month's mean.

    A filter on one customer applies after the means, so it never changes them.
    """
    client_avgs = client_month_average(activity)
    peers = status_month_average(client_avgs).select(
        "year_month", "status", "avg_monthly_status_volume"
    )
    months = month_average(activity)
    out = (
        client_avgs.join(F.broadcast(peers), ["year_month", "status"], "left")
        .join(F.broadcast(months), "year_month", "left")
        .select(
            "user_id",
            "year_month",
            "status",
            "avg_client_volume",
            "avg_monthly_status_volume",
            "avg_monthly_volume",
            month_label(F.col("year_month")).alias("month_label"),
        )
    )
    if user_id is not None:
        out = out.where(F.col("user_id") == F.lit(user_id))
    return out


def latest_client_snapshot(comparison: DataFrame) -> DataFrame:
    """Each customer's status and three means from their own latest month."""
    latest = comparison.groupBy("user_id").agg(
        F.max(
            F.struct(
                "year_month",
                "status",
                "avg_client_volume",
                "avg_monthly_status_volume",
                "avg_monthly_volume",
            )
        ).alias("s")
    )
    return latest.select(
        "user_id",
        "s.year_month",
        "s.status",
        "s.avg_client_volume",
        "s.avg_monthly_status_volume",
        "s.avg_monthly_volume",
    )


def returning_volume_summary(below_mean: DataFrame, status: str = "Returning") -> DataFrame:
    """Mean of a status's monthly means and of its monthly below-mean percentages (one row)."""
    rows = below_mean.where((F.col("status") == status) & F.col("status_mean").isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("status_mean").alias("mean_status_mean"),
        F.avg("pct_below").alias("mean_pct_below"),
    )
