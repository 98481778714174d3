"""Distributions behind the charts: histograms, kernel densities and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions import ratio

GRID_POINTS = 500
# exp(-z * z / 2) is exactly 0 in double arithmetic for every |z| above this.
KERNEL_REACH = 39.0


def trade_histogram(facts: DataFrame) -> DataFrame:
    """Trade count and probability per month in unit bins of hour of day and day of month.

    Bins run from the month's smallest to its largest value; empty bins
    inside the range are 0.  Unpriced trades count.
    """
    parts = []
    for timeframe in ("hour", "day"):
        counts = facts.groupBy("year_month", F.col(timeframe).alias("bin")).agg(
            F.count(F.lit(1)).alias("trades")
        )
        bounds = counts.groupBy("year_month").agg(
            F.min("bin").alias("lo"), F.max("bin").alias("hi"), F.sum("trades").alias("total")
        )
        grid = bounds.select(
            "year_month", F.explode(F.sequence("lo", "hi")).alias("bin"), "total"
        )
        filled = grid.join(counts, ["year_month", "bin"], "left").select(
            F.lit(timeframe).alias("timeframe"),
            "year_month",
            F.col("bin").cast("int").alias("bin"),
            F.coalesce(F.col("trades"), F.lit(0)).cast("long").alias("trades"),
            "total",
        )
        parts.append(filled)
    both = parts[0].unionByName(parts[1])
    return both.select(
        "timeframe", "year_month", "bin", "trades", ratio(F.col("trades"), F.col("total")).alias("probability")
    )


def client_volume_density(client_avgs: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of customer mean volumes per month and status.

    Bandwidth is Scott's rule, h = stddev_samp(x) * n^(-1/5).  The grid is
    value(i) = min + i * (max - min) / points for i = 0 .. points-1, and
    density(i) = mean over x of exp(-((value - x) / h)^2 / 2) / (h * sqrt(2 pi)).
    Groups with fewer than two values, or all values equal, give no rows.

    Each customer value meets the grid points that its kernel reaches; at the
    others it adds exactly 0.  Partial aggregation reduces that to at most
    `points` rows per group and task before the shuffle.  Group statistics are
    broadcast: one row per month and status.
    """
    x = F.col("avg_client_volume")
    values = client_avgs.where(x.isNotNull()).select("year_month", "status", x.alias("x"))
    stats = (
        values.groupBy("year_month", "status")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("x").alias("lo"),
            F.max("x").alias("hi"),
            F.stddev_samp("x").alias("sd"),
        )
        .where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
        .withColumn("bandwidth", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    )
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points))
    reach = F.lit(KERNEL_REACH) * F.col("bandwidth")
    first = F.greatest(F.floor((F.col("x") - reach - F.col("lo")) / step), F.lit(0))
    last = F.least(F.ceil((F.col("x") + reach - F.col("lo")) / step), F.lit(points - 1))
    columns = ["year_month", "status", "n", "lo", "hi", "bandwidth"]
    # a row without x for every grid point, so that points out of all reach are there too
    whole = stats.select(*columns, F.lit(None).cast("double").alias("x"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    near = values.join(F.broadcast(stats), ["year_month", "status"])
    grid = near.select(*columns, "x", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point")).unionByName(whole)
    value = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points))
    z = (value - F.col("x")) / F.col("bandwidth")
    summed = grid.groupBy("year_month", "status", "point").agg(
        F.coalesce(F.sum(F.exp(-0.5 * z * z)), F.lit(0.0)).alias("k"),
        F.max("n").alias("n"),
        F.max("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.max("bandwidth").alias("bandwidth"),
    )
    norm = F.col("n") * F.col("bandwidth") * F.lit(math.sqrt(2.0 * math.pi))
    return summed.select(
        "year_month",
        "status",
        F.col("point").cast("int").alias("point"),
        value.alias("value"),
        (F.col("k") / norm).alias("density"),
        "bandwidth",
    )


def density_summary(density: DataFrame, status_avgs: DataFrame) -> DataFrame:
    """Status mean and peak density of each density curve."""
    peaks = density.groupBy("year_month", "status").agg(F.max("density").alias("peak_density"))
    means = status_avgs.select(
        "year_month", "status", F.col("avg_monthly_status_volume").alias("status_mean")
    )
    return peaks.join(F.broadcast(means), ["year_month", "status"], "left").select(
        "year_month", "status", "status_mean", "peak_density"
    )


def client_volume_quantiles(client_avgs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer means per month and status.

    Uses Spark's mergeable quantile summary: rank error at most n / accuracy.
    """
    x = F.col("avg_client_volume")
    q = F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy)
    per_group = (
        client_avgs.where(x.isNotNull())
        .groupBy("year_month", "status")
        .agg(F.count(F.lit(1)).alias("customers"), q.alias("q"))
    )
    return per_group.select(
        "year_month",
        "status",
        "customers",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
