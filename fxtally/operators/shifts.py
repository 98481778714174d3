"""The month in which a market pair's volume moved to a new level for good."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.functions import month_range
from fxtally.operators.volumes import without_churn_pair


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, v: s + v) / F.size(values)


def _spread(values: Column, mean: Column) -> Column:
    """Sum of squared differences from `mean`."""
    return F.aggregate(values, F.lit(0.0), lambda s, v: s + (v - mean) * (v - mean))


def pair_volume_shifts(pair_months: DataFrame) -> DataFrame:
    """Cut each pair's monthly volumes in two where the parts are most even in themselves.

    Months without volume count as 0.  Of cuts that are equal up to a billionth
    the earliest wins.  A pair without any change has no shift.  A pair's
    series is as long as the exchange's history in months.
    """
    rows = without_churn_pair(pair_months)
    first, last = (rows.select(f("year_month")).scalar() for f in (F.min, F.max))
    volumes = rows.groupBy("market_pair").agg(F.map_from_entries(F.collect_list(F.struct("year_month", "usd_volume"))).alias("known"))
    dated = volumes.withColumn("months", month_range(first, last)).withColumn("months", F.transform("months", lambda d: F.date_format(d, "yyyy-MM")))
    series = dated.withColumn("volumes", F.transform("months", lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0.0))))
    size = F.size("volumes")

    def cut(k: Column) -> Column:
        before, after = F.slice("volumes", F.lit(1), k), F.slice("volumes", k + 1, size - k)
        means = F.array(F.struct(_mean(before).alias("before"), _mean(after).alias("after")))
        return F.transform(means, lambda m: F.struct(k.alias("k"), m["before"].alias("before"), m["after"].alias("after"), (_spread(before, m["before"]) + _spread(after, m["after"])).alias("left")))[0]

    changes = (size > 1) & (F.array_min("volumes") < F.array_max("volumes"))
    cuts = series.withColumn("cuts", F.when(changes, F.transform(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), cut)))
    least = F.array_min(F.transform("cuts", lambda c: c["left"]))
    best = cuts.withColumn("least", least).withColumn("best", F.filter("cuts", lambda c: c["left"] * (1 - 1e-9) <= F.col("least"))[0])
    return best.select(
        "market_pair",
        F.get("months", F.col("best.k")).alias("shift_month"),
        F.col("best.before").alias("mean_before"),
        F.col("best.after").alias("mean_after"),
        F.when(changes, 1 - F.col("least") / _spread(F.col("volumes"), _mean(F.col("volumes")))).alias("explained"),
    )
