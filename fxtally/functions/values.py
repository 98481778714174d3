"""Value expressions shared by the reports: pairs, USD values, sums and shares."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Placeholder pair of churn rows; it is a group key like any other pair.
CHURN_PAIR = "-"
# Lifecycle statuses, in report order.
STATUSES = ["New", "Returning", "Reactivated", "Churned"]
ACTIVE_STATUSES = ["New", "Returning", "Reactivated"]


def market_pair(base: Column, counter: Column) -> Column:
    """'BASE/COUNTER', codes as stored; NULL when either code is NULL."""
    return F.concat(base, F.lit("/"), counter)


def finite(value: Column) -> Column:
    """NaN as NULL, so that sums and means skip it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def usd_value(amount: Column, rate: Column) -> Column:
    """Signed USD value of an amount at a USD rate; NULL if either is NULL or NaN."""
    return finite(amount) * finite(rate)


def sum0(value: Column) -> Column:
    """Sum of the non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def share(value: str, *keys: str) -> Column:
    """A row's fraction of the sum of `value` over its `keys` group."""
    total = F.sum(value).over(Window.partitionBy(*keys))
    return ratio(F.col(value), total)


def round9(value: Column) -> Column:
    """Value rounded to nine decimals, for equality tests on computed doubles."""
    return F.round(value, 9)
