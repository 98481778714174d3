"""How late ledger entries change a month's figures after its close.

A month closes when the next one begins.  All closings are computed in one
plan: a leg is known at a month's close if it was created in that month or
earlier, so each customer-month and each trade only meets the closings that
it can change, not every closing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions import month_key, shift_month, sum0
from fxtally.operators.valuation import attach_status, collapse_trades


def statuses_at_close(legs: DataFrame) -> DataFrame:
    """Each customer's status in a month as its close showed it: user_id, year_month, status.

    The rules are those of the lifecycle, over the legs known at the close.
    A customer's months are gathered in one array, which the length of the
    history bounds.
    """
    known = legs.groupBy("user_id", "year_month").agg(F.min(month_key(F.col("created_at"))).alias("known"))
    per_user = known.groupBy("user_id").agg(F.collect_list(F.struct("year_month", "known")).alias("months"))
    own = F.transform("months", lambda m: m["year_month"])
    closings = F.array_union(own, F.transform(own, lambda m: shift_month(m, 1)))
    rows = per_user.select("user_id", "months", F.explode(closings).alias("close"))

    close, before = F.col("close"), shift_month(F.col("close"), -1)
    seen = lambda fits: F.exists("months", lambda m: (m["known"] <= close) & fits(m["year_month"]))
    rows = rows.select(
        "user_id",
        "close",
        seen(lambda m: m == close).alias("now"),
        seen(lambda m: m == before).alias("before"),
        seen(lambda m: m < before).alias("earlier"),
    )
    # the window of the months known at each close; a few rows for each month
    overall = known.groupBy("year_month").agg(F.min("known").alias("known"))
    ends = known.select(F.explode(F.array("year_month", shift_month(F.col("year_month"), 1))).alias("close")).distinct()
    window = (
        ends.join(F.broadcast(overall), F.col("known") <= F.col("close"))
        .groupBy("close")
        .agg(F.min("year_month").alias("first"), F.max("year_month").alias("last"))
    )
    status = (
        F.when(F.col("now") & ((close == F.col("first")) | F.col("before")), "Returning")
        .when(F.col("now") & F.col("earlier"), "Reactivated")
        .when(F.col("now"), "New")
        .when(F.col("before") & (close <= F.col("last")), "Churned")
    )
    labelled = rows.join(F.broadcast(window), "close").select("user_id", close.alias("year_month"), status.alias("status"))
    return labelled.where("status is not null")


def trades_at_close(priced: DataFrame) -> DataFrame:
    """Each month's trades as its close showed them, from the legs known by then."""
    closings = priced.select("foreign_id", F.col("year_month").alias("close")).distinct()
    # coalesced, so that no null filter reaches the ledger and makes it shuffled twice
    in_time = F.coalesce(month_key(F.col("created_at")) <= F.col("close"), F.lit(False))
    known = priced.join(closings, "foreign_id").where(in_time)
    return collapse_trades(known, "close").where("year_month = close").drop("close")


def month_close_restatement(priced: DataFrame, statuses: DataFrame, facts: DataFrame) -> DataFrame:
    """Customers and USD volume per month and status, at the month's close and now."""
    closed = statuses_at_close(priced)

    def figures(labels: DataFrame, trades: DataFrame, when: str) -> DataFrame:
        rows = labels.select("year_month", "status", F.lit(1).alias("customer"), F.lit(None).cast("double").alias("usd_volume")).unionByName(
            trades.select("year_month", "status", F.lit(0).alias("customer"), "usd_volume")
        )
        return rows.select("year_month", "status", F.lit(when).alias("when"), "customer", "usd_volume")

    both = figures(closed, attach_status(trades_at_close(priced), closed), "close").unionByName(figures(statuses, facts, "now"))
    at_close = F.col("when") == "close"
    return both.groupBy("year_month", "status").agg(
        F.sum(F.when(at_close, F.col("customer")).otherwise(0)).alias("customers_at_close"),
        F.sum(F.when(~at_close, F.col("customer")).otherwise(0)).alias("customers_now"),
        sum0(F.when(at_close, F.col("usd_volume"))).alias("usd_volume_at_close"),
        sum0(F.when(~at_close, F.col("usd_volume"))).alias("usd_volume_now"),
    )
