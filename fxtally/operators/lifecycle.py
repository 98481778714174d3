"""Customer lifecycle: activity per month, statuses, churn events and the activity table.

A customer is active in a month when they own at least one trade leg in it,
counterparty legs included.  Statuses come from one pass of ``lag``/``lead``
over each customer's distinct active months, a window whose partitions hold
at most one row per month, so no customer-by-month grid is ever built and a
customer with many trades is no hotter than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions import CHURN_PAIR, export_time_text, month_range, ratio, round9, shift_month
from fxtally.functions.time import utc_date

ACTIVITY_COLUMNS = [
    "timestamp_at",
    "year_month",
    "day",
    "hour",
    "user_id",
    "status",
    "market_pair",
    "usd_volume",
]


def monthly_active_users(legs: DataFrame) -> DataFrame:
    """Customers active in each month, with their number of legs.

    Partial aggregation collapses a busy customer to one row per month and
    task before the shuffle.  Columns: user_id, year_month, legs.
    """
    return legs.groupBy("user_id", "year_month").agg(F.count(F.lit(1)).alias("legs"))


def weekly_active_users(legs: DataFrame) -> DataFrame:
    """Distinct active customers and legs per UTC week (weeks start on Monday).

    Columns: week_start (date of the Monday), active_users, legs.
    """
    day = utc_date(F.col("timestamp_at"))
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    return legs.groupBy(monday.alias("week_start")).agg(
        F.countDistinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("legs")
    )


def _window_bounds(active: DataFrame, first_month: str | None, last_month: str | None):
    months = active.select("year_month")
    first = F.lit(first_month) if first_month else months.select(F.min("year_month")).scalar()
    last = F.lit(last_month) if last_month else months.select(F.max("year_month")).scalar()
    return first, last


def _event(month, status, prev_active):
    return F.struct(
        month.alias("year_month"), status.alias("status"), prev_active.alias("prev_active_month")
    )


def lifecycle_detail(
    active: DataFrame, first_month: str | None = None, last_month: str | None = None
) -> DataFrame:
    """Statuses with the customer's previous active month.

    The window runs from ``first_month`` to ``last_month`` ('yyyy-MM'),
    by default the first and last active month of the data; activity
    outside it is ignored.  An active month is Returning in the window's
    first month or after an active month, New when nothing came before it,
    and Reactivated after a gap of any length.  A Churned row follows in
    m+1 when the customer is active in m but not in m+1, within the window.
    Columns: user_id, year_month, status, prev_active_month (the latest
    active month before year_month; for Churned rows the month just left).
    """
    months = active.select("user_id", "year_month")
    if first_month:
        months = months.where(F.col("year_month") >= first_month)
    if last_month:
        months = months.where(F.col("year_month") <= last_month)
    months = months.distinct()
    first, last = _window_bounds(months, first_month, last_month)

    by_month = Window.partitionBy("user_id").orderBy("year_month")
    prev = F.lag("year_month").over(by_month)
    nxt = F.lead("year_month").over(by_month)
    flagged = months.select(
        "user_id", "year_month", prev.alias("prev_m"), nxt.alias("next_m")
    )
    ym = F.col("year_month")
    prev_m, next_m = F.col("prev_m"), F.col("next_m")
    status = (
        F.when((ym == first) | (prev_m == shift_month(ym, -1)), F.lit("Returning"))
        .when(prev_m.isNull(), F.lit("New"))
        .otherwise(F.lit("Reactivated"))
    )
    churn_month = shift_month(ym, 1)
    churns = (ym < last) & (next_m.isNull() | (next_m > churn_month))
    events = F.array(
        _event(ym, status, prev_m),
        F.when(churns, _event(churn_month, F.lit("Churned"), ym)),
    )
    return (
        flagged.select("user_id", F.explode(events).alias("e"))
        .where(F.col("e").isNotNull())
        .select("user_id", "e.year_month", "e.status", "e.prev_active_month")
    )


def lifecycle_status(
    active: DataFrame, first_month: str | None = None, last_month: str | None = None
) -> DataFrame:
    """One status per customer and month: New, Returning, Reactivated or Churned."""
    return lifecycle_detail(active, first_month, last_month).select(
        "user_id", "year_month", "status"
    )


def churn_rows(statuses: DataFrame) -> DataFrame:
    """One zero-volume activity row per churn event, in the activity schema.

    The pair is the placeholder '-'; time, day and hour are NULL.
    """
    return statuses.where(F.col("status") == "Churned").select(
        F.lit(None).cast("timestamp").alias("timestamp_at"),
        "year_month",
        F.lit(None).cast("int").alias("day"),
        F.lit(None).cast("int").alias("hour"),
        "user_id",
        "status",
        F.lit(CHURN_PAIR).alias("market_pair"),
        F.lit(0.0).alias("usd_volume"),
    )


def customer_activity(facts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Trades plus churn events, with look-alike rows kept once.

    The trade id is not part of a row, so two trades of one customer with
    the same time, pair, status and volume (equal to nine decimals) merge
    into one row.  Customers who never own a trade can still churn.

    Churn events are single already.  Trades alone are merged, so those that
    were just joined with their customer-month's status need not move again.
    """
    keys = [c for c in ACTIVITY_COLUMNS if c != "usd_volume"]
    trades = (
        facts.groupBy(*keys, round9(F.col("usd_volume")).alias("volume_key"))
        .agg(F.min("usd_volume").alias("usd_volume"))
        .select(*ACTIVITY_COLUMNS)
    )
    return trades.unionByName(churn_rows(statuses))


def _window(months: DataFrame):
    first = months.select(F.min("year_month")).scalar()
    last = months.select(F.max("year_month")).scalar()
    return first, last


def churned_users(active: DataFrame) -> DataFrame:
    """Customers active in m-1 but not in m, for every month m of the window (set difference)."""
    months = active.select("user_id", "year_month").distinct()
    _, last = _window(months)
    shifted = months.select("user_id", shift_month(F.col("year_month"), 1).alias("year_month"))
    return shifted.where(F.col("year_month") <= last).join(months, ["user_id", "year_month"], "left_anti")


def new_users(active: DataFrame) -> DataFrame:
    """Customers in their first active month, except in the window's first month."""
    months = active.select("user_id", "year_month").distinct()
    first, _ = _window(months)
    firsts = months.groupBy("user_id").agg(F.min("year_month").alias("year_month"))
    return firsts.where(F.col("year_month") != first)


def returning_users(active: DataFrame) -> DataFrame:
    """Customers active in m and in m-1, plus everyone active in the window's first month."""
    months = active.select("user_id", "year_month").distinct()
    first, _ = _window(months)
    previous = months.select("user_id", shift_month(F.col("year_month"), 1).alias("year_month"))
    kept = months.join(previous, ["user_id", "year_month"], "left_semi")
    return kept.unionByName(months.where(F.col("year_month") == first)).distinct()


def reactivated_users(active: DataFrame) -> DataFrame:
    """Customers active in m, not in m-1, and active at some month before m."""
    months = active.select("user_id", "year_month").distinct()
    first, _ = _window(months)
    previous = months.select("user_id", shift_month(F.col("year_month"), 1).alias("year_month"))
    firsts = months.groupBy("user_id").agg(F.min("year_month").alias("first_active"))
    back = months.join(previous, ["user_id", "year_month"], "left_anti").join(firsts, "user_id")
    return back.where(
        (F.col("year_month") > F.col("first_active")) & (F.col("year_month") != first)
    ).select("user_id", "year_month")


def month_last_trade(facts: DataFrame) -> DataFrame:
    """Latest trade time and number of trades of each month: where churn events sit."""
    return facts.groupBy("year_month").agg(
        F.max("timestamp_at").alias("last_trade_at"), F.count(F.lit(1)).alias("trades")
    )


def mask_churn_fields(activity: DataFrame) -> DataFrame:
    """Activity with time, day and hour as text, '-' on Churned rows (the download form)."""
    churn = F.col("status") == "Churned"

    def masked(c: Column) -> Column:
        return F.when(churn, F.lit("-")).otherwise(c)

    return activity.select(
        masked(export_time_text(F.col("timestamp_at"))).alias("timestamp_at"),
        "year_month",
        masked(F.col("day").cast("string")).alias("day"),
        masked(F.col("hour").cast("string")).alias("hour"),
        "user_id",
        "status",
        "market_pair",
        "usd_volume",
    )


def window_months(statuses: DataFrame) -> DataFrame:
    """Every month of the statuses' window, as rows of year_month."""
    days = statuses.agg(
        F.explode(month_range(F.min("year_month"), F.max("year_month"))).alias("d")
    )
    return days.select(F.date_format("d", "yyyy-MM").alias("year_month"))


def _zero(name):
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def segment_counts(statuses: DataFrame) -> DataFrame:
    """Customers per month and status, zero-filled over the window.

    active = new + returning + reactivated; churned customers are not active.
    """
    s = F.col("status")
    counts = statuses.groupBy("year_month").agg(
        F.count_if(s == "New").alias("new"),
        F.count_if(s == "Returning").alias("returning"),
        F.count_if(s == "Reactivated").alias("reactivated"),
        F.count_if(s == "Churned").alias("churned"),
    )
    filled = window_months(statuses).join(F.broadcast(counts), "year_month", "left")
    return filled.select(
        "year_month",
        (_zero("new") + _zero("returning") + _zero("reactivated")).alias("active"),
        _zero("new").alias("new"),
        _zero("returning").alias("returning"),
        _zero("reactivated").alias("reactivated"),
        _zero("churned").alias("churned"),
    )


def churn_rate(segments: DataFrame) -> DataFrame:
    """Churned divided by the same month's active customers.

    NULL in the window's first month, where nobody can have churned, and
    when the month has no active customers.
    """
    first = segments.select(F.min("year_month")).scalar()
    rate = F.when(F.col("year_month") == first, F.lit(None).cast("double")).otherwise(
        ratio(F.col("churned"), F.col("active"))
    )
    return segments.select("year_month", "churned", "active", rate.alias("churn_rate"))
