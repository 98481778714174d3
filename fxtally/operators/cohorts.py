"""Cohorts, transitions and per-customer summaries built on lifecycle statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions import month_range, months_apart, ratio, shift_month, sum0


def status_transition_matrix(statuses: DataFrame) -> DataFrame:
    """Customers moving from each status in m-1 to each status in m ('None' when absent).

    A full outer join of the statuses with themselves shifted one month on
    (user_id, year_month): one row per customer and month on each side, so
    the join never multiplies rows.  Months run from the window's second
    month to its last.
    """
    first = statuses.select(F.min("year_month")).scalar()
    last = statuses.select(F.max("year_month")).scalar()
    current = statuses.select("user_id", "year_month", F.col("status").alias("to_status"))
    previous = statuses.select(
        "user_id",
        shift_month(F.col("year_month"), 1).alias("year_month"),
        F.col("status").alias("from_status"),
    )
    pairs = current.join(previous, ["user_id", "year_month"], "full_outer")
    ym = F.col("year_month")
    return (
        pairs.where((ym > first) & (ym <= last))
        .groupBy(
            "year_month",
            F.coalesce(F.col("from_status"), F.lit("None")).alias("from_status"),
            F.coalesce(F.col("to_status"), F.lit("None")).alias("to_status"),
        )
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def cohort_retention(active: DataFrame) -> DataFrame:
    """Share of each first-month cohort active in each later month.

    One row per cohort month and each month from it to the last active month
    overall; retention is 1 at months_since 0.
    """
    months = active.select("user_id", "year_month").distinct()
    members = months.withColumn("cohort_month", F.min("year_month").over(Window.partitionBy("user_id")))
    counts = members.groupBy("cohort_month", "year_month").agg(F.count(F.lit(1)).alias("active"))
    # One row per cohort: the months' counts go along in it, so `active` is read once.
    cohorts = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("year_month", "active"))).alias("counts"),
        F.max("year_month").alias("latest"),
    )
    last = F.max("latest").over(Window.partitionBy())
    grid = cohorts.withColumn("last", last).select(
        "cohort_month",
        "counts",
        F.try_element_at("counts", F.col("cohort_month")).alias("cohort_size"),
        F.explode(month_range(F.col("cohort_month"), F.col("last"))).alias("d"),
    )
    filled = grid.withColumn("year_month", F.date_format("d", "yyyy-MM"))
    act = F.coalesce(F.try_element_at("counts", F.col("year_month")), F.lit(0)).cast("long")
    return filled.select(
        "cohort_month",
        "year_month",
        months_apart(F.col("year_month"), F.col("cohort_month")).alias("months_since"),
        "cohort_size",
        act.alias("active"),
        ratio(act, F.col("cohort_size")).alias("retention"),
    )


def customer_lifetime_summary(statuses: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per customer: active span, churns, reactivations, trades and volume."""
    s = F.col("status")
    active_month = F.when(s != "Churned", F.col("year_month"))
    life = statuses.groupBy("user_id").agg(
        F.min(active_month).alias("first_month"),
        F.max(active_month).alias("last_month"),
        F.count(active_month).alias("active_months"),
        F.count_if(s == "Churned").alias("churns"),
        F.count_if(s == "Reactivated").alias("reactivations"),
    )
    v = F.col("usd_volume")
    owned = facts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(v).alias("priced_trades"),
        F.sum(v).alias("usd_volume"),
    )
    joined = life.join(owned, "user_id", "left")
    return joined.select(
        "user_id",
        "first_month",
        "last_month",
        "active_months",
        "churns",
        "reactivations",
        F.coalesce(F.col("trades"), F.lit(0)).cast("long").alias("trades"),
        F.coalesce(F.col("priced_trades"), F.lit(0)).cast("long").alias("priced_trades"),
        F.coalesce(v, F.lit(0.0)).alias("usd_volume"),
    )


def churned_prior_volume(statuses: DataFrame, client_months: DataFrame) -> DataFrame:
    """What the customers who churned in a month had traded in the month before.

    prior_share divides by all customers' volume of that previous month.
    """
    churned = statuses.where(F.col("status") == "Churned").select(
        "user_id", "year_month", shift_month(F.col("year_month"), -1).alias("prior_month")
    )
    prior = client_months.select(
        "user_id", F.col("year_month").alias("prior_month"), F.col("usd_volume").alias("v")
    )
    lost = (
        churned.join(prior, ["user_id", "prior_month"], "left")
        .groupBy("year_month", "prior_month")
        .agg(F.count(F.lit(1)).alias("churned"), sum0(F.col("v")).alias("prior_usd_volume"))
    )
    totals = client_months.groupBy(F.col("year_month").alias("prior_month")).agg(
        F.sum("usd_volume").alias("prior_total")
    )
    return lost.join(F.broadcast(totals), "prior_month", "left").select(
        "year_month",
        "churned",
        "prior_usd_volume",
        ratio(F.col("prior_usd_volume"), F.col("prior_total")).alias("prior_share"),
    )


def new_clients(statuses: DataFrame, facts: DataFrame) -> DataFrame:
    """Each New customer's month and the pair of their first owned trade in it (NULL for counterparties)."""
    first_trade = facts.groupBy("user_id", "year_month").agg(
        F.min(F.struct("timestamp_at", "market_pair")).alias("first")
    )
    new = statuses.where(F.col("status") == "New").select("user_id", "year_month")
    return new.join(first_trade, ["user_id", "year_month"], "left").select(
        "user_id", "year_month", F.col("first.market_pair").alias("first_pair")
    )


def new_client_first_pair(statuses: DataFrame, facts: DataFrame) -> DataFrame:
    """How many New customers traded each pair first, per month."""
    return new_clients(statuses, facts).groupBy("year_month", "first_pair").agg(F.count(F.lit(1)).alias("new_customers"))


def new_client_survival(statuses: DataFrame, facts: DataFrame) -> DataFrame:
    """Survival curve of new customers by the pair they traded first (Kaplan-Meier).

    Customers are followed from their New month to their first Churned row, or
    to the window's last month without counting as lost.  One row per pair and
    month since, as long as anyone of the pair is followed.
    """
    last = statuses.select(F.max("year_month")).scalar()
    churned = statuses.where(F.col("status") == "Churned").groupBy("user_id").agg(F.min("year_month").alias("churn_month"))
    followed = months_apart(F.coalesce("churn_month", last), F.col("year_month"))
    ends = (
        new_clients(statuses, facts)
        .join(churned, "user_id", "left")
        .groupBy("first_pair", followed.alias("months"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count("churn_month").alias("churned"))
    )
    # one short array per pair: the months in which anyone stops being followed
    pairs = ends.groupBy("first_pair").agg(F.max("months").alias("longest"), F.collect_list(F.struct("months", "customers", "churned")).alias("ends"))

    def total(part: str, chosen) -> Column:
        return F.aggregate(F.filter("ends", chosen), F.lit(0).cast("long"), lambda sum_, e: sum_ + e[part])

    def month(k: Column) -> Column:
        return F.struct(k.alias("months_since"), total("customers", lambda e: e["months"] >= k).alias("at_risk"), total("churned", lambda e: e["months"] == k).alias("churned"))

    curve = pairs.where("longest > 0").select("first_pair", F.transform(F.sequence(F.lit(1), "longest"), month).alias("curve"))
    kept = F.aggregate(
        F.slice("curve", 1, F.col("months_since")), F.lit(1.0), lambda p, m: p * (1 - m["churned"].cast("double") / m["at_risk"].cast("double"))
    )
    return curve.select("first_pair", "curve", F.inline("curve")).select("first_pair", "months_since", "at_risk", "churned", kept.alias("survival"))


def reactivation_gaps(detail: DataFrame) -> DataFrame:
    """How many whole months customers stayed away before reactivating.

    `detail` is the lifecycle with each row's previous active month.
    """
    gaps = detail.where(F.col("status") == "Reactivated").select(
        "user_id",
        (months_apart(F.col("year_month"), F.col("prev_active_month")) - 1).alias("gap_months"),
    )
    return gaps.groupBy("gap_months").agg(
        F.count(F.lit(1)).alias("reactivations"),
        F.countDistinct("user_id").alias("customers"),
    )
