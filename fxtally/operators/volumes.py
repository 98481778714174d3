"""Volume reports by pair, time, status and customer, and their shares.

Reports over ``activity`` see churn rows (pair '-', volume 0) and merged
look-alike trades; reports over ``facts`` see every trade once and no churn
rows.  Each report is a grouped aggregate with partial aggregation, so a
hot key (a busy customer or pair) is combined map-side before any shuffle.
Shares divide by a window total computed over the already aggregated rows,
whose groups are bounded by the number of pairs, months or hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions import CHURN_PAIR, ratio, share, shift_month, sum0


def _v():
    return F.col("usd_volume")


def pair_month_volume(activity: DataFrame) -> DataFrame:
    """USD volume and activity rows per market pair and month, '-' included."""
    return activity.groupBy("market_pair", "year_month").agg(
        sum0(_v()).alias("usd_volume"), F.count(F.lit(1)).alias("rows")
    )


def without_churn_pair(df: DataFrame) -> DataFrame:
    """Rows other than the churn placeholder pair."""
    return df.where(F.col("market_pair") != CHURN_PAIR)


def pair_share_by_month(pair_months: DataFrame) -> DataFrame:
    """Each month's share of its pair's volume over all months."""
    return pair_months.select(
        "market_pair",
        "year_month",
        "usd_volume",
        share("usd_volume", "market_pair").alias("usd_percentage"),
    )


def month_share_by_pair(pair_months: DataFrame) -> DataFrame:
    """Each pair's share of its month's volume, churn placeholder rows left out."""
    return without_churn_pair(pair_months).select(
        "market_pair",
        "year_month",
        "usd_volume",
        share("usd_volume", "year_month").alias("usd_percentage"),
    )


def _time_volume(facts: DataFrame, field: str) -> DataFrame:
    return facts.groupBy("year_month", field).agg(
        sum0(_v()).alias("usd_volume"), F.count(F.lit(1)).alias("trades")
    )


def hourly_volume(facts: DataFrame) -> DataFrame:
    """USD volume and trades per month and UTC hour of day."""
    return _time_volume(facts, "hour")


def daily_volume(facts: DataFrame) -> DataFrame:
    """USD volume and trades per month and UTC day of month."""
    return _time_volume(facts, "day")


def hourly_volume_share(hourly: DataFrame) -> DataFrame:
    """Each hour's share of its month's volume."""
    return hourly.select(
        "year_month", "hour", "usd_volume", share("usd_volume", "year_month").alias("usd_percentage")
    )


def daily_volume_share(daily: DataFrame) -> DataFrame:
    """Each day's share of its month's volume."""
    return daily.select(
        "year_month", "day", "usd_volume", share("usd_volume", "year_month").alias("usd_percentage")
    )


def status_pair_volume(activity: DataFrame) -> DataFrame:
    """USD volume per status and pair over all months; Churned rows form ('Churned', '-')."""
    return activity.groupBy("status", "market_pair").agg(sum0(_v()).alias("usd_volume"))


def status_share_by_pair(status_pairs: DataFrame) -> DataFrame:
    """Each pair's share of its status's volume."""
    return status_pairs.select(
        "status", "market_pair", "usd_volume", share("usd_volume", "status").alias("usd_vol_pct")
    )


def client_pair_volume(activity: DataFrame) -> DataFrame:
    """USD volume per customer and pair over all months, '-' included."""
    return activity.groupBy("user_id", "market_pair").agg(sum0(_v()).alias("usd_volume"))


def client_share_by_pair(client_pairs: DataFrame) -> DataFrame:
    """Each pair's share of its customer's volume."""
    return client_pairs.select(
        "user_id", "market_pair", "usd_volume", share("usd_volume", "user_id").alias("usd_vol_pct")
    )


def pairs_per_client(activity: DataFrame) -> DataFrame:
    """Distinct pairs per customer, the churn placeholder counting as one."""
    return (
        activity.select("user_id", "market_pair")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def pair_count_distribution(per_client: DataFrame) -> DataFrame:
    """Number of customers per number of pairs traded."""
    return per_client.groupBy("pairs").agg(F.count(F.lit(1)).alias("customers"))


def pair_count_share(distribution: DataFrame) -> DataFrame:
    """Each pair count's share of all customers (the pair-count pie)."""
    total = distribution.select(F.sum("customers")).scalar()
    return distribution.select("pairs", "customers", ratio(F.col("customers"), total).alias("share"))


def top_pairs(activity: DataFrame) -> DataFrame:
    """The highest-volume pair overall ('All') and per status; ties to the smaller pair."""
    by_status = (
        without_churn_pair(activity)
        .groupBy(F.col("status").alias("scope"), "market_pair")
        .agg(sum0(_v()).alias("usd_volume"))
    )
    overall = by_status.groupBy(F.lit("All").alias("scope"), "market_pair").agg(
        F.sum("usd_volume").alias("usd_volume")
    )
    ranked = by_status.unionByName(overall).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("scope").orderBy(F.desc("usd_volume"), F.asc("market_pair"))
        ),
    )
    return ranked.where(F.col("rank") == 1).select("scope", "market_pair", "usd_volume")


def pair_hour_volume(facts: DataFrame) -> DataFrame:
    """Trades and USD volume per pair and UTC hour of day over the whole period."""
    return facts.groupBy("market_pair", "hour").agg(
        F.count(F.lit(1)).alias("trades"), sum0(_v()).alias("usd_volume")
    )


def client_monthly_volume(facts: DataFrame) -> DataFrame:
    """Trades, unpriced trades and USD volume per customer and month, no merging."""
    return facts.groupBy("user_id", "year_month").agg(
        F.max("status").alias("status"),
        F.count(F.lit(1)).alias("trades"),
        F.count_if(_v().isNull()).alias("unpriced_trades"),
        sum0(_v()).alias("usd_volume"),
    ).select("user_id", "year_month", "status", "trades", "unpriced_trades", "usd_volume")


def status_month_volume(activity: DataFrame) -> DataFrame:
    """Activity rows and USD volume per month and status, with the status's share of the month."""
    per_status = activity.groupBy("year_month", "status").agg(
        F.count(F.lit(1)).alias("rows"), sum0(_v()).alias("usd_volume")
    )
    return per_status.select(
        "year_month", "status", "rows", "usd_volume", share("usd_volume", "year_month").alias("share")
    )


def pair_month_growth(pair_months: DataFrame) -> DataFrame:
    """Month-over-month change of each pair's volume (previous calendar month)."""
    current = without_churn_pair(pair_months).select("market_pair", "year_month", "usd_volume")
    previous = current.select(
        "market_pair",
        shift_month(F.col("year_month"), 1).alias("year_month"),
        F.col("usd_volume").alias("prev_usd_volume"),
    )
    joined = current.join(previous, ["market_pair", "year_month"], "left")
    prev = F.col("prev_usd_volume")
    return joined.select(
        "market_pair",
        "year_month",
        "usd_volume",
        "prev_usd_volume",
        ratio(_v() - prev, prev).alias("growth"),
    )


def top_clients_monthly(client_months: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest volume per month; ties to the smaller user_id.

    The rank filter lets Spark keep only k rows per month in each task
    before the shuffle, so a month's customers never meet in one task.
    """
    rank = F.row_number().over(
        Window.partitionBy("year_month").orderBy(F.desc("usd_volume"), F.asc("user_id"))
    )
    return (
        client_months.select("year_month", "user_id", "usd_volume", rank.alias("rank"))
        .where(F.col("rank") <= k)
        .select("year_month", "rank", "user_id", "usd_volume")
    )


def dimension_values(facts: DataFrame) -> DataFrame:
    """Distinct pairs, months, statuses and customers of the trades, with first-seen time.

    Churned never appears, because statuses come from trades.
    """
    dims = facts.select(
        "timestamp_at",
        F.explode(
            F.array(
                F.struct(F.lit("market_pair").alias("dimension"), F.col("market_pair").alias("value")),
                F.struct(F.lit("year_month").alias("dimension"), F.col("year_month").alias("value")),
                F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
                F.struct(
                    F.lit("user_id").alias("dimension"),
                    F.col("user_id").cast("string").alias("value"),
                ),
            )
        ).alias("d"),
    )
    return (
        dims.where(F.col("d.value").isNotNull())
        .groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
        .agg(F.min("timestamp_at").alias("first_seen"), F.count(F.lit(1)).alias("trades"))
    )


def approx_active_by_pair(legs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and exact legs per pair and month."""
    return legs.groupBy("market_pair", "year_month").agg(
        F.approx_count_distinct("user_id", relative_error).alias("customers"),
        F.count(F.lit(1)).alias("legs"),
    )


def market_maker_share(priced: DataFrame, facts: DataFrame, maker: int = 7) -> DataFrame:
    """Share of each pair's volume in which the house market maker trades with a customer.

    A trade counts if it has a leg of `maker` and a leg of someone else,
    whichever came first.
    """
    own = F.col("user_id") == F.lit(maker)
    made = priced.groupBy("foreign_id").agg(F.bool_or(own).alias("own"), F.bool_or(~own).alias("other"))
    made = made.where("own and other").select("foreign_id", F.lit(True).alias("made"))
    rows = facts.select("foreign_id", "market_pair", "usd_volume").join(made, "foreign_id", "left")
    per_pair = rows.groupBy("market_pair").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("made")).alias("maker_trades"),
        sum0(F.col("usd_volume")).alias("usd_volume"),
        sum0(F.when(F.col("made"), F.col("usd_volume"))).alias("maker_usd_volume"),
    )
    return per_pair.withColumn("maker_share", ratio(F.col("maker_usd_volume"), F.col("usd_volume")))
