"""All report downloads of the dashboard in one run, for chosen filters.

The dashboard lets a user pick a month, a market pair, a status and a
customer, and offers a CSV download beside each chart.  ``write_downloads``
computes every one of those tables from one shared plan and writes each as
a CSV folder (header, parallel part files) under ``out_dir/<download>``.
Filters apply after the shares and means are computed, so a filter never
changes the numbers it selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.functions import export_time_text, sum0
from fxtally.operators import comparison, volumes
from fxtally.operators.lifecycle import customer_activity
from fxtally.operators.valuation import trade_facts
from fxtally.plans.analytics import ExchangeAnalytics
from fxtally.sources.csv import CSV_TEXT


@dataclass(frozen=True)
class Selection:
    """The dashboard's filters."""

    year_month: str
    market_pair: str
    status: str
    user_id: int


def default_selection(facts: DataFrame) -> Selection:
    """The latest month, the highest-volume pair, 'Returning' and the highest-volume customer."""
    month = facts.select(F.max("year_month")).first()[0]
    pair = (
        facts.groupBy("market_pair")
        .agg(sum0(F.col("usd_volume")).alias("v"))
        .orderBy(F.desc("v"), "market_pair")
        .first()[0]
    )
    user = (
        facts.groupBy("user_id")
        .agg(sum0(F.col("usd_volume")).alias("v"))
        .orderBy(F.desc("v"), "user_id")
        .first()[0]
    )
    return Selection(month, pair, "Returning", int(user))


def downloads(facts: DataFrame, activity: DataFrame, sel: Selection) -> dict[str, DataFrame]:
    """The dashboard's thirteen download tables for `sel`, by download name."""
    month = F.col("year_month") == F.lit(sel.year_month)
    month_trades = facts.where(month)
    all_pair_months = volumes.pair_month_volume(activity)
    pair_months = volumes.pair_share_by_month(all_pair_months).where(
        F.col("market_pair") == F.lit(sel.market_pair)
    )
    comparison_rows = comparison.client_comparison(activity)
    return {
        "customer_activity": activity.orderBy("timestamp_at", "user_id", "market_pair", "usd_volume").select(
            F.when(F.col("status") == "Churned", F.lit("-"))
            .otherwise(export_time_text(F.col("timestamp_at")))
            .alias("timestamp_at"),
            "year_month",
            "user_id",
            "status",
            "market_pair",
            "usd_volume",
        ),
        "month_trades_by_hour": month_trades,
        "month_trades_by_day": month_trades,
        "hourly_volume_share": volumes.hourly_volume_share(volumes.hourly_volume(facts)).where(month),
        "daily_volume_share": volumes.daily_volume_share(volumes.daily_volume(facts)).where(month),
        "month_share_by_pair": volumes.month_share_by_pair(all_pair_months).where(month),
        "pair_count_distribution": volumes.pair_count_distribution(volumes.pairs_per_client(activity)),
        "pair_share_by_month": pair_months,
        "pair_volume_by_month": pair_months,
        "client_share_by_pair": volumes.client_share_by_pair(volumes.client_pair_volume(activity)).where(
            F.col("user_id") == F.lit(sel.user_id)
        ),
        "status_share_by_pair": volumes.status_share_by_pair(volumes.status_pair_volume(activity)).where(
            F.col("status") == F.lit(sel.status)
        ),
        "client_comparison": comparison_rows.where(F.col("user_id") == F.lit(sel.user_id)),
        "month_returning_clients": comparison_rows.where(month & (F.col("status") == F.lit("Returning"))),
    }


def write_tables(a: ExchangeAnalytics, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Trade facts and activity, on which every download rests, from tables written under `out_dir`/_tables.

    The ledger is valued once, into a table of trades.  Facts are these trades
    with their status.  As a customer has one status a month, and the grouping
    below tells Spark so, reports that use no status read the trades alone.
    """
    root = f"{out_dir.rstrip('/')}/_tables"
    a = a.with_trades_at(f"{root}/trades")
    held = a.statuses.where(F.col("status") != "Churned").groupBy("user_id", "year_month")
    facts = trade_facts(a.trades, held.agg(F.max("status").alias("status")))
    customer_activity(facts, a.statuses).write.mode("overwrite").parquet(f"{root}/activity")
    return facts, a.trades.sparkSession.read.parquet(f"{root}/activity")


def write_reports(spark: SparkSession, facts: DataFrame, activity: DataFrame, out_dir: str, sel: Selection) -> DataFrame:
    """Write every download for `sel`; return (download, rows, path) per download."""
    counted = []
    for name, df in downloads(facts, activity, sel).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("header", True).options(**CSV_TEXT).csv(path)
        counted.append((name, df.count(), path))
    return spark.createDataFrame(counted, "download string, rows long, path string")


def write_downloads(
    spark: SparkSession, a: ExchangeAnalytics, out_dir: str, sel: Selection | None = None
) -> DataFrame:
    """Write every download as CSV under `out_dir`; return (download, rows, path) per download.

    Without `sel`, the default selection of the facts is used.

    Trades and activity are computed and written once; every download is
    derived from those two tables.
    """
    facts, activity = write_tables(a, out_dir)
    return write_reports(spark, facts, activity, out_dir, sel or default_selection(facts))
