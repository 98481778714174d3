"""Streaming versions of the rate table, the ledger de-duplication and the activity counts.

Each job is ``start_*`` (begin or resume the stream over a streaming
DataFrame, with its state under ``state_dir``) plus a reader of the current
result table.  None of them uses a watermark that could drop data: quotes or
ledger rows arriving weeks late still count.  Only the rate table keeps
state in Spark, one row per currency and hour; the other jobs compare or
count what their batches have written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fxtally.functions import hour_start, market_pair, month_key
from fxtally.functions.time import DAY_US, epoch_micros
from fxtally.sources.tables import LEDGER, LEDGER_COLUMNS
from fxtally.streaming.sinks import read_batches, start_batches

RATE_ROWS = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("quotes", T.LongType()),
    ]
)
ACTIVE_ROWS = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("year_month", T.StringType())]
)
TRADE_HOUR_ROWS = T.StructType(
    [
        T.StructField("market_pair", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("foreign_id", T.LongType()),
    ]
)
PASSED_ROWS = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("day", T.LongType()), T.StructField("row_key", T.BinaryType())]
)


def _paths(state_dir: str):
    root = state_dir.rstrip("/")
    return f"{root}/output", f"{root}/checkpoint"


# Hourly rates


def start_hourly_rates(quotes: DataFrame, state_dir: str, **kw) -> StreamingQuery:
    """Keep mean USD quote and quote count per currency and clock hour current.

    An update-mode aggregation: each batch emits the new value of every hour
    it touched, late quotes included.
    """
    price = F.col("average_price_per_usd")
    per_hour = (
        quotes.where(price.isNotNull() & ~F.isnan(price))
        .groupBy("currency", hour_start(F.col("reference_at")).alias("hour_start"))
        .agg(F.avg(price).alias("rate"), F.count(F.lit(1)).alias("quotes"))
    )
    out, ckpt = _paths(state_dir)
    return start_batches(per_hour, out, ckpt, output_mode="update", **kw)


def hourly_rates_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current hourly rate table: the latest emitted value of every hour."""
    out, _ = _paths(state_dir)
    updates = read_batches(spark, out, RATE_ROWS)
    latest = updates.groupBy("currency", "hour_start").agg(
        F.max(F.struct("batch_id", "rate", "quotes")).alias("u")
    )
    return latest.select("currency", "hour_start", "u.rate", "u.quotes")


# Ledger de-duplication


def _day() -> F.Column:
    return F.floor(epoch_micros(F.col("created_at")) / DAY_US)


def _row_key(rows: DataFrame) -> DataFrame:
    """Add month and day (UTC, of created_at) and row_key, a digest of all eight columns.

    NaN equals NaN and -0.0 equals 0.0, as in a whole-row distinct.
    """
    amount = F.col("balance_delta")
    parts = {c: F.col(c).cast("string") for c in LEDGER_COLUMNS}
    parts["balance_delta"] = F.when(F.isnan(amount), "NaN").otherwise((amount + F.lit(0.0)).cast("string"))
    parts |= {c: epoch_micros(F.col(c)).cast("string") for c in ("timestamp_at", "created_at")}
    whole = F.to_json(F.struct(*[v.alias(k) for k, v in parts.items()]))
    return rows.withColumns({"month": month_key(F.col("created_at")), "day": _day(), "row_key": F.unhex(F.md5(whole))})


def start_ledger_dedup(entries: DataFrame, state_dir: str, **kw) -> StreamingQuery:
    """Pass each distinct ledger row on once, however late a repeat or a new row comes.

    Equal rows share their created_at, so a batch is compared with the rows
    that earlier batches passed on for the same days; no row ages out.  A
    month is one folder, which keeps the files few; within it, files of other
    days are left out by their range of days.
    """
    out, ckpt = _paths(state_dir)

    def unseen(batch: DataFrame, batch_id: int) -> DataFrame:
        fresh = _row_key(batch).dropDuplicates(["day", "row_key"])
        # One row per day of the batch: bounded by the length of the history.
        met = batch.select(month_key(F.col("created_at")).alias("month"), _day().alias("day")).distinct().collect()
        months, days = sorted({r["month"] for r in met}), sorted(r["day"] for r in met)
        earlier = (F.col("batch_id") < batch_id) & F.col("month").isin(months) & F.col("day").isin(days)
        passed = read_batches(batch.sparkSession, out, PASSED_ROWS).where(earlier)
        return fresh.join(passed.select("day", "row_key"), ["day", "row_key"], "left_anti")

    return start_batches(entries.select(*LEDGER_COLUMNS), out, ckpt, prepare=unseen, partition_by="month", **kw)


def deduplicated_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every row passed on by the de-duplicating stream."""
    out, _ = _paths(state_dir)
    return read_batches(spark, out, LEDGER).select(*LEDGER_COLUMNS)


# Legs as they arrive


def _posted(entries: DataFrame) -> DataFrame:
    """Ledger rows that can be trade legs."""
    return entries.where(F.col("timestamp_at").isNotNull() & F.col("foreign_id").isNotNull())


def _pairs(trades: DataFrame) -> DataFrame:
    """Trades with a market pair; repeated ones stay, as the results are distinct anyway."""
    pair = market_pair(F.col("base_currency"), F.col("counter_currency"))
    return trades.select(F.col("id").alias("foreign_id"), pair.alias("market_pair")).where("market_pair is not null")


def _owners(accounts: DataFrame) -> DataFrame:
    """Accounts with their owners, likewise."""
    return accounts.where("user_id is not null").select(F.col("id").alias("account_id"), "user_id")


def customer_months(rows: DataFrame, accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Distinct (user_id, year_month) of ledger rows (foreign_id, account_id, year_month).

    Rows are reduced to the months of each account before they meet the
    owners, so a busy account joins as one row a month.
    """
    traded = rows.join(_pairs(trades), "foreign_id", "left_semi").select("account_id", "year_month").distinct()
    return traded.join(_owners(accounts), "account_id").select("user_id", "year_month").distinct()


def trade_hours(rows: DataFrame, accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Distinct (market_pair, hour_start, foreign_id) of ledger rows (foreign_id, account_id, hour_start).

    Trades join last, so rows are already spread by trade when repeats go.
    """
    owned = rows.join(_owners(accounts), "account_id", "left_semi").select("foreign_id", "hour_start")
    return owned.join(_pairs(trades), "foreign_id").select("market_pair", "hour_start", "foreign_id").distinct()


def start_monthly_active_users(
    entries: DataFrame, accounts: DataFrame, trades: DataFrame, state_dir: str, **kw
) -> StreamingQuery:
    """Record the customer-months of each batch; the reader counts them once."""
    months = _posted(entries).select("foreign_id", "account_id", month_key(F.col("timestamp_at")).alias("year_month"))
    out, ckpt = _paths(state_dir)
    return start_batches(months, out, ckpt, prepare=lambda batch, _: customer_months(batch, accounts, trades), **kw)


def monthly_active_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Active customers per month so far."""
    out, _ = _paths(state_dir)
    return (
        read_batches(spark, out, ACTIVE_ROWS)
        .groupBy("year_month")
        .agg(F.countDistinct("user_id").alias("active_users"))
    )


def start_pair_hour_trades(
    entries: DataFrame, accounts: DataFrame, trades: DataFrame, state_dir: str, **kw
) -> StreamingQuery:
    """Record each batch's (pair, clock hour, trade); the reader counts them once."""
    hours = _posted(entries).select("foreign_id", "account_id", hour_start(F.col("timestamp_at")).alias("hour_start"))
    out, ckpt = _paths(state_dir)
    return start_batches(hours, out, ckpt, prepare=lambda batch, _: trade_hours(batch, accounts, trades), **kw)


def pair_hour_trade_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct trades per pair and clock hour so far."""
    out, _ = _paths(state_dir)
    return (
        read_batches(spark, out, TRADE_HOUR_ROWS)
        .groupBy("market_pair", "hour_start")
        .agg(F.countDistinct("foreign_id").alias("trades"))
    )


__all__ = [
    "deduplicated_ledger",
    "hourly_rates_table",
    "monthly_active_counts",
    "pair_hour_trade_counts",
    "start_hourly_rates",
    "start_ledger_dedup",
    "start_monthly_active_users",
    "start_pair_hour_trades",
]
