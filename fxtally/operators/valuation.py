"""Trade legs, their USD value at hourly rates, and one fact row per trade.

Plan shape, chosen for a ledger far larger than every other table:

* Owners join first, so rows of accounts without one never travel further.
  The planner broadcasts the owners where they are small; otherwise this is
  the only other shuffle of ledger size.
* The ledger is then shuffled on ``foreign_id``.  That one exchange, and the
  one sort behind it, serve the whole-row de-duplication (``foreign_id`` is
  the first of the compared columns) and the join to trades; the exchange
  also serves the collapse to one row per trade.
* Free-text ``description`` takes part in de-duplication only through its
  128-bit MD5 digest, so the long memo text never crosses the network.
* Hourly rates are an aggregate of a table whose size is set by the number
  of currencies and hours, not by trading volume.  They are broadcast as one
  row per currency and day, so legs keep their partitions when valued and
  the collapse to trades needs no further shuffle.
* The collapse to trades is one ``groupBy('foreign_id')`` with partial
  aggregation: the mean of absolute leg values, and the earliest leg picked
  with ``min(struct(...))``.  The struct holds text, so Spark aggregates by
  sorting each task's legs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.functions import (
    day_of_month,
    finite,
    hour_of_day,
    hour_start,
    market_pair,
    month_key,
    round_to_hour,
    usd_value,
)
from fxtally.functions.time import DAY_US, HOUR_US, epoch_micros
from fxtally.operators.repeats import without_repeats

# How the memo of a trading fee begins.
FEE_MEMO = "Trading fee"

LEG_COLUMNS = [
    "foreign_id",
    "user_id",
    "timestamp_at",
    "year_month",
    "day",
    "hour",
    "market_pair",
    "status",
    "usd_volume",
]

FACT_COLUMNS = [
    "foreign_id",
    "timestamp_at",
    "year_month",
    "day",
    "hour",
    "user_id",
    "status",
    "market_pair",
    "usd_volume",
]


def hourly_rates(rates: DataFrame) -> DataFrame:
    """Mean USD quote per currency and UTC clock hour.

    Usable quotes have a non-NULL, non-NaN price (zero counts).  Repeated
    quote rows each count; quotes out of time order count like any other.
    Columns: currency, hour_start, rate, quotes.
    """
    price = F.col("average_price_per_usd")
    usable = rates.where(price.isNotNull() & ~F.isnan(price))
    return usable.groupBy(
        "currency", hour_start(F.col("reference_at")).alias("hour_start")
    ).agg(F.avg(price).alias("rate"), F.count(F.lit(1)).alias("quotes"))


def owned_accounts(accounts: DataFrame) -> DataFrame:
    """Distinct account rows that have an owner, as (account_id, user_id).

    Rows are de-duplicated on all their columns first, so an id listed with
    two owners (or twice with different details) matches a ledger row twice.
    """
    return (
        accounts.where(F.col("user_id").isNotNull())
        .repartition("id")
        .distinct()
        .select(F.col("id").alias("account_id"), "user_id")
    )


def account_owners(accounts: DataFrame) -> DataFrame:
    """All owners of each account as one array: (account_id, owners).

    An owner stands in it as often as `owned_accounts` lists them.
    """
    return owned_accounts(accounts).groupBy("account_id").agg(F.sort_array(F.collect_list("user_id")).alias("owners"))


def traded_pairs(trades: DataFrame) -> DataFrame:
    """Distinct trade rows with a market pair, as (foreign_id, market_pair).

    The pair is BASE/COUNTER with codes as stored; a NULL code drops the trade.
    """
    pair = market_pair(F.col("base_currency"), F.col("counter_currency"))
    return (
        trades.repartition("id")
        .distinct()
        .select(F.col("id").alias("foreign_id"), pair.alias("market_pair"))
        .where(F.col("market_pair").isNotNull())
    )


def distinct_trade_entries(accounts: DataFrame, ledger: DataFrame, many_accounts: bool = False) -> DataFrame:
    """Whole-row distinct ledger entries that can be trade legs, with their account's owners.

    Keeps rows with a posting time, a trade id and an owned account.  Rows
    equal in every column collapse; rows differing in any column
    (``created_at`` or the memo included) both survive.  The result is
    hash-partitioned and sorted on ``foreign_id`` for the trade join.

    With `many_accounts`, too many to broadcast, entries find their owners in
    a hash table of each task's accounts.  They need no sort for it, which would
    hold all entries of a busy account in one task.
    """
    owners = account_owners(accounts)
    keyed = ledger.where(
        F.col("timestamp_at").isNotNull() & F.col("foreign_id").isNotNull()
    ).select(
        "id",
        "account_id",
        "foreign_id",
        "currency",
        "balance_delta",
        "timestamp_at",
        "created_at",
        F.unhex(F.md5(F.col("description"))).alias("description_digest"),
        F.coalesce(F.col("description").startswith(FEE_MEMO), F.lit(False)).alias("fee"),
    )
    owned = keyed.join(owners.hint("shuffle_hash") if many_accounts else owners, "account_id")
    return without_repeats(owned, "foreign_id")


def trade_legs(accounts: DataFrame, ledger: DataFrame, trades: DataFrame, many_accounts: bool = False) -> DataFrame:
    """Unpriced trade legs: owned, distinct ledger rows of trades with a pair.

    Columns: foreign_id, account_id, user_id, currency, balance_delta,
    timestamp_at, created_at, fee (whether the leg is a trading fee),
    year_month, day, hour, market_pair.  Calendar fields come from the
    unrounded UTC posting time.

    Every leg has a month, and the column says so.  Otherwise joins on it would
    filter the ledger for null months, and a report that uses the legs several
    times would shuffle the ledger anew for each filter.
    """
    entries = distinct_trade_entries(accounts, ledger, many_accounts)
    known = lambda month: F.coalesce(month, F.lit(""))
    legs = entries.join(traded_pairs(trades), "foreign_id").withColumn("user_id", F.explode("owners"))
    ts = F.col("timestamp_at")
    return legs.select(
        "foreign_id",
        "account_id",
        "user_id",
        "currency",
        "balance_delta",
        "timestamp_at",
        "created_at",
        "fee",
        known(month_key(ts)).alias("year_month"),
        day_of_month(ts).alias("day"),
        hour_of_day(ts).alias("hour"),
        "market_pair",
    )


def at_hourly_rate(rows: DataFrame, rates_by_hour: DataFrame) -> DataFrame:
    """Add `rate`, that of the row's currency for the clock hour nearest to timestamp_at, or NULL.

    The rows stay where they are: a day's rates of a currency travel to them
    as one map from hour to rate.
    """
    hour, ts = F.col("hour_start"), F.col("timestamp_at")
    day = lambda micros: F.floor(micros / DAY_US)
    days = (
        rates_by_hour.where(hour.isNotNull())
        .groupBy("currency", day(epoch_micros(hour)).alias("rate_day"))
        .agg(F.map_from_entries(F.collect_list(F.struct("hour_start", "rate"))).alias("day_rates"))
    )
    # half past eleven at night already rounds to the next day, as midnight is an even hour
    timed = rows.withColumn("rate_day", day(epoch_micros(ts) + HOUR_US // 2))
    valued = timed.join(F.broadcast(days), ["currency", "rate_day"], "left")
    return valued.withColumn("rate", F.try_element_at("day_rates", round_to_hour(ts))).drop("rate_day", "day_rates")


def price_legs(legs: DataFrame, rates_by_hour: DataFrame) -> DataFrame:
    """Add the USD value of each leg at its currency's rate for the nearest hour.

    The rate is an exact match on currency and rounded hour; a leg without a
    quote in that hour keeps a NULL value (no earlier rate is carried
    forward).  usd_volume = balance_delta * rate, NULL if either is NULL/NaN.
    """
    return at_hourly_rate(legs, rates_by_hour).withColumn("usd_volume", usd_value(F.col("balance_delta"), F.col("rate")))


def attach_status(df: DataFrame, statuses: DataFrame) -> DataFrame:
    """Label rows with their customer-month status ('Unknown' outside the window)."""
    labels = statuses.where(F.col("status") != "Churned").select(
        "user_id", "year_month", "status"
    )
    return df.join(labels, ["user_id", "year_month"], "left").withColumn(
        "status", F.coalesce(F.col("status"), F.lit("Unknown"))
    )


def labelled_legs(priced: DataFrame, statuses: DataFrame) -> DataFrame:
    """Priced legs with their status, in the published leg schema."""
    return attach_status(priced, statuses).select(*LEG_COLUMNS)


def collapse_trades(priced: DataFrame, *also: str, **more: Column) -> DataFrame:
    """One row per trade (and value of the columns `also`) from its priced legs, before status labelling.

    usd_volume is the mean of the legs' absolute non-NULL values (NULL if
    none), not their sum.  Owner, time and pair come from the earliest leg;
    ties go to the smaller user_id, then the smaller pair.  Repeated legs
    count as often as they occur.  `more` are further aggregates of the legs,
    by the name of their column.
    """
    per_trade = priced.groupBy("foreign_id", *also).agg(
        F.avg(F.abs(finite(F.col("usd_volume")))).alias("usd_volume"),
        F.min(F.struct("timestamp_at", "user_id", "market_pair")).alias("first_leg"),
        *[value.alias(name) for name, value in more.items()],
    )
    ts = F.col("timestamp_at")
    return per_trade.select(
        "foreign_id",
        *also,
        F.col("first_leg.timestamp_at").alias("timestamp_at"),
        F.col("first_leg.user_id").alias("user_id"),
        F.col("first_leg.market_pair").alias("market_pair"),
        "usd_volume",
        *more,
    ).select(
        "foreign_id",
        *also,
        "timestamp_at",
        month_key(ts).alias("year_month"),
        day_of_month(ts).alias("day"),
        hour_of_day(ts).alias("hour"),
        "user_id",
        "market_pair",
        "usd_volume",
        *more,
    )


def trade_facts(trades: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per collapsed trade with its volume and its earliest leg's owner, time, pair and status."""
    return attach_status(trades, statuses).select(*FACT_COLUMNS)
