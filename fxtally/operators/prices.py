"""Prices at which market pairs traded, taken from the trades' own amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions import finite
from fxtally.functions.time import utc_date


def trade_prices(legs: DataFrame) -> DataFrame:
    """The price of each trade in units of its counter currency for one unit of its base currency.

    A trade's amount in a currency is the largest absolute amount of its legs
    in exactly that currency, fees left out.  Pair and time are those of its
    earliest leg.  Trades without both amounts are left out.
    Columns: foreign_id, timestamp_at, market_pair, base_amount, price.

    Both groupings use the ledger's partitioning by trade.
    """
    amount = F.when(~F.col("fee"), F.abs(finite(F.col("balance_delta"))))
    first = F.min(F.struct("timestamp_at", "user_id", "market_pair"))
    per_currency = legs.groupBy("foreign_id", "currency").agg(F.max(amount).alias("amount"), first.alias("first_leg"))
    known = F.when(F.col("currency").isNotNull() & (F.col("amount") > 0), F.struct("currency", "amount"))
    per_trade = per_currency.groupBy("foreign_id").agg(
        F.map_from_entries(F.collect_list(known)).alias("amounts"), F.min("first_leg").alias("first_leg")
    )
    pair = F.col("market_pair")
    slash = F.instr(pair, "/")
    return (
        per_trade.select("foreign_id", "first_leg.timestamp_at", "first_leg.market_pair", "amounts")
        .withColumns(
            {
                "base_amount": F.try_element_at("amounts", F.substring(pair, F.lit(1), slash - 1)),
                "counter_amount": F.try_element_at("amounts", F.substring(pair, slash + 1, F.length(pair))),
            }
        )
        .where(F.col("base_amount").isNotNull() & F.col("counter_amount").isNotNull())
        .select("foreign_id", "timestamp_at", "market_pair", "base_amount", (F.col("counter_amount") / F.col("base_amount")).alias("price"))
    )


def pair_daily_candles(prices: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price, base volume and trades per pair and UTC day."""
    at = F.struct("timestamp_at", "foreign_id", "price")
    return (
        prices.groupBy("market_pair", utc_date(F.col("timestamp_at")).alias("day"))
        .agg(
            F.min(at).alias("first"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(at).alias("last"),
            F.sum("base_amount").alias("base_volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select(
            "market_pair", "day", F.col("first.price").alias("open_price"), "high_price", "low_price",
            F.col("last.price").alias("close_price"), "base_volume", "trades",
        )
    )
