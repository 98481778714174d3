"""Trading-fee revenue: what the exchange earns from fee legs of trades.

A fee leg is a trade leg whose memo starts with "Trading fee" (any case,
after trimming).  An entry delivered or corrected several times counts once,
with its latest values.  Owners, trades and rates are found as for priced
legs.  A fee leaves the customer's balance, so income is the negated amount
and a refund lowers it; the report sums both per fee currency and month, in
the currency and in USD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions import month_key, round_to_hour, sum0, usd_value
from fxtally.operators.valuation import owned_accounts, traded_pairs

FEE_MEMO = "trading fee"


def fee_legs(ledger: DataFrame, accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Owned trade legs whose memo marks them as trading fees."""
    is_fee = F.lower(F.trim(F.col("description"))).startswith(FEE_MEMO)
    rows = ledger.where(F.col("timestamp_at").isNotNull() & F.col("foreign_id").isNotNull() & is_fee)
    latest = F.max(F.struct("created_at", "timestamp_at", "balance_delta", "currency", "account_id", "foreign_id"))
    entries = rows.groupBy("id").agg(latest.alias("e")).select("id", "e.*").drop("created_at")
    return entries.join(traded_pairs(trades), "foreign_id").join(owned_accounts(accounts), "account_id")


def trading_fee_revenue(
    ledger: DataFrame, accounts: DataFrame, trades: DataFrame, rates_by_hour: DataFrame
) -> DataFrame:
    """Fee legs, paying customers, fee amount and USD fee income per fee currency and month."""
    quotes = rates_by_hour.select("currency", F.col("hour_start").alias("rate_hour"), "rate")
    legs = fee_legs(ledger, accounts, trades).withColumn("rate_hour", round_to_hour(F.col("timestamp_at")))
    valued = legs.join(quotes, ["currency", "rate_hour"], "left").select(
        "currency",
        month_key(F.col("timestamp_at")).alias("year_month"),
        "user_id",
        (-F.nanvl(F.col("balance_delta"), F.lit(None).cast("double"))).alias("amount"),
        (-usd_value(F.col("balance_delta"), F.col("rate"))).alias("usd"),
    )
    return valued.groupBy("currency", "year_month").agg(
        F.count(F.lit(1)).alias("fee_legs"),
        F.countDistinct("user_id").alias("customers"),
        sum0(F.col("amount")).alias("fee_amount"),
        sum0(F.col("usd")).alias("usd_fees"),
        F.count_if(F.col("usd").isNull()).alias("unpriced_legs"),
    )
