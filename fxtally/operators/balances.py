"""What customers hold in each currency at the end of every month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions import month_key, shift_month
from fxtally.functions.time import month_range


def current_entries(ledger: DataFrame, *also: Column | str) -> DataFrame:
    """The latest delivery of each ledger entry, so corrections replace and redeliveries don't add.

    The row with the greatest created_at wins; ties go to the greatest
    account_id, currency, amount and posting time, then to the greatest of the
    columns `also`, in that order.
    """
    latest = F.max(F.struct("created_at", "account_id", "currency", "balance_delta", "timestamp_at", *also))
    return ledger.groupBy("id").agg(latest.alias("r")).select("id", "r.*")


def usable_entries(entries: DataFrame) -> DataFrame:
    """Entries with a currency, a posting time and an amount."""
    delta = F.col("balance_delta")
    return entries.where(F.col("currency").isNotNull() & F.col("timestamp_at").isNotNull() & delta.isNotNull() & ~F.isnan(delta))


def account_customers(accounts: DataFrame) -> DataFrame:
    """Every customer of an account once: (account_id, user_id)."""
    return accounts.where("user_id is not null").select(F.col("id").alias("account_id"), "user_id").distinct()


def every_month(rows: DataFrame, last: Column, *keys: str) -> DataFrame:
    """Repeat each monthly row until the month before the next row of its keys, or until `last`."""
    following = F.lead("year_month").over(Window.partitionBy(*keys).orderBy("year_month"))
    held = rows.withColumn("_until", F.coalesce(shift_month(following, -1), last)).where(F.col("year_month") <= last)
    months = month_range(F.col("year_month"), F.least("_until", last))
    return held.withColumn("_month", F.explode(months)).withColumn("year_month", F.date_format("_month", "yyyy-MM")).drop("_until", "_month")


def customer_month_balances(ledger: DataFrame, accounts: DataFrame, rates_by_hour: DataFrame) -> DataFrame:
    """Balance per customer, currency and month, and its USD value at the month's last rate.

    Months run from the customer's first entry in the currency to the last
    month with an entry of any customer.  An account with several owners
    counts for each of them.  Entries are summed per account and month before
    they meet the owners, so a busy account joins as one row a month.
    """
    entries = usable_entries(current_entries(ledger))
    monthly = entries.groupBy("account_id", "currency", month_key(F.col("timestamp_at")).alias("year_month")).agg(F.sum("balance_delta").alias("change"))
    changes = monthly.join(account_customers(accounts), "account_id").groupBy("user_id", "currency", "year_month").agg(F.sum("change").alias("change"))
    last = changes.select(F.max("year_month")).scalar()
    so_far = Window.partitionBy("user_id", "currency").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    balances = every_month(changes.withColumn("balance", F.round(F.sum("change").over(so_far), 8)).drop("change"), last, "user_id", "currency")
    closing = rates_by_hour.groupBy("currency", month_key(F.col("hour_start")).alias("year_month")).agg(F.max_by("rate", "hour_start").alias("rate"))
    return balances.join(every_month(closing, last, "currency"), ["currency", "year_month"], "left").select(
        "user_id", "currency", "year_month", "balance", (F.col("balance") * F.col("rate")).alias("usd_value")
    )
