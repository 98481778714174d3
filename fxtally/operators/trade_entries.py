"""What each customer paid and received in a trade: the current ledger entries of trades with their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.operators.balances import account_customers, current_entries, usable_entries
from fxtally.operators.valuation import FEE_MEMO, traded_pairs


def trade_entries(ledger: DataFrame, accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Current entries of trades with a market pair, one row per entry and customer of its account.

    Columns: foreign_id, user_id, currency, balance_delta, timestamp_at, fee.
    Among deliveries of an entry that are equal up to their trade, the greater
    memo counts; of it only its place before, at or after that of a fee is
    carried along.  Trades join last, so the entries of a trade end up together.
    """
    start = F.substring("description", 1, len(FEE_MEMO))
    memo = F.when(start < FEE_MEMO, -1).when(start == FEE_MEMO, 0).when(start > FEE_MEMO, 1).cast("byte").alias("memo")
    owned = usable_entries(current_entries(ledger, "foreign_id", memo)).join(account_customers(accounts), "account_id")
    # an inner join, as a semi-join would be moved before the owners' one
    return owned.join(traded_pairs(trades).select("foreign_id").distinct(), "foreign_id").select(
        "foreign_id", "user_id", "currency", "balance_delta", "timestamp_at", F.coalesce(F.col("memo") == 0, F.lit(False)).alias("fee")
    )
