"""Copies of ledger and accounts that name no customer, yet join like the originals.

Account and customer numbers are encrypted into other 64-bit numbers with a
Feistel network whose round function is a keyed SHA-256.  Equal numbers stay
equal and different ones different, and nobody without the key can undo it or
find a number by trying all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: With what a memo may begin to be kept; the rest of it is dropped.
MEMO_KINDS = ("Bought", "Sold", "Trading fee", "Deposit", "Withdrawal", "Sent to")

_HALF = 0xFFFFFFFF


def sealed(number: Column, key: Column, rounds: int = 10) -> Column:
    """The number that stands for `number` under a secret `key`; null stays null."""
    left, right = F.shiftrightunsigned(number, 32), number.bitwiseAND(F.lit(_HALF))
    state = F.array(left, right)

    def mix(halves: Column, round_: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", key, round_.cast("string"), halves[1].cast("string"), key), 256)
        return F.array(halves[1], halves[0].bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")))

    done = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), state, mix)
    return F.when(number.isNotNull(), F.transform(F.array(done), lambda h: F.shiftleft(h[0], 32).bitwiseOR(h[1]))[0])


def _seal(df: DataFrame, key: Column, *columns: str) -> DataFrame:
    # the key becomes a column first, as it may be a subquery
    return df.withColumn("_key", key).withColumns({c: sealed(F.col(c), F.col("_key")) for c in columns}).drop("_key")


def shareable_ledger(ledger: DataFrame, key: Column) -> DataFrame:
    """The ledger with sealed account numbers and memos cut down to their kind."""
    kind = F.regexp_extract("description", f"^({'|'.join(MEMO_KINDS)})", 1)
    return _seal(ledger, key, "account_id").withColumn("description", F.nullif(kind, F.lit("")))


def shareable_accounts(accounts: DataFrame, key: Column) -> DataFrame:
    """The accounts with sealed numbers, ordered by these so that their place tells nothing either."""
    return _seal(accounts, key, "id", "user_id").orderBy("id")
