"""Declared schemas of the exchange tables and readers for them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TRADES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("counter_currency", T.StringType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("foreign_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("balance_delta", T.DoubleType()),
        T.StructField("timestamp_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("description", T.StringType()),
    ]
)

LEDGER_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("reference_at", T.TimestampType()),
        T.StructField("average_price_per_usd", T.DoubleType()),
    ]
)

SCHEMAS = {
    "accounts": ACCOUNTS,
    "trades": TRADES,
    "ledger_entries": LEDGER,
    "ledger_files": LEDGER_FILES,
    "rates": RATES,
}

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read table `name` from `base_path/name.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ExchangeTables:
    """The four input tables of the trading analytics."""

    accounts: DataFrame
    ledger: DataFrame
    trades: DataFrame
    rates: DataFrame


def load_exchange(spark: SparkSession, base_path: str) -> ExchangeTables:
    """Lazily open accounts, ledger_entries, trades and rates under `base_path`."""
    return ExchangeTables(
        accounts=read_table(spark, base_path, "accounts"),
        ledger=read_table(spark, base_path, "ledger_entries"),
        trades=read_table(spark, base_path, "trades"),
        rates=read_table(spark, base_path, "rates"),
    )
