"""Data-quality audits of the ledger, the accounts, the trades and the rates.

Counts are computed as aggregates first and joined after: ledger rows are
counted per account or trade id (partial aggregation absorbs a hot account
such as the market maker's) and only those counts meet the other
tables.  Each audit returns one row per check, zero counts included, and
``enforce_limits`` turns an audit into a warning or a failure.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions import finite, month_key, ratio, round_to_hour, sum0, usd_value
from fxtally.functions.time import DAY_US, HOUR_US, epoch_micros, utc_date
from fxtally.operators.valuation import owned_accounts

log = logging.getLogger(__name__)

LEDGER_CHECKS = [
    "rows",
    "repeated_rows",
    "ids_with_variants",
    "null_account",
    "unknown_account",
    "ownerless",
    "null_currency",
    "null_time",
    "bad_amount",
    "non_trade",
    "late",
]


def distinct_ledger(ledger: DataFrame) -> DataFrame:
    """Whole-row distinct ledger rows, with the memo replaced by its MD5 digest.

    Equality is over all eight columns; only the 16-byte digest of the
    free text is shuffled instead of the text itself.  Rows are spread by id
    before they are compared, so no task holds more than its share of them.
    """
    cols = [c for c in ledger.columns if c != "description"]
    return ledger.select(
        *cols, F.unhex(F.md5(F.col("description"))).alias("description_digest")
    ).repartition("id").distinct()


def _check_rows(one_row: DataFrame, checks: list[str], prefix=()) -> DataFrame:
    fields = ", ".join(f"'{c}', `{c}`" for c in checks)
    rows = one_row.selectExpr(*prefix, f"stack({len(checks)}, {fields}) AS (check, entries)")
    return rows.withColumn("entries", F.col("entries").cast("long"))


def ledger_quality_audit(ledger: DataFrame, accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Counts of the ledger problems that change the analytics, over distinct rows.

    rows and repeated_rows count raw rows; every other check counts distinct
    rows.  Columns: check, entries.
    """
    raw_rows = ledger.select(F.count(F.lit(1))).scalar()
    d = distinct_ledger(ledger)
    amount = F.col("balance_delta")
    ts, created = F.col("timestamp_at"), F.col("created_at")
    row_checks = d.agg(
        raw_rows.alias("rows"),
        (raw_rows - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(F.col("account_id").isNull()).alias("null_account"),
        F.count_if(F.col("currency").isNull()).alias("null_currency"),
        F.count_if(ts.isNull()).alias("null_time"),
        F.count_if(amount.isNull() | F.isnan(amount)).alias("bad_amount"),
        F.count_if(F.col("foreign_id").isNull()).alias("null_trade"),
        F.count_if(month_key(created) > month_key(ts)).alias("late"),
    )
    variants = (
        d.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") >= 2).alias("ids_with_variants"))
    )
    owners = accounts.groupBy(F.col("id").alias("account_id")).agg(
        F.max(F.col("user_id").isNotNull()).alias("has_owner")
    )
    per_account = (
        d.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(owners, "account_id", "left")
        .agg(
            F.coalesce(F.sum(F.when(F.col("has_owner").isNull(), F.col("n"))), F.lit(0)).alias(
                "unknown_account"
            ),
            F.coalesce(F.sum(F.when(~F.col("has_owner"), F.col("n"))), F.lit(0)).alias("ownerless"),
        )
    )
    trade_ids = trades.select(F.col("id").alias("foreign_id")).distinct()
    unmatched_trades = (
        d.where(F.col("foreign_id").isNotNull())
        .groupBy("foreign_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(trade_ids, "foreign_id", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unmatched"))
    )
    first = _check_rows(
        row_checks,
        ["rows", "repeated_rows", "null_account", "null_currency", "null_time", "bad_amount", "late"],
    )
    non_trade = row_checks.select(
        F.lit("non_trade").alias("check"),
        (F.col("null_trade") + unmatched_trades.select("unmatched").scalar())
        .cast("long")
        .alias("entries"),
    )
    parts = [
        first,
        _check_rows(variants, ["ids_with_variants"]),
        _check_rows(per_account, ["unknown_account", "ownerless"]),
        non_trade,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_table_audit(accounts: DataFrame, trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Counts of the problems in accounts, trades and rates that change joins and valuation.

    Columns: table_name, check, entries.
    """
    acc = accounts.distinct()
    acc_raw = accounts.select(F.count(F.lit(1))).scalar()
    conflicts = (
        accounts.where(F.col("user_id").isNotNull())
        .groupBy("id")
        .agg(F.countDistinct("user_id").alias("owners"))
        .agg(F.count_if(F.col("owners") >= 2).alias("owner_conflicts"))
    )
    acc_rows = acc.agg(
        acc_raw.alias("rows"),
        (acc_raw - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_owner"),
        conflicts.select("owner_conflicts").scalar().alias("owner_conflicts"),
    )

    tr = trades.distinct()
    tr_raw = trades.select(F.count(F.lit(1))).scalar()
    base, counter = F.col("base_currency"), F.col("counter_currency")

    def odd(code):
        return code.isNotNull() & code.rlike("[^A-Z]")

    variants = (
        tr.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") >= 2).alias("ids_with_variants"))
    )
    tr_rows = tr.agg(
        tr_raw.alias("rows"),
        (tr_raw - F.count(F.lit(1))).alias("repeated_rows"),
        variants.select("ids_with_variants").scalar().alias("ids_with_variants"),
        F.count_if(base.isNull() | counter.isNull()).alias("null_code"),
        F.count_if(odd(base) | odd(counter)).alias("odd_code"),
    )

    price = F.col("average_price_per_usd")
    codes = trades.select(F.explode(F.array(base, counter)).alias("currency")).where(
        F.col("currency").isNotNull()
    ).distinct()
    untraded = rates.join(codes, "currency", "left_anti").select(F.count(F.lit(1))).scalar()
    distinct_rates = rates.distinct().select(F.count(F.lit(1))).scalar()
    rate_rows = rates.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - distinct_rates).alias("repeated_rows"),
        F.count_if(price.isNull() | F.isnan(price) | (price <= 0)).alias("bad_price"),
        untraded.alias("untraded_currency"),
    )
    return (
        _check_rows(acc_rows, ["rows", "repeated_rows", "owner_conflicts", "null_owner"], ["'accounts' AS table_name"])
        .unionByName(
            _check_rows(
                tr_rows,
                ["rows", "repeated_rows", "ids_with_variants", "null_code", "odd_code"],
                ["'trades' AS table_name"],
            )
        )
        .unionByName(
            _check_rows(
                rate_rows,
                ["rows", "repeated_rows", "bad_price", "untraded_currency"],
                ["'rates' AS table_name"],
            )
        )
    )


# Problems that silently change the reports: warn from the first row on.
LEDGER_LIMITS = {"unknown_account": 0, "null_time": 0, "bad_amount": 0}
REFERENCE_LIMITS = {"accounts.owner_conflicts": 0, "trades.ids_with_variants": 0}


def enforce_limits(audit: DataFrame, limits: dict[str, int], fail: bool = False) -> list[str]:
    """Compare audit counts with configured limits; warn, or raise when `fail` is set.

    `limits` maps a check name (or 'table_name.check') to the highest
    acceptable count.  Returns the messages of the checks over their limit.
    An audit has one row per check, so collecting it is bounded.
    """
    has_table = "table_name" in audit.columns
    problems = []
    for row in audit.collect():
        names = [row["check"]]
        if has_table:
            names.insert(0, f"{row['table_name']}.{row['check']}")
        for name in names:
            if name in limits and row["entries"] > limits[name]:
                problems.append(f"{name}: {row['entries']} exceeds limit {limits[name]}")
                break
    for message in problems:
        log.warning("data quality: %s", message)
    if problems and fail:
        raise ValueError("data quality limits exceeded: " + "; ".join(problems))
    return problems


def account_owner_conflicts(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Account ids with two or more owners, and how many distinct ledger rows each multiplies.

    Ledger rows are counted per account before they meet the conflicts, so a
    busy account joins as one row.
    """
    conflicts = (
        accounts.where(F.col("user_id").isNotNull())
        .groupBy("id")
        .agg(
            F.countDistinct("user_id").alias("owners"),
            F.min("user_id").alias("first_user"),
            F.max("user_id").alias("last_user"),
        )
        .where(F.col("owners") >= 2)
    )
    per_account = (
        distinct_ledger(ledger)
        .groupBy(F.col("account_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
    )
    return conflicts.join(per_account, "id", "left").select(
        "id",
        "owners",
        "first_user",
        "last_user",
        F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("long").alias("ledger_rows"),
    )


def trade_leg_shape_audit(legs: DataFrame, trades: DataFrame) -> DataFrame:
    """Trades by number of legs and of distinct owners; trades without legs count as (0, 0)."""
    shaped = legs.groupBy("foreign_id").agg(
        F.count(F.lit(1)).alias("legs"), F.countDistinct("user_id").alias("owners")
    )
    legless = (
        trades.select(F.col("id").alias("foreign_id"))
        .distinct()
        .join(legs.select("foreign_id"), "foreign_id", "left_anti")
        .select("foreign_id", F.lit(0).cast("long").alias("legs"), F.lit(0).cast("long").alias("owners"))
    )
    return (
        shaped.unionByName(legless)
        .groupBy("legs", "owners")
        .agg(F.count(F.lit(1)).alias("trades"))
    )


def unpriced_leg_audit(priced: DataFrame) -> DataFrame:
    """Legs without a USD value per leg currency and month (NULL currency is a group)."""
    counted = priced.groupBy("currency", "year_month").agg(
        F.count(F.lit(1)).alias("legs"), F.count_if(F.col("usd_volume").isNull()).alias("unpriced")
    )
    return counted.select(
        "currency", "year_month", "legs", "unpriced", ratio(F.col("unpriced"), F.col("legs")).alias("unpriced_share")
    )


def rate_coverage_gaps(rates_by_hour: DataFrame) -> DataFrame:
    """Runs of consecutive clock hours without a usable quote, per currency.

    A ``lead`` over each currency's quoted hours finds every hole directly,
    so no hour grid is generated.
    """
    nxt = F.lead("hour_start").over(Window.partitionBy("currency").orderBy("hour_start"))
    hours = rates_by_hour.select(
        "currency",
        epoch_micros(F.col("hour_start")).alias("h"),
        epoch_micros(nxt).alias("next_h"),
    )
    gap = (F.col("next_h") - F.col("h")) / F.lit(HOUR_US) - 1
    return hours.where(F.col("next_h") - F.col("h") > F.lit(HOUR_US)).select(
        "currency",
        F.timestamp_micros(F.col("h") + F.lit(HOUR_US)).alias("gap_start"),
        F.timestamp_micros(F.col("next_h") - F.lit(HOUR_US)).alias("gap_end"),
        gap.cast("long").alias("hours"),
    )


def currency_month_flow(ledger: DataFrame) -> DataFrame:
    """Entries, inflow, outflow and net change per ledger currency and UTC month."""
    d = distinct_ledger(ledger).where(
        F.col("currency").isNotNull() & F.col("timestamp_at").isNotNull()
    )
    amount = finite(F.col("balance_delta"))
    flows = d.groupBy("currency", month_key(F.col("timestamp_at")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("entries"),
        sum0(F.when(amount > 0, amount)).alias("inflow"),
        sum0(F.when(amount < 0, amount)).alias("outflow"),
    )
    return flows.select(
        "currency", "year_month", "entries", "inflow", "outflow", (F.col("inflow") + F.col("outflow")).alias("net_amount")
    )


def non_trade_flows(
    ledger: DataFrame, accounts: DataFrame, trades: DataFrame, rates_by_hour: DataFrame
) -> DataFrame:
    """Customers' deposits and withdrawals per currency, month and direction, valued in USD."""
    amount = F.col("balance_delta")
    entries = distinct_ledger(ledger).where(
        F.col("timestamp_at").isNotNull() & amount.isNotNull() & ~F.isnan(amount) & (amount != 0)
    )
    trade_ids = trades.select(F.col("id").alias("foreign_id")).distinct()
    owned = entries.join(owned_accounts(accounts), "account_id").join(
        trade_ids, "foreign_id", "left_anti"
    )
    quotes = rates_by_hour.select("currency", F.col("hour_start").alias("rate_hour"), "rate")
    valued = (
        owned.withColumn("rate_hour", round_to_hour(F.col("timestamp_at")))
        .join(quotes, ["currency", "rate_hour"], "left")
        .select(
            "currency",
            month_key(F.col("timestamp_at")).alias("year_month"),
            F.when(amount > 0, F.lit("in")).otherwise(F.lit("out")).alias("direction"),
            "user_id",
            F.abs(amount).alias("amount"),
            F.abs(usd_value(amount, F.col("rate"))).alias("usd_amount"),
        )
    )
    return valued.groupBy("currency", "year_month", "direction").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("user_id").alias("customers"),
        F.sum("amount").alias("amount"),
        sum0(F.col("usd_amount")).alias("usd_amount"),
        F.count_if(F.col("usd_amount").isNull()).alias("unpriced"),
    )


def late_leg_audit(ledger: DataFrame) -> DataFrame:
    """Entries per posting month that reached the table after the month closed, and the longest delay."""
    ts = F.col("timestamp_at")
    d = distinct_ledger(ledger).where(ts.isNotNull())
    next_month_us = F.unix_date(F.add_months(F.trunc(utc_date(ts), "month"), 1)).cast("long") * F.lit(DAY_US)
    created_us = epoch_micros(F.col("created_at"))
    delay_us = created_us - epoch_micros(ts)
    per_month = d.groupBy(month_key(ts).alias("year_month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(created_us >= next_month_us).alias("late_entries"),
        F.max(delay_us).alias("max_delay_us"),
    )
    us = F.col("max_delay_us")
    return per_month.select(
        "year_month",
        "entries",
        "late_entries",
        ((us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )
