"""Month-by-month jobs that keep their results and resume after a stop.

``StatusRollForward`` builds each month's lifecycle statuses from the
previous month's per-customer state and the month's active customers.
``ActivityRefresh`` maintains the customer-activity table per month while
ledger rows arrive, recomputing the months that late rows change.

Both loop over months on the driver, one distributed Spark job per month;
every month reads the previous month's state from a written table, so no
lineage grows across months, and a finished month is recorded only after
its tables are complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxtally.functions import month_key, shift_month
from fxtally.functions.time import epoch_micros
from fxtally.operators.lifecycle import ACTIVITY_COLUMNS, customer_activity, lifecycle_detail
from fxtally.operators.valuation import attach_status, collapse_trades, trade_legs
from fxtally.plans.analytics import ExchangeAnalytics
from fxtally.plans.progress import Progress
from fxtally.sources.tables import ExchangeTables

STATE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_month", T.StringType()),
        T.StructField("last_active_month", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
ROLLED = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_active_month", T.StringType()),
        T.StructField("year_month", T.StringType()),
    ]
)
ACTIVE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("legs", T.LongType()),
        T.StructField("year_month", T.StringType()),
    ]
)
ACTIVITY = T.StructType(
    [
        T.StructField("timestamp_at", T.TimestampType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("market_pair", T.StringType()),
        T.StructField("usd_volume", T.DoubleType()),
        T.StructField("year_month", T.StringType()),
    ]
)

# Trades before they are labelled with a status.
TRADES = T.StructType([f for f in ACTIVITY.fields if f.name != "status"])
STATUSES = T.StructType([f for f in ROLLED.fields if f.name != "last_active_month"])

# Earliest changed month when new rows change no month (they have no posting time).
NOTHING_CHANGED = "9999-99"


class Interrupted(RuntimeError):
    """Raised when a run is told to stop early (``stop_after``); a rerun resumes it."""


def _months(df: DataFrame) -> list[str]:
    # One row per month: bounded by the length of the history, not by the data.
    return [r[0] for r in df.select("year_month").distinct().orderBy("year_month").collect()]


def _calendar(months: list[str]) -> list[str]:
    """Every month from the first to the last of `months`."""
    if not months:
        return []
    y, m = map(int, months[0].split("-"))
    out = []
    while True:
        key = f"{y:04d}-{m:02d}"
        out.append(key)
        if key >= months[-1]:
            return out
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)


def _fingerprints(active: DataFrame) -> dict[str, list[int]]:
    rows = active.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("user_id")).alias("h")
    )
    return {r["year_month"]: [int(r["n"]), int(r["h"] or 0)] for r in rows.collect()}


def _row_prints(df: DataFrame, key: Column) -> dict[str, list[int]]:
    rows = df.groupBy(key.alias("k")).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*df.columns)).alias("h"))
    return {r["k"]: [r["n"], r["h"]] for r in rows.collect()}


class StatusRollForward:
    """Lifecycle statuses rolled forward one month at a time from per-customer state.

    State after month m holds, for every customer seen so far, their first
    and latest active month and their status in m (NULL when they have
    none), written as one table per month.  Month m's rows are its active customers
    (Returning, New or Reactivated) and the customers active in m-1 but not
    in m (Churned), each with the latest month up to m in which they were
    active.  A month is redone, with every later month, when its set of
    active customers changes (late ledger rows) or the window's first month
    moves.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.progress = Progress(spark, f"{self.root}/progress.json")

    def _state_path(self, month: str) -> str:
        return f"{self.root}/state/year_month={month}"

    def run(self, active: DataFrame, stop_after: int | None = None) -> None:
        """Process every month of `active` (user_id, year_month) not yet final."""
        snapshot = f"{self.root}/active"
        active.select("user_id", "year_month").distinct().write.mode("overwrite").partitionBy(
            "year_month"
        ).parquet(snapshot)
        stored = self.spark.read.schema("user_id long, year_month string").parquet(snapshot)
        months = _calendar(_months(stored))
        if not months:
            return
        prints = _fingerprints(stored)
        prints = {m: prints.get(m, [0, 0]) for m in months}
        doc = self.progress.read()
        done = doc.get("months", {})
        if doc.get("first_month") != months[0]:
            done = {}
        start = 0
        while start < len(months) and done.get(months[start]) == prints[months[start]]:
            start += 1
        done = {m: done[m] for m in months[:start]}
        if start < len(months):
            # months about to be written again are no longer finished
            self.progress.write({"first_month": months[0], "months": done})
        processed = 0
        for i in range(start, len(months)):
            m = months[i]
            self._roll(stored, m, months[0], months[i - 1] if i > 0 else None)
            done[m] = prints[m]
            self.progress.write({"first_month": months[0], "months": done})
            processed += 1
            if stop_after is not None and processed >= stop_after and i + 1 < len(months):
                raise Interrupted(f"stopped after {m}")

    def _roll(self, active: DataFrame, month: str, first_month: str, prev_month: str | None) -> None:
        now = active.where(F.col("year_month") == month).select("user_id", F.lit(True).alias("is_active"))
        if prev_month is None:
            prev = self.spark.createDataFrame([], STATE)
        else:
            prev = self.spark.read.schema(STATE).parquet(self._state_path(prev_month))
        joined = now.join(prev, "user_id", "full_outer")
        is_active = F.coalesce(F.col("is_active"), F.lit(False))
        last = F.col("last_active_month")
        before = shift_month(F.lit(month), -1)
        status = (
            F.when(is_active & ((F.lit(month) == F.lit(first_month)) | (last == before)), F.lit("Returning"))
            .when(is_active & last.isNull(), F.lit("New"))
            .when(is_active, F.lit("Reactivated"))
            .when(last == before, F.lit("Churned"))
        )
        latest = F.when(is_active, F.lit(month)).otherwise(last)
        joined.select(
            "user_id",
            F.coalesce(F.col("first_month"), F.lit(month)).alias("first_month"),
            latest.alias("last_active_month"),
            status.alias("status"),
        ).write.mode("overwrite").parquet(self._state_path(month))

    def table(self) -> DataFrame:
        """Rows of every finished month: the customers with a status in it."""
        done = sorted(self.progress.read().get("months", {}))
        if not done:
            return self.spark.createDataFrame([], ROLLED).select("user_id", "year_month", "status", "last_active_month")
        rows = self.spark.read.schema(ROLLED).option("basePath", f"{self.root}/state").parquet(
            *[self._state_path(m) for m in done]
        )
        return rows.where(F.col("status").isNotNull()).select("user_id", "year_month", "status", "last_active_month")


class ActivityRefresh:
    """The customer-activity table kept per month while ledger rows arrive.

    Ledger rows are taken in created_at order up to a high-water mark.  A
    run finds the earliest month that rows newer than the last mark can
    change (their own posting month, or the month of an earlier leg of the
    same trade) and rebuilds that month and every later one:

    * the first run computes everything;
    * a later run values only ledger rows posted in or after that month (a
      filter Parquet can prune on), takes the monthly active customers of
      earlier months from its own state, and recomputes statuses from that
      small table; trades with a leg before the month belong to an earlier
      month and are left out through a semi-join on their ids.

    A run reads the ledger once for all changed months and writes their
    trades and statuses by month in its own folder.  From these it computes
    the months in order, and records in the progress file that a month is
    finished and which run holds it.  The table is read month by month from
    the recorded runs.  A rerun after a stop takes up the same run: finished
    months, and trades already written, are not computed again.

    Each run also records fingerprints of what it read.  Quotes that change
    rebuild from the month before theirs on, as a leg may take its rate from
    the next hour; changed accounts, trades or ledger rows that had been read
    before rebuild every month.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.progress = Progress(spark, f"{self.root}/progress.json")

    def run(self, tables: ExchangeTables, upto=None, stop_after: int | None = None) -> None:
        """Bring the table up to date with ledger rows created at or before `upto` (default: all)."""
        ledger = tables.ledger
        if upto is not None:
            ledger = ledger.where(F.col("created_at") <= F.lit(upto).cast("timestamp"))
        target = ledger.select(F.max(epoch_micros(F.col("created_at")))).first()[0]
        if target is None:
            return
        doc = self.progress.read()
        pending = doc.get("pending")
        prints = self._prints(tables, ledger)
        if not pending or pending.get("target") != target or pending.get("prints") != prints:
            changed = self._first_affected(ledger, doc, prints)
            if doc.get("watermark") != target:
                changed = min(changed, self._first_changed(ledger, doc.get("watermark")))
            if pending:  # what a stopped run has begun to change is done anew
                changed = min(changed, pending["from_month"])
            pending = {"target": target, "prints": prints, "run": f"{target}-{uuid.uuid4().hex[:8]}", "from_month": changed, "done": []}
            if changed == NOTHING_CHANGED:
                kept = {k: v for k, v in doc.items() if k != "pending"}
                self.progress.write({**kept, "watermark": target, "prints": prints})
                return
            self.progress.write({**doc, "pending": pending})
        run = pending["run"]
        run_dir = self._run_dir(run)
        if not pending.get("staged"):
            current = ExchangeTables(tables.accounts, ledger, tables.trades, tables.rates)
            trades, active = self._rebuild(current, pending["from_month"], doc)
            trades.write.mode("overwrite").partitionBy("year_month").parquet(f"{run_dir}/trades")
            active.write.mode("overwrite").partitionBy("year_month").parquet(f"{run_dir}/active")
            statuses = self._statuses(run_dir, pending["from_month"], doc)
            statuses.write.mode("overwrite").partitionBy("year_month").parquet(f"{run_dir}/statuses")
            pending["staged"] = True
            self.progress.write({**doc, "pending": pending})
        months = _months(self.spark.read.schema(STATUSES).parquet(f"{run_dir}/statuses"))
        active_months = _months(self.spark.read.schema(ACTIVE).parquet(f"{run_dir}/active"))
        sources = dict(doc.get("activity_runs", {}))
        active_sources = dict(doc.get("active_runs", {}))
        processed = 0
        # months that had rows before this run and have none now are taken out
        for m in sorted({*months, *(m for m in {*sources, *active_sources} if m >= pending["from_month"])}):
            if m in pending["done"]:
                continue
            if m in months:
                self._write_month(run_dir, m)
            for held, known in ((months, sources), (active_months, active_sources)):
                known.pop(m, None)
                if m in held:
                    known[m] = run
            pending["done"].append(m)
            doc = {**doc, "activity_runs": sources, "active_runs": active_sources}
            self.progress.write({**doc, "pending": pending})
            processed += 1
            if stop_after is not None and processed >= stop_after:
                raise Interrupted(f"stopped after {m}")
        self.progress.write({"watermark": target, "prints": prints, "activity_runs": sources, "active_runs": active_sources})

    def _statuses(self, run_dir: str, from_month: str, doc: dict) -> DataFrame:
        """Statuses from `from_month` on, by the run's active customers and those of earlier months."""
        kept = {m: r for m, r in doc.get("active_runs", {}).items() if m < from_month}
        active = self.spark.read.schema(ACTIVE).parquet(f"{run_dir}/active").unionByName(self._read_months(ACTIVE, "active", kept))
        return lifecycle_detail(active).select("user_id", "year_month", "status").where(F.col("year_month") >= from_month)

    def _write_month(self, run_dir: str, month: str) -> None:
        """Compute and write the activity of one month from the run's trades and statuses."""
        trades, statuses = (
            self.spark.read.schema(schema).parquet(f"{run_dir}/{table}").where(F.col("year_month") == month)
            for table, schema in (("trades", TRADES), ("statuses", STATUSES))
        )
        activity = customer_activity(attach_status(trades, statuses), statuses)
        activity.drop("year_month").write.mode("overwrite").parquet(f"{run_dir}/activity/year_month={month}")

    def _run_dir(self, run: str) -> str:
        return f"{self.root}/runs/{run}"

    def _prints(self, tables: ExchangeTables, ledger: DataFrame) -> dict:
        """Row counts and hashes of the inputs, by month where the table has times."""
        return {
            "accounts": _row_prints(tables.accounts, F.lit("all")),
            "trades": _row_prints(tables.trades, F.lit("all")),
            "rates": _row_prints(tables.rates, month_key(F.col("reference_at"))),
            "ledger": _row_prints(ledger, month_key(F.col("created_at"))),
        }

    def _first_affected(self, ledger: DataFrame, doc: dict, prints: dict) -> str:
        """The earliest month that changes to rows read before can reach."""
        old = doc.get("prints")
        if not old:
            return NOTHING_CHANGED if doc.get("watermark") is None else "0000-00"
        read = ledger.where(epoch_micros(F.col("created_at")) <= F.lit(doc["watermark"]))
        same_ledger = old["ledger"] == prints["ledger"] or old["ledger"] == _row_prints(read, month_key(F.col("created_at")))
        if old["accounts"] != prints["accounts"] or old["trades"] != prints["trades"] or not same_ledger:
            return "0000-00"
        months = [m for m in {*old["rates"], *prints["rates"]} if old["rates"].get(m) != prints["rates"].get(m)]
        if not months:
            return NOTHING_CHANGED
        year, month = map(int, min(months).split("-"))
        return f"{year - (month == 1):04d}-{(month - 2) % 12 + 1:02d}"

    def _rebuild(self, tables: ExchangeTables, from_month: str, doc: dict):
        """Trades and monthly active customers of every month from `from_month` on.

        If that is all months, both come from one table of trades in a folder of its own.
        """
        if not any(m < from_month for m in doc.get("active_runs", {})):
            a = ExchangeAnalytics(tables).with_trades_at(f"{self.root}/trades/{uuid.uuid4().hex}")
            return (
                a.trades.select(*TRADES.names).where(F.col("year_month") >= from_month),
                a.active.where(F.col("year_month") >= from_month),
            )
        start = F.to_timestamp(F.lit(f"{from_month}-01 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
        ts = F.col("timestamp_at")
        recent = ExchangeAnalytics(
            ExchangeTables(tables.accounts, tables.ledger.where(ts >= start), tables.trades, tables.rates)
        )
        recent_trades = recent.legs.select("foreign_id").distinct()
        before = tables.ledger.where(ts < start).join(recent_trades, "foreign_id", "left_semi")
        straddling = trade_legs(tables.accounts, before, tables.trades).select("foreign_id").distinct()
        trades = collapse_trades(recent.priced.join(straddling, "foreign_id", "left_anti"))
        return trades.select(*TRADES.names), recent.active

    def _first_changed(self, ledger: DataFrame, watermark) -> str:
        ts = F.col("timestamp_at")
        if watermark is None:
            return "0000-00"
        fresh = ledger.where(epoch_micros(F.col("created_at")) > F.lit(watermark))
        touched = fresh.where(F.col("foreign_id").isNotNull()).select("foreign_id").distinct()
        earlier_legs = ledger.join(touched, "foreign_id", "left_semi")
        months = fresh.select(month_key(ts).alias("m")).unionByName(
            earlier_legs.select(month_key(ts).alias("m"))
        ).where(F.col("m").isNotNull())
        first = months.agg(F.min("m")).first()[0]
        return first or NOTHING_CHANGED

    def _read_months(self, schema: T.StructType, table: str, runs: dict) -> DataFrame:
        """The given months of `table`, each from the run that last rebuilt it."""
        if not runs:
            return self.spark.createDataFrame([], schema)
        parts = None
        for target in sorted(set(runs.values())):
            paths = [f"{self._run_dir(target)}/{table}/year_month={m}" for m, t in sorted(runs.items()) if t == target]
            part = self.spark.read.schema(schema).option("basePath", f"{self._run_dir(target)}/{table}").parquet(*paths)
            parts = part if parts is None else parts.unionByName(part)
        return parts

    def table(self) -> DataFrame:
        """The activity table of the finished months."""
        runs = self.progress.read().get("activity_runs", {})
        return self._read_months(ACTIVITY, "activity", runs).select(*ACTIVITY_COLUMNS)
