"""Streams over arriving files equal their batch counterparts, also across a restart."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from fxtally.plans.analytics import ExchangeAnalytics
from fxtally.sources.tables import LEDGER, RATES, read_table
from fxtally.streaming import jobs as stream_jobs
from fxtally.streaming.sinks import file_stream


def _arrive(df, order, parts, folder, first, last):
    """Write chunks first..last-1 of `df` in `order` as separate files of `folder`."""
    keyed = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(first, last):
        keyed.where(F.col("_k") == i + 1).drop("_k").coalesce(1).write.mode("overwrite").parquet(f"{folder}/{i:03d}")


def _same(a, b):
    a = a.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in a.dtypes])
    b = b.select(*a.columns)
    b = b.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in b.dtypes])
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_hourly_rates_stream_with_restart(spark, sf_small, scratch):
    rates = read_table(spark, sf_small, "rates")
    src = f"{scratch}/src"
    _arrive(rates, F.monotonically_increasing_id(), 4, src, 0, 2)
    _run(stream_jobs.start_hourly_rates(file_stream(spark, f"{src}/*", RATES), f"{scratch}/state"))
    _arrive(rates, F.monotonically_increasing_id(), 4, src, 2, 4)
    _run(stream_jobs.start_hourly_rates(file_stream(spark, f"{src}/*", RATES), f"{scratch}/state"))
    got = stream_jobs.hourly_rates_table(spark, f"{scratch}/state")
    assert _same(got, ExchangeAnalytics.open(spark, sf_small).hourly_rates)


def test_ledger_streams_with_restart(spark, sf_small, scratch):
    ledger = read_table(spark, sf_small, "ledger_entries")
    accounts, trades = read_table(spark, sf_small, "accounts"), read_table(spark, sf_small, "trades")
    src = f"{scratch}/src"
    a = ExchangeAnalytics.open(spark, sf_small)
    for first, last in [(0, 2), (2, 4)]:
        _arrive(ledger, F.col("created_at"), 4, src, first, last)
        stream = file_stream(spark, f"{src}/*", LEDGER)
        _run(stream_jobs.start_ledger_dedup(stream, f"{scratch}/dedup"))
        _run(stream_jobs.start_monthly_active_users(stream, accounts, trades, f"{scratch}/mau"))
        _run(stream_jobs.start_pair_hour_trades(stream, accounts, trades, f"{scratch}/hours"))
    assert _same(stream_jobs.deduplicated_ledger(spark, f"{scratch}/dedup"), ledger.distinct())
    mau = a.active.groupBy("year_month").agg(F.countDistinct("user_id").alias("active_users"))
    assert _same(stream_jobs.monthly_active_counts(spark, f"{scratch}/mau"), mau)
    from fxtally.functions import hour_start

    hours = a.legs.groupBy("market_pair", hour_start(F.col("timestamp_at")).alias("hour_start")).agg(
        F.countDistinct("foreign_id").alias("trades")
    )
    assert _same(stream_jobs.pair_hour_trade_counts(spark, f"{scratch}/hours"), hours)


def test_dedup_passes_on_rows_that_come_weeks_late(spark, sf_small, scratch):
    ledger = read_table(spark, sf_small, "ledger_entries").orderBy("created_at", "id").limit(4000).cache()
    late = ledger.orderBy("created_at", "id").limit(50)
    src = f"{scratch}/src"
    for number, part in enumerate((ledger.exceptAll(late), late, ledger.limit(500))):
        part.coalesce(1).write.parquet(f"{src}/{number}")
        _run(stream_jobs.start_ledger_dedup(file_stream(spark, f"{src}/*", LEDGER), f"{scratch}/dedup"))
    assert _same(stream_jobs.deduplicated_ledger(spark, f"{scratch}/dedup"), ledger.distinct())


def test_dedup_keeps_one_folder_a_month(spark, sf_small, scratch):
    ledger = read_table(spark, sf_small, "ledger_entries")
    ledger.coalesce(1).write.parquet(f"{scratch}/src")
    _run(stream_jobs.start_ledger_dedup(file_stream(spark, f"{scratch}/src", LEDGER), f"{scratch}/state"))
    written = {f.rsplit("/", 2)[1] for f in spark.read.parquet(f"{scratch}/state/output").inputFiles()}
    assert written and all(name.startswith("month=") for name in written)
    assert _same(stream_jobs.deduplicated_ledger(spark, f"{scratch}/state"), ledger.distinct())
