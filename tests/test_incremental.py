"""Month-by-month jobs equal the batch results, also after a stop and with late rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fxtally.plans import incremental
from fxtally.plans.analytics import ExchangeAnalytics
from fxtally.sources.tables import load_exchange


def _same(a, b):
    a = a.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in a.dtypes])
    b = b.select(*a.columns)
    b = b.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in b.dtypes])
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rollforward_equals_lifecycle_after_stop(spark, sf_small, scratch):
    a = ExchangeAnalytics.open(spark, sf_small)
    roll = incremental.StatusRollForward(spark, scratch)
    with pytest.raises(incremental.Interrupted):
        roll.run(a.active, stop_after=3)
    roll.run(a.active)
    table = roll.table()
    assert _same(table.drop("last_active_month"), a.statuses)
    expected_last = a.lifecycle_detail.select(
        "user_id",
        "year_month",
        F.when(F.col("status") == "Churned", F.col("prev_active_month"))
        .otherwise(F.col("year_month"))
        .alias("last_active_month"),
    )
    assert _same(table.drop("status"), expected_last)


def test_rollforward_redoes_changed_months(spark, scratch):
    first = spark.createDataFrame([(1, "2020-01"), (2, "2020-01"), (1, "2020-02")], "user_id long, year_month string")
    roll = incremental.StatusRollForward(spark, scratch)
    roll.run(first)
    late = first.unionByName(spark.createDataFrame([(2, "2020-02"), (3, "2020-03")], "user_id long, year_month string"))
    roll.run(late)
    got = sorted(tuple(r) for r in roll.table().select("user_id", "year_month", "status").collect())
    assert got == [(1, "2020-01", "Returning"), (1, "2020-02", "Returning"), (1, "2020-03", "Churned"),
                   (2, "2020-01", "Returning"), (2, "2020-02", "Returning"), (2, "2020-03", "Churned"),
                   (3, "2020-03", "New")]


def test_refresh_with_arrivals_late_rows_and_stop(spark, sf_small, scratch):
    tables = load_exchange(spark, sf_small)
    refresh = incremental.ActivityRefresh(spark, scratch)
    for cut in ["2020-01-15", "2020-05-01", "2020-07-20"]:
        refresh.run(tables, upto=cut)
    with pytest.raises(incremental.Interrupted):
        refresh.run(tables, stop_after=1)
    refresh.run(tables)
    refresh.run(tables)
    assert _same(refresh.table(), ExchangeAnalytics(tables).activity)


def test_refresh_computes_finished_months_once(spark, sf_small, scratch, monkeypatch):
    computed = []

    def counted(name):
        original = getattr(incremental.ActivityRefresh, name)

        def call(self, first, month, *rest):
            computed.append((name, month))
            return original(self, first, month, *rest)

        monkeypatch.setattr(incremental.ActivityRefresh, name, call)

    counted("_rebuild")
    counted("_write_month")
    tables = load_exchange(spark, sf_small)
    refresh = incremental.ActivityRefresh(spark, scratch)
    with pytest.raises(incremental.Interrupted):
        refresh.run(tables, stop_after=4)
    assert len(computed) == 5 and refresh.table().select("year_month").distinct().count() == 4
    refresh.run(tables)
    assert computed == sorted(set(computed))
    assert _same(refresh.table(), ExchangeAnalytics(tables).activity)


def test_refresh_ignores_rows_without_posting_time(spark, sf_small, scratch):
    from datetime import datetime, timezone

    from fxtally.sources.tables import LEDGER, ExchangeTables

    tables = load_exchange(spark, sf_small)
    refresh = incremental.ActivityRefresh(spark, scratch)
    refresh.run(tables)
    before = refresh.table()
    # An invented ledger row without posting time, created after everything else.
    later = datetime(2030, 1, 1, tzinfo=timezone.utc)
    extra = spark.createDataFrame([(1, 1, None, "XBT", 1.0, None, later, "made up for the test")], LEDGER)
    grown = ExchangeTables(tables.accounts, tables.ledger.unionByName(extra), tables.trades, tables.rates)
    refresh.run(grown)
    assert refresh.progress.read()["watermark"] > 0
    assert _same(refresh.table(), before)


def test_refresh_follows_changed_quotes_and_accounts(spark, sf_small, scratch):
    from fxtally.sources.tables import ExchangeTables

    t = load_exchange(spark, sf_small)
    refresh = incremental.ActivityRefresh(spark, scratch)
    late = F.col("reference_at") >= "2020-07-01"
    refresh.run(ExchangeTables(t.accounts, t.ledger, t.trades, t.rates.where(~late)))
    refresh.run(t)
    assert _same(refresh.table(), ExchangeAnalytics(t).activity)
    moved = t.accounts.withColumn("user_id", F.when(F.col("user_id") == 11, 12).otherwise(F.col("user_id")))
    changed = ExchangeTables(moved, t.ledger, t.trades, t.rates)
    refresh.run(changed)
    assert _same(refresh.table(), ExchangeAnalytics(changed).activity)
