"""Jobs over a large ledger read and move it no more often than they must."""

from __future__ import annotations

import pytest

from fxtally.operators import cohorts, propensity, valuation, volumes
from fxtally.plans import downloads, incremental
from fxtally.plans.analytics import ExchangeAnalytics
from fxtally.sources.tables import load_exchange, read_table
from fxtally.streaming import jobs as streams
from fxtally.streaming import ledger_files as file_merge


@pytest.fixture
def joins_shuffle(spark):
    """No table is small enough to be broadcast."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _ledger_reads(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation [" in line and "balance_delta#" in line for line in plan.splitlines())


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_statuses_and_facts_come_from_written_trades(spark, sf_small, scratch):
    a = ExchangeAnalytics.open(spark, sf_small)
    written = a.with_trades_at(f"{scratch}/trades")
    assert _ledger_reads(written.facts) == _ledger_reads(written.statuses) == 0
    assert _same(written.statuses, a.statuses)
    assert _same(written.facts.drop("usd_volume"), a.facts.drop("usd_volume"))


def test_downloads_rest_on_one_table_of_trades(spark, sf_small, scratch):
    a = ExchangeAnalytics.open(spark, sf_small)
    facts, activity = downloads.write_tables(a, scratch)
    assert spark.read.parquet(f"{scratch}/_tables/trades").count() == facts.count()
    assert _same(activity.drop("usd_volume"), a.activity.drop("usd_volume"))


def test_first_refresh_values_the_ledger_once(spark, sf_small, scratch):
    tables = load_exchange(spark, sf_small)
    trades, active = incremental.ActivityRefresh(spark, scratch)._rebuild(tables, "0000-00", {})
    assert _ledger_reads(trades) == _ledger_reads(active) == 0
    assert _same(active, ExchangeAnalytics(tables).active)


def test_cohorts_read_the_ledger_once(spark, sf_small):
    assert _ledger_reads(cohorts.cohort_retention(ExchangeAnalytics.open(spark, sf_small).active)) == 1


def test_churn_features_come_from_written_trades(spark, sf_small, scratch):
    a = ExchangeAnalytics.open(spark, sf_small)
    written = a.with_trades_at(f"{scratch}/trades")
    features = [propensity.churn_examples(x.lifecycle_detail, x.legs, x.facts).drop("log_volume") for x in (a, written)]
    assert _ledger_reads(features[1]) == 0
    assert _same(*features)


def _grouped_by_memo(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any("HashAggregate(keys=[" in line and "description#" in line.split("functions=")[0] for line in plan.splitlines())


def test_streamed_merge_holds_no_hash_table_of_whole_rows(spark, sf_small, scratch):
    assert not _grouped_by_memo(file_merge.merged_ledger(spark, scratch, read_table(spark, sf_small, "ledger_entries")))


def test_trade_hours_move_ledger_rows_twice(spark, sf_small, joins_shuffle):
    t = load_exchange(spark, sf_small)
    rows = t.ledger.selectExpr("foreign_id", "account_id", "date_trunc('hour', timestamp_at) hour_start")
    # both tables that the rows are joined to move as well
    assert _shuffles(streams.trade_hours(rows, t.accounts, t.trades)) == 4


def test_customer_months_reduce_rows_before_they_meet_owners(spark, sf_small, joins_shuffle):
    t = load_exchange(spark, sf_small)
    rows = t.ledger.selectExpr("foreign_id", "account_id", "date_format(timestamp_at, 'yyyy-MM') year_month")
    plan = streams.customer_months(rows, t.accounts, t.trades)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [account_id#") < plan.index("Join LeftSemi")


def test_look_alikes_merge_where_trades_got_their_status(spark, sf_small, scratch, joins_shuffle):
    written = ExchangeAnalytics.open(spark, sf_small).with_trades_at(f"{scratch}/trades")
    assert "Exchange hashpartitioning(timestamp_at#" not in written.activity._jdf.queryExecution().executedPlan().toString()


def test_download_volumes_need_no_statuses(spark, sf_small, scratch):
    facts, _ = downloads.write_tables(ExchangeAnalytics.open(spark, sf_small), scratch)
    plans = [x._jdf.queryExecution().optimizedPlan().toString() for x in (facts, volumes.hourly_volume(facts))]
    assert ["Join" in p for p in plans] == [True, False]


def test_busy_accounts_meet_their_owners_unsorted(spark, sf_small, joins_shuffle):
    t = load_exchange(spark, sf_small)
    few, many = (valuation.distinct_trade_entries(t.accounts, t.ledger, x) for x in (False, True))
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert _same(few, many)
