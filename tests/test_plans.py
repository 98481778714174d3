"""Physical plans: no Python in the data path, one ledger shuffle, pushed filters."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fxtally.operators import valuation
from fxtally.plans import jobs
from fxtally.plans.analytics import ExchangeAnalytics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
BATCH_REPORTS = [
    "priced_legs", "trade_facts", "lifecycle_status", "customer_activity", "segment_counts",
    "pair_month_volume", "client_share_by_pair", "top_clients_monthly", "client_comparison",
    "client_volume_density", "trade_histogram", "ledger_quality_audit", "non_trade_flows",
    "ledger_csv_ingest", "ledger_upsert", "status_transition_matrix", "cohort_retention",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_shuffled_once_and_filters_pushed(spark, sf_small):
    df = ExchangeAnalytics.open(spark, sf_small).activity
    df.collect()
    plan = _plan(df)
    final = plan.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert "PushedFilters: [IsNotNull(timestamp_at), IsNotNull(foreign_id)" in final


def _exchanges_above_scan(plan: str, column: str) -> list[str]:
    """The hash exchanges that rows of the table with `column` pass through."""
    lines = plan.splitlines()
    depth = [len(x) - len(x.lstrip(" :+-")) for x in lines]
    found = []
    for i, line in enumerate(lines):
        below = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
        if "Exchange hashpartitioning" in line and any("FileScan" in x and f"{column}#" in x for x in lines[i:below]):
            found.append(line)
    return found


def test_ledger_moves_twice_when_tables_are_large(spark, sf_small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a = ExchangeAnalytics.open(spark, sf_small)
        # the table of hourly rates does not grow with trading
        trades = valuation.collapse_trades(valuation.price_legs(a.legs, F.broadcast(a.hourly_rates)))
        moves = _exchanges_above_scan(_plan(trades), "balance_delta")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [m.split("hashpartitioning(")[1].split("#")[0] for m in moves] == ["foreign_id", "account_id"]


def test_top_clients_limit_before_shuffle(spark, sf_small):
    plan = jobs.top_clients_monthly(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_later_refresh_reads_only_recent_postings(spark, sf_small, scratch):
    from fxtally.plans import incremental
    from fxtally.sources.tables import load_exchange

    tables = load_exchange(spark, sf_small)
    refresh = incremental.ActivityRefresh(spark, scratch)
    refresh.run(tables, upto="2020-06-01")
    activity, _ = refresh._rebuild(tables, "2020-05", refresh.progress.read())
    plan = activity._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp_at," in plan


@pytest.mark.parametrize("report", ["cohort_retention", "month_close_restatement"])
def test_reports_filter_the_ledger_in_one_way(spark, sf_small, report):
    # the same filter everywhere is what lets all uses of the legs share one shuffle
    plan = getattr(jobs, report)(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = {re.sub(r"#\d+L?", "", a.split("Filter ")[1]) for a, b in zip(plan, plan[1:]) if "Filter " in a and "balance_delta#" in b and "Relation [" in b}
    assert len(filters) == 1


def test_owner_conflicts_count_ledger_rows_before_joining(spark, sf_small):
    plan = _plan(jobs.account_owner_conflicts(spark, sf_small))
    assert "hashpartitioning(id#" in _exchanges_above_scan(plan, "balance_delta")[-1]
