"""Prices at the moment, profit, sessions, circles and affinities on rows made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxtally.operators import affinities, circles, execution, profit, sessions, shifts
from fxtally.operators.running import Running, in_order, running
from fxtally.operators.valuation import hourly_rates
from fxtally.plans import jobs
from fxtally.sources.tables import RATES

ENTRIES = "foreign_id long, user_id long, currency string, balance_delta double, timestamp_at timestamp, fee boolean"


def _t(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_running_totals_across_partitions(spark):
    # One group has nearly all rows and spans every partition.
    draw = np.random.default_rng(3)
    rows = [(0 if i % 50 else i, i, int(v)) for i, v in enumerate(draw.integers(-9, 10, 4000))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or a few rows share one partition
    parts = in_order(spark.createDataFrame(rows, "g long, i long, v long").repartition(5), ["g"], ["i"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts.where("g = 0").select("_part").distinct().count() > 1
    found = running(parts, ["g"], ["i"], total=Running("sum", F.col("v")), low=Running("min", F.col("v")), before=Running("max", F.col("v"), exclusive=True))
    seen: dict[int, list[int]] = {}
    expected = {}
    for g, i, v in rows:
        earlier = seen.setdefault(g, [])
        expected[i] = (sum(earlier) + v, min([*earlier, v]), max(earlier, default=None))
        earlier.append(v)
    assert {r.i: (r.total, r.low, r.before) for r in found.collect()} == expected


def test_price_is_the_latest_quote_so_far(spark):
    quotes = [("XBT", "2020-01-01 10:05", 100.0), ("XBT", "2020-01-01 10:20", 110.0), ("XBT", "2020-01-01 10:20", 120.0), ("XBT", "2020-01-01 10:30", float("nan")),
              ("XBT", "2020-01-01 10:31", -5.0), ("XBT", "2020-01-01 15:00", 200.0), ("ZAR", "2020-01-02 00:00", 1.0)]
    times = ["10:04", "10:05", "10:19", "10:20", "10:59", "14:59", "15:00", "23:00"]
    entries = [(i, 1, "XBT", -1.0, _t(f"2020-01-01 {t}"), False) for i, t in enumerate(times)] + [(9, 1, "XBT", 1.0, _t("2021-05-01 00:00"), False)]
    found = execution.value_at_market(spark.createDataFrame(entries, ENTRIES), spark.createDataFrame([(c, _t(t), p) for c, t, p in quotes], RATES))
    assert {r.foreign_id: r.usd_value for r in found.collect()} == dict(zip([*range(8), 9], [None, 100.0, 100.0, 120.0, 120.0, 120.0, 200.0, 200.0, 200.0]))
    cost = execution.trade_execution_cost(spark.createDataFrame([(1, 1, "XBT", -1.0, _t("2020-01-01 16:00"), False), (1, 1, "ZAR", 150.0, _t("2020-01-02 01:00"), False)], ENTRIES), spark.createDataFrame([(c, _t(t), p) for c, t, p in quotes], RATES))
    assert _rows(cost) == [(1, 1, 200.0, 150.0, 50.0)]


def test_profit_first_in_first_out(spark):
    day = lambda d: _t(f"2020-01-{d:02d} 12:00")
    moves = [(1, 5.0, 1), (2, -8.0, 2), (3, 10.0, 3), (4, 4.0, 4), (5, -12.0, 5)]  # 3 of the second were never bought
    entries = spark.createDataFrame([(f, 1, "XBT", v, day(d), False) for f, v, d in moves], ENTRIES)
    rates = hourly_rates(spark.createDataFrame([("XBT", day(d), p) for d, p in ((1, 10.0), (2, 20.0), (3, 30.0), (5, 50.0))], RATES))
    # the fourth trade has no rate, so 2 of the last sale's 12 units don't count
    assert _rows(profit.realised_profit(entries, rates)) == [(1, "XBT", "2020-01", 20.0, 3.0, 5 * 20.0 + 10 * 50.0, 5 * 10.0 + 10 * 30.0, 250.0)]
    assert profit.realised_profit(entries.limit(0), rates).count() == 0


def _sold_first_in_first_out(trades):
    """Units sold, uncovered units, proceeds and cost per customer of (trade, customer, units, price) in order of time."""
    held, sums = {}, {}
    for _, user, units, price in trades:
        stock = held.setdefault(user, [])
        if units > 0:
            stock.append([units, price])
            continue
        total, left = sums.setdefault(user, [0, 0, 0, 0]), -units
        total[0] += left
        while left and stock:
            taken = min(left, stock[0][0])
            total[2] += taken * price
            total[3] += taken * stock[0][1]
            left -= taken
            stock[0][0] -= taken
            if not stock[0][0]:
                stock.pop(0)
        total[1] += left
    return {user: tuple(total) for user, total in sums.items()}


@pytest.mark.parametrize("task_trades", [10**6, 100, 0])
def test_profit_is_the_same_in_one_task_and_in_several(spark, task_trades):
    draw = np.random.default_rng(7)
    trades = [(i, 1 if i % 3 else 2 + i % 5, int(draw.choice([-1, 1]) * draw.integers(1, 9)), 1 + i % 4) for i in range(600)]
    start = _t("2020-01-01 00:00")
    hour = lambda i: start + timedelta(hours=i)
    entries = spark.createDataFrame([(i, u, "XBT", float(v), hour(i), False) for i, u, v, _ in trades], ENTRIES)
    rates = hourly_rates(spark.createDataFrame([("XBT", hour(i), float(p)) for i, _, _, p in trades], RATES))
    found = profit.realised_profit(entries, rates, task_trades).groupBy("user_id").agg(*[F.sum(c) for c in ("units_sold", "uncovered_units", "proceeds_usd", "cost_usd")])
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == _sold_first_in_first_out(trades)


def test_profit_moves_currency_trades_once(spark, sf_small):
    plan = jobs.realised_profit(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id#") == 1


def test_sessions_end_after_half_an_hour(spark):
    start = _t("2020-01-31 23:40")
    gaps = [0, 29, 59, 89]  # the last comes exactly 30 minutes after the one before
    legs = [(i, 1, start + timedelta(minutes=m), f"P{i % 2}", None if i else 4.0) for i, m in enumerate(gaps)] + [(0, 2, start, "P0", 2.0)]
    found = sessions.trading_sessions(spark.createDataFrame(legs, "foreign_id long, user_id long, timestamp_at timestamp, market_pair string, usd_volume double"))
    spans = sorted((r.user_id, r.trades, r.market_pairs, r.usd_volume, (r.ended_at - r.started_at).seconds // 60) for r in found.collect())
    assert spans == [(1, 1, 1, 0.0, 0), (1, 1, 1, 0.0, 0), (1, 2, 2, 3.0, 29), (2, 1, 1, 3.0, 0)]


def test_circles_follow_time(spark):
    at = lambda h: _t(f"2020-01-01 {h:02d}:00")
    passes = [(1, 1, 2, 1), (2, 2, 3, 2), (3, 3, 1, 3), (4, 2, 1, 0), (5, 7, 1, 5), (6, 1, 7, 6)]  # trade, giver, taker, hour
    rows = [(f, u, "XBT", s * 2.0, at(h), False) for f, g, t, h in passes for u, s in ((g, -1), (t, 1))] + [(1, 1, "XBT", -9.0, at(1), True)]
    found = circles.trading_circles(circles.currency_passes(spark.createDataFrame(rows, ENTRIES)))
    got = sorted((r.user_ids, r.foreign_ids, r.units) for r in found.collect())
    assert got == [([1, 2, 3], [1, 2, 3], 2.0), ([2, 1], [4, 1], 2.0)]


def test_affinities_count_exact_shares(spark):
    # Of 70 customers exactly a tenth trade A and B, one fewer A and C.
    pairs = [(u, "A") for u in range(70)] + [(u, "B") for u in range(7)] + [(u, "C") for u in range(6)]
    legs = spark.createDataFrame(pairs * 2, "user_id long, market_pair string")
    assert _rows(affinities.pair_affinities(legs)) == [(["A"], "B", 7, pytest.approx(0.1), pytest.approx(1.0)), (["B"], "A", 7, 1.0, 1.0)]
    assert affinities.pair_affinities(legs.limit(0)).count() == 0


def test_shift_of_volume(spark):
    rows = [("A", f"2020-{m:02d}", v) for m, v in ((1, 10.0), (2, 12.0), (5, 90.0), (6, 110.0))] + [("B", "2020-03", 5.0), ("-", "2021-01", 0.0)]
    rows += [("C", f"2020-{m:02d}", 1.0) for m in range(1, 7)]
    found = {r.market_pair: r for r in shifts.pair_volume_shifts(spark.createDataFrame(rows, "market_pair string, year_month string, usd_volume double")).collect()}
    assert (found["A"].shift_month, found["A"].mean_before, found["A"].mean_after) == ("2020-05", 5.5, 100.0)
    assert found["B"].shift_month == "2020-04" and tuple(found["C"])[1:] == (None,) * 4
