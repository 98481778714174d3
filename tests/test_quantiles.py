"""Approximate quantiles of customer means are within their rank tolerance."""

from __future__ import annotations

import math
from collections import defaultdict

from fxtally.operators.distributions import client_volume_quantiles
from fxtally.plans.analytics import ExchangeAnalytics


def _ranks(values, v):
    """The 1-based ranks that value v can take in ascending order (ties take any of theirs)."""
    below = sum(1 for x in values if x < v)
    equal = sum(1 for x in values if x == v)
    return below + 1, below + equal


def test_quantiles_within_rank_tolerance(spark, sf_mid):
    a = ExchangeAnalytics.open(spark, sf_mid)
    groups = defaultdict(list)
    for r in a.client_avgs.where("avg_client_volume IS NOT NULL").collect():
        groups[(r["year_month"], r["status"])].append(r["avg_client_volume"])
    got = {(r["year_month"], r["status"]): r for r in client_volume_quantiles(a.client_avgs).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        n = len(values)
        row = got[key]
        assert row["customers"] == n
        for q, col in ((50, "p50"), (90, "p90"), (99, "p99")):
            target = math.ceil(q * n / 100)
            lo, hi = _ranks(values, row[col])
            assert lo <= hi, (key, col)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= max(1, n / 100), (key, col, row[col], target, lo, hi)
