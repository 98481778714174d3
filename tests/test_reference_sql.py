"""Every report with a DuckDB statement agrees with it on the small and the odd tables."""

from __future__ import annotations

import pytest

from fxtally.operators.reference_sql import reference_sql, report_names
from fxtally.plans import jobs
from oracle import compare

APPROXIMATE = {"approx_active_by_pair", "active_customers_any_period"}
EXACT = [n for n in report_names() if n not in APPROXIMATE]


@pytest.mark.parametrize("report", EXACT)
def test_small_tables(spark, sf_small, report):
    assert compare(getattr(jobs, report)(spark, sf_small), reference_sql(report), sf_small) == []


@pytest.mark.parametrize("report", EXACT)
def test_odd_tables(spark, odd, report):
    assert compare(getattr(jobs, report)(spark, odd), reference_sql(report), odd) == []


def test_approximate_distinct_within_tolerance(spark, sf_mid):
    from oracle import duckdb_frame, spark_frame

    got = spark_frame(jobs.approx_active_by_pair(spark, sf_mid))
    exact = duckdb_frame(reference_sql("approx_active_by_pair"), sf_mid)
    merged = got.merge(exact, on=["market_pair", "year_month"], suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(got)
    assert (merged["legs"] == merged["legs_exact"]).all()
    for est, true in zip(merged["customers"], merged["customers_exact"]):
        assert abs(est - true) <= max(0.05 * true, 2 if true < 40 else 0)
