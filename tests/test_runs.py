"""Each run of a job keeps its own result, and jobs of one session don't disturb each other."""

from __future__ import annotations

import pytest

from fxtally.plans import jobs
from fxtally.plans.runs import current_run, new_run, write_run


@pytest.mark.parametrize("job", [jobs.priced_legs, jobs.trade_facts, jobs.customer_activity])
def test_results_of_two_runs_side_by_side(spark, sf_small, scratch, job):
    first = job(spark, sf_small, scratch)
    before = current_run(spark, scratch)
    second = job(spark, sf_small, scratch)
    assert current_run(spark, scratch) != before
    assert first.count() == second.count() > 0
    assert first.drop("usd_volume").exceptAll(second.drop("usd_volume")).count() == 0
    assert spark.read.parquet(before).count() == first.count()


def test_failed_run_is_never_current(spark, scratch):
    assert current_run(spark, scratch) is None
    write_run(spark.range(3), scratch)
    good = current_run(spark, scratch)
    with pytest.raises(ValueError):
        with new_run(spark, scratch) as folder:
            spark.range(1).write.parquet(folder)
            raise ValueError
    assert current_run(spark, scratch) == good and spark.read.parquet(good).count() == 3


def test_model_fits_after_downloads(spark, sf_small, scratch):
    assert jobs.dashboard_downloads(spark, sf_small, scratch).count() == 13
    assert jobs.churn_propensity(spark, sf_small, f"{scratch}/model").count() > 0
