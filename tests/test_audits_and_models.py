"""Audit limits and the churn model's held-out quality."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fxtally.operators.audits import LEDGER_CHECKS, enforce_limits
from fxtally.operators.propensity import load_model
from fxtally.plans import jobs
from fxtally.plans.analytics import ExchangeAnalytics


def test_ledger_audit_has_every_check(spark, sf_small):
    audit = jobs.ledger_quality_audit(spark, sf_small)
    assert sorted(r["check"] for r in audit.collect()) == sorted(LEDGER_CHECKS)


def test_enforce_limits_warns_and_fails(spark, sf_small):
    audit = jobs.ledger_quality_audit(spark, sf_small)
    assert enforce_limits(audit, {"null_account": 10**9}) == []
    problems = enforce_limits(audit, {"rows": 0})
    assert problems and problems[0].startswith("rows:")
    with pytest.raises(ValueError):
        enforce_limits(audit, {"rows": 0}, fail=True)
    ref = jobs.reference_table_audit(spark, sf_small)
    assert enforce_limits(ref, {"rates.rows": 0})


def test_churn_model_beats_chance_on_held_out_month(spark, sf_mid, scratch):
    scores = jobs.churn_propensity(spark, sf_mid, model_dir=scratch)
    a = ExchangeAnalytics.open(spark, sf_mid)
    months = sorted(r[0] for r in a.statuses.select("year_month").distinct().collect())
    assert [r[0] for r in scores.select("year_month").distinct().collect()] == [months[-2]]
    churned = a.statuses.where((F.col("status") == "Churned") & (F.col("year_month") == months[-1]))
    labelled = scores.join(churned.select("user_id", F.lit(1.0).alias("label")), "user_id", "left").fillna(
        0.0, ["label"]
    )
    active = a.statuses.where((F.col("status") != "Churned") & (F.col("year_month") == months[-2])).count()
    assert scores.count() == active
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="churn_score").evaluate(labelled)
    assert auc >= 0.65
    assert load_model(scratch) is not None
