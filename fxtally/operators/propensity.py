"""Churn propensity: a model of whether an active customer churns next month.

Examples are active customer-months (user_id, m) before the window's last
month; the label is 1 when the customer has a Churned row in m+1.  Features
use only what is known at the end of month m: the month's legs, owned
trades, volume and pairs, the customer's status, and running counts of
their history (active months, churns, tenure), computed with windows over
each customer's months, whose partitions hold one row per month.

The model (standardised features, logistic regression) trains on months up
to two before the last and is evaluated on the second-to-last month, whose
labels are known from the last month.  Spark ML fits it with distributed
gradient steps; nothing is collected.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxtally.functions import months_apart, shift_month
from fxtally.plans.runs import current_run

log = logging.getLogger(__name__)

FEATURES = [
    "log_legs",
    "log_trades",
    "log_volume",
    "pairs",
    "owned_share",
    "is_new",
    "is_returning",
    "is_reactivated",
    "active_months",
    "tenure",
    "active_share",
    "churns",
    "legs_change",
    "gap_before",
    "last_day",
    "active_days",
    "days_left",
]


def churn_examples(detail: DataFrame, legs: DataFrame, facts: DataFrame) -> DataFrame:
    """Feature rows and labels for every active customer-month before the last month.

    `detail` is the lifecycle with previous active months, `legs` the trade
    legs (counterparty legs included), `facts` the trade facts.
    """
    last = detail.select(F.max("year_month")).scalar()
    active = legs.groupBy("user_id", "year_month").agg(
        F.count(F.lit(1)).alias("legs"),
        F.max("day").alias("last_day"),
        F.countDistinct("day").alias("active_days"),
        F.max(F.dayofmonth(F.last_day(F.to_date("year_month", "yyyy-MM")))).alias("month_days"),
    )
    owned = facts.groupBy("user_id", "year_month").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("usd_volume"), F.lit(0.0)).alias("volume"),
        F.countDistinct("market_pair").alias("pairs"),
    )
    by_user = Window.partitionBy("user_id").orderBy("year_month")
    history = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.col("status")
    timeline = detail.select(
        "user_id",
        "year_month",
        "status",
        "prev_active_month",
        F.sum(F.when(s == "Churned", 1).otherwise(0)).over(history).alias("churns"),
        F.sum(F.when(s != "Churned", 1).otherwise(0)).over(history).alias("active_months"),
        F.min(F.when(s != "Churned", F.col("year_month"))).over(history).alias("first_month"),
    )
    churned_next = detail.where(s == "Churned").select(
        "user_id", shift_month(F.col("year_month"), -1).alias("year_month"), F.lit(1.0).alias("label")
    )
    rows = (
        timeline.where((s != "Churned") & (F.col("year_month") < last))
        .join(active, ["user_id", "year_month"], "left")
        .join(owned, ["user_id", "year_month"], "left")
        .join(churned_next, ["user_id", "year_month"], "left")
    )
    legs = F.coalesce(F.col("legs"), F.lit(0)).cast("double")
    trades = F.coalesce(F.col("trades"), F.lit(0)).cast("double")
    prev_legs = F.lag(legs).over(by_user)
    tenure = months_apart(F.col("year_month"), F.col("first_month")).cast("double")
    gap = F.coalesce(months_apart(F.col("year_month"), F.col("prev_active_month")), F.lit(0)).cast("double")
    return rows.select(
        "user_id",
        "year_month",
        F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
        F.log1p(legs).alias("log_legs"),
        F.log1p(trades).alias("log_trades"),
        F.log1p(F.greatest(F.coalesce(F.col("volume"), F.lit(0.0)), F.lit(0.0))).alias("log_volume"),
        F.coalesce(F.col("pairs"), F.lit(0)).cast("double").alias("pairs"),
        F.coalesce(F.try_divide(trades, legs), F.lit(0.0)).alias("owned_share"),
        (s == "New").cast("double").alias("is_new"),
        (s == "Returning").cast("double").alias("is_returning"),
        (s == "Reactivated").cast("double").alias("is_reactivated"),
        F.col("active_months").cast("double").alias("active_months"),
        tenure.alias("tenure"),
        (F.col("active_months") / (tenure + 1.0)).alias("active_share"),
        F.col("churns").cast("double").alias("churns"),
        F.coalesce(F.log1p(legs) - F.log1p(prev_legs), F.lit(0.0)).alias("legs_change"),
        gap.alias("gap_before"),
        F.coalesce(F.col("last_day"), F.lit(0)).cast("double").alias("last_day"),
        F.coalesce(F.col("active_days"), F.lit(0)).cast("double").alias("active_days"),
        F.coalesce(F.col("month_days") - F.col("last_day"), F.lit(0)).cast("double").alias("days_left"),
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )


def train_and_score(examples: DataFrame, model_dir: str) -> tuple[DataFrame, float]:
    """Train on months up to two before the last, save the model, score the held-out month.

    Returns (scores of the held-out month, its area under the ROC curve).
    """
    months = examples.select("year_month")
    held_out = months.select(F.max("year_month")).scalar()
    train = examples.where(F.col("year_month") < held_out)
    test = examples.where(F.col("year_month") == held_out)
    model = _pipeline().fit(train)
    model.write().overwrite().save(f"{model_dir}/model")
    scored = model.transform(test).withColumn("churn_score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="churn_score").evaluate(scored)
    log.info("churn propensity: area under ROC on the held-out month = %.4f", auc)
    spark = examples.sparkSession
    spark.createDataFrame([(json.dumps({"held_out_auc": auc}),)], "metrics string").write.mode(
        "overwrite"
    ).text(f"{model_dir}/metrics")
    return scored.select("user_id", "year_month", "churn_score"), auc


def load_model(model_dir: str) -> PipelineModel:
    """The model in the folder of one training run, or that of the latest complete run below `model_dir`."""
    return PipelineModel.load(f"{current_run(SparkSession.active(), model_dir) or model_dir}/model")
