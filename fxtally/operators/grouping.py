"""Groups of customers who trade alike, found by k-means on a few trading measures."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions.time import utc_date

MEASURES = ["log_trades", "log_volume", "days"]


def customer_measures(facts: DataFrame) -> DataFrame:
    """Trades, mean USD volume of priced trades (0 if none) and days since the last trade per customer."""
    latest = facts.select(F.max(utc_date(F.col("timestamp_at")))).scalar()
    per_user = facts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.avg("usd_volume"), F.lit(0.0)).alias("mean_usd_volume"),
        F.max(utc_date(F.col("timestamp_at"))).alias("last_day"),
    )
    return per_user.select("user_id", "trades", "mean_usd_volume", F.date_diff(latest, "last_day").alias("days_since_last_trade"))


def group_customers(measures: DataFrame, model_dir: str, groups: int = 4, starts: int = 3) -> DataFrame:
    """Put every customer in a group, numbered from 1 by falling mean number of trades.

    Counts and volumes are compared by their logarithms, and every measure by
    its distance from the mean in standard deviations.  Of `starts` k-means
    runs the tightest is kept and saved under `model_dir`/model.  `measures`
    is read many times; pass a written table.  If the customers differ in at
    most `groups` ways, each way is a group and there is no model to save.
    """
    columns = [*measures.columns, "customer_group"]
    compared = ["trades", "mean_usd_volume", "days_since_last_trade"]
    ways = measures.select(compared).distinct().limit(groups + 1).checkpoint()
    if ways.count() <= groups:
        number = F.row_number().over(Window.orderBy(F.desc("trades"), *compared[1:]))
        return measures.join(F.broadcast(ways.withColumn("customer_group", number)), compared).select(columns)
    rows = measures.withColumns(
        {
            "log_trades": F.log1p(F.col("trades").cast("double")),
            "log_volume": F.log1p("mean_usd_volume"),
            "days": F.col("days_since_last_trade").cast("double"),
        }
    )
    scale = Pipeline(stages=[VectorAssembler(inputCols=MEASURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True)])
    models = [Pipeline(stages=[*scale.getStages(), KMeans(k=groups, seed=seed, initSteps=5, predictionCol="cluster")]).fit(rows) for seed in range(starts)]
    best = min(models, key=lambda m: m.stages[-1].summary.trainingCost)
    best.write().overwrite().save(f"{model_dir}/model")
    placed = best.transform(rows)
    # one row for each group
    numbers = placed.groupBy("cluster").agg(F.avg("trades").alias("mean_trades"))
    numbers = numbers.select("cluster", F.row_number().over(Window.orderBy(F.desc("mean_trades"), "cluster")).alias("customer_group"))
    return placed.join(F.broadcast(numbers), "cluster").select(columns)
