"""Trading sessions: sittings in which a customer trades without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtally.functions import sum0
from fxtally.functions.time import epoch_micros
from fxtally.operators.running import Running, in_order, running


def trading_sessions(priced: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per session, which a pause of `pause_minutes` or more ends.

    A customer's trade lies at their earliest leg in it and counts with its
    whole volume, whoever owns it.  Pauses are found with running totals, so a
    customer with a large share of all trades takes no longer than others.
    """
    volumes = priced.groupBy("foreign_id").agg(F.avg(F.abs("usd_volume")).alias("usd_volume"))
    taken = priced.groupBy("foreign_id", "user_id").agg(F.min("timestamp_at").alias("at"), F.collect_set("market_pair").alias("pairs")).join(volumes, "foreign_id")
    keys, order = ["user_id"], ["at", "foreign_id"]
    pause = epoch_micros(F.col("at")) - epoch_micros(F.col("previous"))
    begins = F.when(F.col("previous").isNull() | (pause >= pause_minutes * 60_000_000), 1).otherwise(0)
    after = running(in_order(taken, keys, order), keys, order, previous=Running("max", F.col("at"), exclusive=True))
    numbered = running(after.withColumn("begins", begins), keys, order, session=Running("sum", F.col("begins")))
    return numbered.groupBy("user_id", "session").agg(
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        F.count(F.lit(1)).alias("trades"),
        F.size(F.array_distinct(F.flatten(F.collect_set("pairs")))).cast("long").alias("market_pairs"),
        sum0(F.col("usd_volume")).alias("usd_volume"),
    ).drop("session")
