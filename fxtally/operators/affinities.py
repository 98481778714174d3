"""Market pairs that the same customers trade, to recommend a further pair."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_affinities(legs: DataFrame, least_share: float = 0.1) -> DataFrame:
    """For each common set of pairs, how well its others predict each pair in it.

    A set is common if at least `least_share` of all customers trade every pair
    in it.  Columns: traded_pairs, recommended_pair, customers (who trade the
    whole set), confidence, lift.
    """
    baskets = legs.groupBy("user_id").agg(F.collect_set("market_pair").alias("pairs")).checkpoint()
    total = baskets.count()
    # a little less, as the product of share and total may round above a whole number
    sets = FPGrowth(itemsCol="pairs", minSupport=least_share * (1 - 1e-9)).fit(baskets).freqItemsets if total else None
    if sets is None:
        return baskets.select(F.col("pairs").alias("traded_pairs"), F.lit("").alias("recommended_pair"), F.lit(0).cast("long").alias("customers"), F.lit(0.0).alias("confidence"), F.lit(0.0).alias("lift"))
    common = sets.select(F.sort_array("items").alias("items"), F.col("freq").alias("customers")).checkpoint()
    rules = common.where(F.size("items") > 1).select("items", "customers", F.explode("items").alias("recommended_pair"))
    rules = rules.select(F.array_remove("items", F.col("recommended_pair")).alias("traded_pairs"), "recommended_pair", "customers")
    traded = common.select(F.col("items").alias("traded_pairs"), F.col("customers").alias("base"))
    alone = common.where(F.size("items") == 1).select(F.col("items")[0].alias("recommended_pair"), F.col("customers").alias("takers"))
    confidence = F.col("customers") / F.col("base")
    return (
        rules.join(traded, "traded_pairs")
        .join(alone, "recommended_pair")
        .select("traded_pairs", "recommended_pair", "customers", confidence.alias("confidence"), (confidence / (F.col("takers") / F.lit(total))).alias("lift"))
    )
