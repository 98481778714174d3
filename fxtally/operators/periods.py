"""Active customers of any range of months, estimated from one small sketch per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions import month_range

#: 2 ** 14 cells: errors stay below 1 % two times out of three, in at most 16 KB a month.
LOG_CELLS = 14


def month_summaries(active: DataFrame) -> DataFrame:
    """One row per month: (year_month, sketch, mark).

    `sketch` is a mergeable HyperLogLog of the month's customers; `mark` is
    different if its customers are.
    """
    user = F.col("user_id")
    mark = F.concat_ws(":", F.count(user), F.bit_xor(F.xxhash64(user)), F.bit_xor(F.xxhash64(user, F.lit(1))))
    return active.groupBy("year_month").agg(F.hll_sketch_agg(user, LOG_CELLS).alias("sketch"), mark.alias("mark"))


def active_customers_any_period(summaries: DataFrame) -> DataFrame:
    """Different customers active from `from_month` to `to_month`, for every such period.

    A period's sketch is that of the period a month shorter, merged with one
    more month; months without activity add nothing.
    """
    first, last = (summaries.select(f("year_month")).scalar() for f in (F.min, F.max))
    months = summaries.sparkSession.range(1).select(F.explode(month_range(first, last)).alias("d")).select(F.date_format("d", "yyyy-MM").alias("year_month"))
    filled = months.join(summaries, "year_month", "left").select(F.col("year_month").alias("to_month"), "sketch")
    starts = filled.select(F.explode(month_range(first, F.col("to_month"))).alias("d"), "to_month", "sketch")
    growing = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    periods = starts.withColumn("from_month", F.date_format("d", "yyyy-MM")).withColumn("merged", F.hll_union_agg("sketch").over(growing))
    return periods.select("from_month", "to_month", F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).cast("long").alias("customers"))
