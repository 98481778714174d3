"""Running totals over groups of any size, such as a market maker with a third of all trades.

Rows are range-partitioned by group and order, so a large group spans several
partitions.  Each partition is totalled on its own, and what the earlier
partitions of the same group add up to is brought in afterwards.  At most one
group crosses each partition's edge, so that table has no more rows than there
are partitions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How the total of earlier partitions joins the one within a partition.
_JOINED = {
    "sum": lambda before, own: F.coalesce(before + own, before, own),
    "min": lambda before, own: F.least(before, own),
    "max": lambda before, own: F.greatest(before, own),
}


class Running(NamedTuple):
    """`how` (sum, min or max) of `value` up to each row, or up to the row before it."""

    how: str
    value: Column
    exclusive: bool = False


def in_order(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows spread by `keys` and `order`, with their partition's number in `_part`.

    The result is checkpointed: totals of different partitions fit together
    only if the partitions stay as they are.
    """
    return df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()


def running(parts: DataFrame, keys: list[str], order: list[str], **totals: Running) -> DataFrame:
    """Add running totals within `keys`, in `order`, to the rows.

    Rows of `in_order` may belong to groups of any size.  Other rows are
    totalled with each group in one task.  `order` must tell the rows of a
    group apart.  Null values don't count, and a total of none is null.
    """

    def own(group: list[str]) -> dict[str, Column]:
        rows = Window.partitionBy(*group).orderBy(*order)
        return {name: getattr(F, t.how)(t.value).over(rows.rowsBetween(Window.unboundedPreceding, -1 if t.exclusive else 0)) for name, t in totals.items()}

    if "_part" not in parts.columns:
        return parts.withColumns(own(keys))
    each = parts.groupBy(*keys, "_part").agg(*[getattr(F, t.how)(t.value).alias(name) for name, t in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    crossing = each.select(*keys, "_part", F.count(F.lit(1)).over(earlier).alias("_n"), *[getattr(F, t.how)(name).over(earlier).alias(name) for name, t in totals.items()])
    within = {f"_{name}": total for name, total in own([*keys, "_part"]).items()}
    joined = parts.withColumns(within).join(F.broadcast(crossing.where("_n > 0").drop("_n")), [*keys, "_part"], "left")
    return joined.withColumns({name: _JOINED[t.how](F.col(name), F.col(f"_{name}")) for name, t in totals.items()}).drop(*within)
