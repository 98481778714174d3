"""Whole-row de-duplication of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def without_repeats(rows: DataFrame, key: str, partitions: int = 0) -> DataFrame:
    """The distinct rows, hash-partitioned and sorted on `key`, which must have many values.

    Equal rows meet by sorting.  Unlike the hash tables of a ``distinct``, a
    sort takes each row into memory once, and later steps on `key` use its order.
    There are at least `partitions` of them, if that is more than the session's own number.
    """
    equal = Window.partitionBy(key, *[c for c in rows.columns if c != key]).orderBy(key)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.repartition(partitions, key) if partitions > usual else rows.repartition(key)
    return spread.withColumn("_copy", F.row_number().over(equal)).where("_copy = 1").drop("_copy")
