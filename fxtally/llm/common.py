"""Helpers that several operators share: running sums, row order and connected components."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: White space is the ASCII set only; everything else belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def running_sum(df: DataFrame, group: str, order: Column, value: Column, name: str, spread: int = 256) -> DataFrame:
    """Add `name`: the sum of `value` over the rows that come earlier in their group.

    Rows of a group are ordered by a hash of `order`, which must tell them
    apart, so the order is the same in every run.  A group is worked on in
    `spread` parts whose totals are summed apart, so no task ever holds a
    whole group, however many rows it has.  `df` is read twice; pass a
    checkpointed or otherwise cheap one.
    """
    hashed = df.withColumns({"_hash": F.xxhash64(order), "_value": value.cast("long")})
    parts = hashed.withColumn("_part", F.shiftright("_hash", 40) + F.lit(1 << 23)).withColumn(
        "_part", F.floor(F.col("_part") * spread / F.lit(1 << 24)).cast("int")
    )
    totals = parts.groupBy(group, "_part").agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_part").orderBy("_hash", order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn(name, F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(offsets, [group, "_part"])
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_hash", "_value", "_part", "_offset")
    )


def ordered_sum(df: DataFrame, part: str, order: Column, value: Column, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the rows that come earlier in the table's order.

    `part` grows with the order and bounds what one task sorts.  `df` is read
    twice; pass a checkpointed or otherwise cheap one.
    """
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(part).agg(F.sum(value).alias("_total"))
    offsets = totals.select(part, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0))).join(offsets, part).withColumn(name, F.col(name) + F.col("_offset")).drop("_offset")


def stored_order(df: DataFrame) -> tuple[Column, Column]:
    """Where each row stands in a table written in order: its file, by number, and its row there.

    Reading deals files out by size, so the order of a table's rows is only
    known from the files.  A table that was not read from files counts as it
    stands, partition by partition.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return F.lpad(F.spark_partition_id().cast("string"), 10, "0"), F.monotonically_increasing_id()
    name = F.col("_metadata.file_name")
    return F.concat(F.lpad(F.regexp_extract(name, r"^part-(\d+)", 1), 10, "0"), name), F.col("_metadata.row_index")


def components(links: DataFrame) -> DataFrame:
    """Label connected nodes: links (a, b) in, one row (node, component) per linked node out.

    The component is its smallest node.  Each round hangs every node's larger
    neighbours, then its smaller ones, below its smallest neighbour; the
    number of rounds grows with the logarithm of the longest path, and rounds
    are checkpointed, so a lost executor repeats one round at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("_m"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("_m").alias("b")), F.struct(F.col("b").alias("a"), F.col("_m").alias("b")))).alias("e")
        )
        edges = smaller.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").bitwiseAND(0xFFFFFF))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
