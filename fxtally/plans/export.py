"""The customer-activity download: ordered, churn fields masked, one CSV file.

Numbering rows 1..n in a global order is done without a single-partition
window: rows are range-partitioned and sorted on the order keys, the sorted
partitions are checkpointed so that every pass sees the same partitions,
and each row's position is its partition's offset (a running total over one
count per partition) plus its rank inside the partition.

The file is written in parallel as ordered part files and then joined into
one file with the Hadoop file-system API.  One file is what the download
asks for; that last copy is a sequential byte copy, so very large exports
should use the part-file folder directly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxtally.functions import export_time_text
from fxtally.sources.csv import CSV_TEXT

EXPORT_COLUMNS = ["timestamp_at", "year_month", "user_id", "status", "market_pair", "usd_volume"]
_ROW_BITS = 33


def _order(ts_key: str):
    return [
        F.col("year_month").asc(),
        F.col(ts_key).asc_nulls_last(),
        F.col("user_id").asc(),
        F.col("market_pair").asc(),
        F.col("usd_volume").asc_nulls_last(),
    ]


def positioned_activity(activity: DataFrame) -> DataFrame:
    """Activity rows in download form with a 1-based position in download order.

    Order: month, then time with Churned rows last in their month, then
    user_id, pair and volume.  timestamp_at becomes text
    'YYYY-MM-DD HH:MM:SS.ffffff' (UTC), or '-' on Churned rows.
    """
    churn = F.col("status") == "Churned"
    rows = activity.select(
        F.when(churn, F.lit(None)).otherwise(F.col("timestamp_at")).alias("ts_key"),
        "year_month",
        "user_id",
        "status",
        "market_pair",
        "usd_volume",
    )
    keys = _order("ts_key")
    ranked = (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("part", F.spark_partition_id())
        .withColumn("row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        "part",
        (F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    )
    local = F.col("row_id") - F.shiftleft(F.col("part").cast("long"), _ROW_BITS)
    return ranked.join(F.broadcast(offsets), "part").select(
        (F.coalesce(F.col("offset"), F.lit(0)) + local + 1).alias("position"),
        F.when(F.col("ts_key").isNull(), F.lit("-")).otherwise(export_time_text(F.col("ts_key"))).alias("timestamp_at"),
        "year_month",
        "user_id",
        "status",
        "market_pair",
        "usd_volume",
    )


def write_single_csv(spark: SparkSession, ordered: DataFrame, out_file: str) -> None:
    """Write `ordered` (already in file order by partition) as one UTF-8 CSV file with a header.

    Part files are written in parallel into a folder made for this run,
    then copied in partition order behind one header line into a temporary
    file that atomically replaces `out_file`, so a rerun replaces the file.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(out_file)
    fs = target.getFileSystem(conf)
    parent = target.getParent()
    run = uuid.uuid4().hex
    parts_dir = f"{parent.toString()}/.parts-{run}"
    tmp_file = jvm.org.apache.hadoop.fs.Path(f"{parent.toString()}/.{target.getName()}.{run}.tmp")

    ordered.write.option("header", False).options(**CSV_TEXT).option("emptyValue", "").csv(parts_dir)

    parts = sorted(
        (s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(parts_dir))),
        key=lambda p: p.getName(),
    )
    out = fs.create(tmp_file, True)
    try:
        out.write(bytearray((",".join(ordered.columns) + "\n").encode("utf-8")))
        for p in parts:
            if not p.getName().startswith("part-"):
                continue
            stream = fs.open(p)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(tmp_file, target, overwrite)
    fs.delete(jvm.org.apache.hadoop.fs.Path(parts_dir), True)


def activity_csv_export(spark: SparkSession, activity: DataFrame, out_file: str) -> DataFrame:
    """Write the activity download to `out_file` and return its rows with positions."""
    positioned = positioned_activity(activity)
    # Partitions of `positioned` already follow the position order.
    write_single_csv(spark, positioned.select(*EXPORT_COLUMNS), out_file)
    return positioned
