"""Exactly-once sinks and sources shared by the streaming jobs.

Every stream writes each micro-batch to its own ``batch_id=N`` folder with
overwrite.  Spark replays a batch after a restart with the same id and the
same input (the checkpoint records its offsets), so a replay replaces its
own earlier output instead of adding to it: the output is exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1
) -> DataFrame:
    """Parquet files arriving under `path`, oldest first, `files_per_batch` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def batch_writer(
    out_dir: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None, partition_by: str | None = None
):
    """A foreachBatch function writing each batch to ``out_dir/batch_id=N`` (overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch, batch_id) if prepare else batch
        writer = rows.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def start_batches(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    output_mode: str = "append",
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
    partition_by: str | None = None,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start `stream` with the batch-per-folder sink and a checkpoint."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(out_dir, prepare, partition_by))
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """All batches written by a batch-per-folder sink, with their batch_id."""
    if not _exists(spark, out_dir):
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("batch_id", F.lit(None).cast("long"))
    batches = spark.read.schema(schema).parquet(out_dir)
    return batches.select(*schema.fieldNames(), F.col("batch_id").cast("long"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
