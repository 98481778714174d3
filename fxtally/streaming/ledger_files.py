"""Ingest ledger export files as they arrive and merge their records into the ledger.

Each micro-batch holds whole export files.  A batch parses its lines and
writes, under its own ``batch_id=N`` folder, the valid records (with file
position), the quarantined lines and the per-file line counts.  A replay
after a restart rewrites the same folders, so every line is recorded
exactly once, and the checkpoint keeps finished files from being read again.

The merged ledger is resolved from that append-only record log with the
same rule as the batch merge, so after all files it equals the batch
merge of the starting ledger with every valid record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fxtally.operators.merge import ledger_upsert
from fxtally.sources.ledger_files import line_counts, parse_ledger_lines, quarantined_lines, valid_records
from fxtally.sources.tables import LEDGER
from fxtally.streaming.sinks import read_batches

RECORD_ROWS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())] + LEDGER.fields
)
QUARANTINE_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _dirs(state_dir: str):
    root = state_dir.rstrip("/")
    return {
        "records": f"{root}/records",
        "quarantine": f"{root}/quarantine",
        "counts": f"{root}/file_counts",
        "checkpoint": f"{root}/checkpoint",
    }


def start_ledger_file_merge(lines: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start or resume ingesting a stream of export lines (file_name, line_no, line)."""
    d = _dirs(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_ledger_lines(batch).persist()
        valid_records(parsed).write.mode("overwrite").parquet(f"{d['records']}/batch_id={batch_id}")
        quarantined_lines(parsed).write.mode("overwrite").parquet(f"{d['quarantine']}/batch_id={batch_id}")
        line_counts(parsed).write.mode("overwrite").parquet(f"{d['counts']}/batch_id={batch_id}")
        parsed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", d["checkpoint"]).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def received_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every valid record received so far, with its file position."""
    return read_batches(spark, _dirs(state_dir)["records"], RECORD_ROWS).drop("batch_id")


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every invalid line received so far, with file name, line number and raw text."""
    return read_batches(spark, _dirs(state_dir)["quarantine"], QUARANTINE_ROWS).drop("batch_id")


def merged_ledger(spark: SparkSession, state_dir: str, ledger: DataFrame) -> DataFrame:
    """The starting ledger merged with every record received so far."""
    return ledger_upsert(ledger, received_records(spark, state_dir))
