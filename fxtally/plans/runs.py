"""Output folders of job runs: each run writes to its own, so a rerun never disturbs a reader.

Below a job's folder lie one folder per run and `current.json`, which names the
latest complete one.  Old runs stay until the folder's owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fxtally.plans.progress import Progress


def _record(spark: SparkSession, folder: str) -> Progress:
    return Progress(spark, f"{folder.rstrip('/')}/current.json")


@contextmanager
def new_run(spark: SparkSession, folder: str) -> Iterator[str]:
    """A new folder below `folder` for one run's tables.

    It becomes the current run when the block ends, and never if it raises.
    """
    name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    yield f"{folder.rstrip('/')}/{name}"
    _record(spark, folder).write({"run": name})


def current_run(spark: SparkSession, folder: str) -> str | None:
    """The folder of the latest complete run below `folder`, or None before the first."""
    name = _record(spark, folder).read().get("run")
    return name and f"{folder.rstrip('/')}/{name}"


def write_run(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as a run of its own below `folder` and return the written table."""
    with new_run(df.sparkSession, folder) as path:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
