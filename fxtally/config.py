"""Where stateful jobs keep their tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stateful jobs (streams, incremental refreshes, exports) keep their
    progress and tables below it, so a job restarted on another machine
    finds them.  The setting is read, never changed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for stateful jobs")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for `job` that is stable for the same inputs, so reruns resume."""
    key = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/fxtally/{job}/{key}"
