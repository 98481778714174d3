"""Monthly summaries kept on disk, of which only changed months are written again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.plans.progress import Progress
from fxtally.plans.runs import new_run


class MonthlySummaries:
    """The summaries below `folder`, each in the run that last changed its month.

    A summary table has the columns year_month and mark, which differs if the
    month's content does.  A record names the run of every month, so readers
    always see whole months and an interrupted refresh changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")
        self._record = Progress(spark, f"{self._folder}/months.json")

    def refresh(self, summaries: DataFrame) -> list[str]:
        """Store the months that are new or have changed, forget those that are gone; returns the stored ones."""
        known = self._record.read()
        summaries = summaries.checkpoint()
        marks = dict(summaries.select("year_month", "mark").collect())  # one row a month
        changed = sorted(m for m, mark in marks.items() if known.get(m, {}).get("mark") != mark)
        kept = {m: known[m] for m in marks if m not in changed}
        if changed:
            with new_run(self._spark, self._folder) as run:
                summaries.where(F.col("year_month").isin(changed)).coalesce(1).write.parquet(run)
            kept |= {m: {"mark": marks[m], "run": run} for m in changed}
        if kept != known:
            self._record.write(kept)
        return changed

    def table(self) -> DataFrame:
        """The stored summary of every month."""
        runs: dict[str, list[str]] = {}
        for month, entry in self._record.read().items():
            runs.setdefault(entry["run"], []).append(month)
        parts = [self._spark.read.parquet(run).where(F.col("year_month").isin(months)) for run, months in sorted(runs.items())]
        return reduce(DataFrame.unionByName, parts)
