"""Mix sources to target weights that change in the course of training.

Every step is a DataFrame operation.  Documents of a source are taken in hash
order, again from the front once the source is used up, until the source's
target is met; the source's weight schedule decides when in training each
copy comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.llm.common import WORD, running_sum

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: How a source's share moves from the start to the end of training, for each
#: place in WEIGHTS: the heavy sources fade while the light ones grow.
TRENDS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, passes: int = 3) -> DataFrame:
    """Share the words of all sources by weight: (key, source_size) in, weight and target added.

    No target exceeds `passes` times its source; what is over goes to the
    other sources by weight.  Sources are ranked by key.  In order of
    cap / weight, the capped sources come first, so one pass of running sums
    finds the common level.  The table has one row per source.
    """
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("_cap") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    rank = F.row_number().over(Window.orderBy("key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(filled), F.lit(0.0))
    shared = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    return (
        sizes.withColumns({"_place": (rank % len(weights)).cast("int"), "weight": weight, "_cap": F.col("source_size") * F.lit(float(passes))})
        .withColumn("_level", left / shared)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_cap", F.col("weight") * F.col("_level")))
        .drop("_cap", "_level")
    )


def progress(share: Column, first: Column, last: Column) -> Column:
    """When in training (0 to 1) a source has given `share` of its words.

    Its weight moves in a line from `first` to `last`, so the words given by
    time t are first * t + (last - first) * t^2 / 2 of their mean; this is
    that integral's inverse.
    """
    mean = (first + last) / 2
    return 2 * mean * share / (first + F.sqrt(first * first + 2 * (last - first) * mean * share))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, trends: tuple[tuple[float, float], ...] = TRENDS, passes: int = 3, key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Decide how often and when each document is trained on.

    A document's size is its number of words; a null text has none, and a null
    source is a source of its own that comes last.  Returns doc_id, size,
    source_size, target (words wanted of its source) and positions: one
    number from 0 to 1 for each time the document is taken, none if it isn't.
    The words taken from a source miss its target by less than one document.
    The columns in `key` tell rows apart and stand in the place of doc_id.
    """
    source = F.when(F.col("source").isNull(), "t").otherwise(F.concat(F.lit("s"), "source"))
    sized = docs.select(*key, source.alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sized.groupBy("key").agg(F.sum("size").alias("source_size")), weights, passes)
    first, last = (F.element_at(F.array(*[F.lit(float(t[i])) for t in trends]), F.col("_place") + 1) for i in (0, 1))
    placed = running_sum(sized, "key", F.struct(*key), F.col("size"), "_before").join(targets, "key")
    middle = F.col("_before") + F.col("size") / 2
    times = F.when(F.col("size") > 0, F.greatest(F.ceil((F.col("target") - middle) / F.col("source_size")), F.lit(0))).otherwise(0).cast("int")
    copies = F.when(F.col("_times") > 0, F.sequence(F.lit(0), F.col("_times") - 1)).otherwise(F.array().cast("array<int>"))
    return (
        placed.withColumns({"_times": times, "_middle": middle, "_first": first, "_last": last})
        .withColumn("positions", F.transform(copies, lambda n: progress((n * F.col("source_size") + F.col("_middle")) / F.col("target"), F.col("_first"), F.col("_last"))))
        .select(*key, "size", "source_size", "target", "positions")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The documents in training order, each as often as `mixing_plan` takes it.

    Columns are those of `docs`; ties in position keep a fixed order.  Rows
    without a doc_id are left out.  Rows that share one are told apart by a
    hash of all their columns; equal rows are each taken as often as planned.
    """
    values = [x for name in docs.columns for x in (F.col(name), F.col(name).isNull())]
    keyed = docs.withColumn("_row", F.xxhash64(*values))
    plan = mixing_plan(keyed, key=("doc_id", "_row"), **options).select("doc_id", "_row", F.explode("positions").alias("_position"))
    # equal rows are alike, so one of them stands for all in the join
    return keyed.dropDuplicates(["doc_id", "_row"]).join(plan, ["doc_id", "_row"]).orderBy("_position", "doc_id", "_row").select(*docs.columns)
