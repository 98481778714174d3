"""Money that customers trade round in a circle until it is back where it started."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The house market maker's customer number.
MARKET_MAKER = 7


def currency_passes(entries: DataFrame, excluded: int = MARKET_MAKER) -> DataFrame:
    """Who passed a currency to whom in each trade: (currency, foreign_id, giver, taker, at, units).

    Givers have less of the currency after the trade, takers more.  Fees and
    the customer `excluded` don't take part.  A pass happens at the earliest
    entry of the two; `units` is the smaller of what one gave and the other took.
    """
    net = F.round(F.sum("balance_delta"), 8)
    sides = (
        entries.where(~F.col("fee") & (F.col("user_id") != excluded))
        .groupBy("foreign_id", "currency", "user_id")
        .agg(net.alias("net"), F.min("timestamp_at").alias("at"))
        .where("net <> 0")
    )
    both = sides.groupBy("foreign_id", "currency").agg(
        F.collect_list(F.when(F.col("net") < 0, F.struct("user_id", "net", "at"))).alias("givers"),
        F.collect_list(F.when(F.col("net") > 0, F.struct("user_id", "net", "at"))).alias("takers"),
    )
    pairs = both.select("foreign_id", "currency", F.explode("givers").alias("g"), "takers").select("foreign_id", "currency", "g", F.explode("takers").alias("t"))
    return pairs.select(
        "currency", "foreign_id", F.col("g.user_id").alias("giver"), F.col("t.user_id").alias("taker"),
        F.least("g.at", "t.at").alias("at"), F.least(-F.col("g.net"), F.col("t.net")).alias("units"),
    )


def _rounds(edges: DataFrame) -> list[DataFrame]:
    """Circles of 2, 3 and 4 customers, whatever the time: (currency, u0, u1, ...), once from each start.

    Longer ones are put together from paths over one customer in between, so
    no path of three steps is built that doesn't lead back.
    """

    def path(frame: DataFrame, *names: str) -> DataFrame:
        return frame.toDF("currency", *names)

    twos = path(edges, "u0", "u1").join(path(edges, "u1", "u2"), ["currency", "u1"]).where("u0 <> u2").select("currency", "u0", "u1", "u2")
    return [
        path(edges, "u0", "u1").join(path(edges, "u1", "u0"), ["currency", "u0", "u1"]),
        twos.join(path(edges, "u2", "u0"), ["currency", "u2", "u0"]),
        twos.join(path(twos, "u2", "u3", "u0"), ["currency", "u2", "u0"]).where("u1 <> u3"),
    ]


def trading_circles(passes: DataFrame) -> DataFrame:
    """Circles of two to four passes of one currency, each later than the one before.

    The customers who could form a circle at all are found first, on one row
    for each two of them; only their passes are then followed in time.
    """
    passes = passes.where("giver <> taker").checkpoint()
    edges = passes.select("currency", "giver", "taker").distinct().checkpoint()
    circles = []
    for n, chains in enumerate(_rounds(edges), start=2):
        for i in range(n):
            step = passes.select(
                "currency", F.col("giver").alias(f"u{i}"), F.col("taker").alias(f"u{(i + 1) % n}"),
                F.struct("foreign_id", "at", "units").alias(f"p{i}"),
            )
            chains = chains.join(step, ["currency", f"u{i}", f"u{(i + 1) % n}"])
            if i:
                chains = chains.where((F.col(f"p{i}.at") > F.col(f"p{i - 1}.at")) & ~F.col(f"p{i}.foreign_id").isin(*[F.col(f"p{k}.foreign_id") for k in range(i)]))
        circles.append(
            chains.select(
                "currency",
                F.array(*[f"u{i}" for i in range(n)]).alias("user_ids"),
                F.array(*[f"p{i}.foreign_id" for i in range(n)]).alias("foreign_ids"),
                F.col("p0.at").alias("started_at"),
                F.col(f"p{n - 1}.at").alias("ended_at"),
                F.least(*[F.col(f"p{i}.units") for i in range(n)]).alias("units"),
            )
        )
    return reduce(DataFrame.unionByName, circles)
