"""Realised profit of currency sales: units sold are the oldest ones bought and still held.

All units a customer ever bought of a currency lie on one line, in order of
purchase.  A sale takes the next stretch of that line, so its cost is the cost
of all units up to the stretch's end less that of all units up to its start.
Both are looked up among the purchases; purchases and sales are never paired.

A customer's trades in a currency meet in one task, where all of this is worked
out without moving them again.  Only those too many for a task are spread over
several, which moves them at every step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtally.functions import month_key
from fxtally.operators.running import Running, in_order, running
from fxtally.operators.valuation import at_hourly_rate

#: Units are whole numbers of 1e-8 and costs of 1e-10 USD, so that running totals stay exact.
_PER_UNIT, _PER_USD = 1e8, 1e10
_WHOLE = "decimal(28,0)"

_KEYS = ["user_id", "currency"]


def _cost(units: Column, rate: Column) -> Column:
    return (units.cast("double") * rate * (_PER_USD / _PER_UNIT)).cast(_WHOLE)


def currency_trades(entries: DataFrame) -> DataFrame:
    """Per customer, currency and trade the units bought (above 0) or sold, and when."""
    net = F.round(F.sum("balance_delta") * _PER_UNIT).cast(_WHOLE)
    return entries.groupBy(*_KEYS, "foreign_id").agg(net.alias("units"), F.min("timestamp_at").alias("timestamp_at")).where("units <> 0")


def _unit_line(trades: DataFrame, arranged: Callable[..., DataFrame]) -> DataFrame:
    """Add where each trade's units begin and end on the line of units bought.

    Units sold beyond what was held are uncovered.  Up to any trade they add up
    to the furthest that the balance had fallen below zero until then.  For
    purchases, `cost` and `known` are the cost and number of all units with a
    known rate before them.
    """
    order = ["timestamp_at", "foreign_id"]
    units, zero = F.col("units"), F.lit(0).cast(_WHOLE)
    bought, rated = F.greatest(units, zero), F.when(F.col("rate").isNotNull() & (units > 0), units)
    held = running(
        arranged(trades, _KEYS, order), _KEYS, order,
        balance=Running("sum", units), bought=Running("sum", bought),
        cost=Running("sum", _cost(rated, F.col("rate")), exclusive=True), known=Running("sum", rated, exclusive=True),
    )
    short = running(held, _KEYS, order, lowest=Running("min", F.col("balance")), before=Running("min", F.col("balance"), exclusive=True))
    missing = lambda lowest: F.greatest(-F.coalesce(F.col(lowest), zero), zero)
    # bought - balance is all that was sold so far
    taken = F.col("bought") - F.col("balance") - missing("lowest")
    uncovered = missing("lowest") - missing("before")
    return short.select(
        *trades.columns, uncovered.alias("uncovered"),
        F.when(units > 0, F.col("bought") - units).otherwise(taken + units + uncovered).alias("begin"),
        F.when(units > 0, F.col("bought")).otherwise(taken).alias("end"),
        F.coalesce("cost", F.lit(0)).alias("cost"), F.coalesce("known", F.lit(0)).alias("known"),
    )


def _sales(line: DataFrame, arranged: Callable[..., DataFrame]) -> DataFrame:
    """Every sale with the cost and number of the rated units that it takes."""
    mark = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign"))
    marks = F.when(F.col("units") > 0, F.array(mark("begin", 0))).otherwise(F.array(mark("begin", -1), mark("end", 1)))
    looked_up = line.select("*", F.explode(marks).alias("m")).select(*line.columns, "m.at", "m.sign").drop("end")
    order = ["at", "foreign_id", "sign"]
    purchase = F.when(F.col("sign") == 0, F.struct("begin", "cost", "known", "rate"))
    found = running(arranged(looked_up, _KEYS, order), _KEYS, order, latest=Running("max", purchase)).where("sign <> 0")
    inside, rate = F.col("at") - F.coalesce("latest.begin", F.lit(0)), F.col("latest.rate")
    cost = F.coalesce("latest.cost", F.lit(0)) + F.coalesce(_cost(inside, rate), F.lit(0))
    known = F.coalesce("latest.known", F.lit(0)) + F.when(rate.isNotNull(), inside).otherwise(F.lit(0))
    signed = lambda c: F.sum(F.when(F.col("sign") > 0, c).otherwise(-c))
    return found.groupBy(*_KEYS, "foreign_id", "timestamp_at", "units", "uncovered", "rate").agg(signed(cost).alias("cost"), signed(known).alias("known"))


def _monthly(sales: DataFrame) -> DataFrame:
    usd = lambda value: F.coalesce(F.sum(F.when(F.col("rate").isNotNull(), value)), F.lit(0.0))
    months = sales.groupBy(*_KEYS, month_key(F.col("timestamp_at")).alias("year_month")).agg(
        (F.sum(-F.col("units")).cast("double") / _PER_UNIT).alias("units_sold"),
        (F.sum("uncovered").cast("double") / _PER_UNIT).alias("uncovered_units"),
        usd(F.col("known").cast("double") / _PER_UNIT * F.col("rate")).alias("proceeds_usd"),
        usd(F.col("cost").cast("double") / _PER_USD).alias("cost_usd"),
    )
    return months.withColumn("profit_usd", F.round(F.col("proceeds_usd") - F.col("cost_usd"), 6))


def realised_profit(entries: DataFrame, rates_by_hour: DataFrame, task_trades: int = 500_000) -> DataFrame:
    """Units sold, proceeds, cost and profit per customer, currency and month with a sale.

    Units never bought before their sale are uncovered and bring no proceeds;
    neither do units whose purchase or sale has no rate.  A customer with more
    than `task_trades` trades in a currency is worked out by several tasks.
    """
    trades = currency_trades(entries).checkpoint()
    busy = F.broadcast(trades.groupBy(*_KEYS).count().where(F.col("count") > task_trades).select(*_KEYS).checkpoint())
    together = lambda rows, keys, order: rows
    # rates are looked up where the trades have met, so they don't travel
    met = at_hourly_rate(trades.join(busy, _KEYS, "left_anti").repartition(*_KEYS), rates_by_hour)
    months = _monthly(_sales(_unit_line(met, together), together))
    if busy.isEmpty():
        return months
    line = _unit_line(at_hourly_rate(trades.join(busy, _KEYS, "left_semi"), rates_by_hour), in_order).checkpoint()
    return months.union(_monthly(_sales(line, in_order)))
