"""What trades cost customers against the market price at the moment of trading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtally.functions import hour_start


def quotes_by_hour(rates: DataFrame) -> DataFrame:
    """What is known of a currency's price in each hour: (currency, hour, quotes, carried).

    `quotes` are the hour's own, in order of time; `carried` is the last price
    before the hour.  Hours run on without a gap to the one after the last
    quote of any currency, which stands for all later ones.  The table grows
    with currencies and hours, never with trading.
    """
    step = F.expr("INTERVAL 1 HOUR")
    usable = rates.where("average_price_per_usd > 0 and not isnan(average_price_per_usd)")
    instants = usable.groupBy("currency", F.col("reference_at").alias("at")).agg(F.max("average_price_per_usd").alias("price"))
    hours = instants.groupBy("currency", hour_start(F.col("at")).alias("hour")).agg(F.sort_array(F.collect_list(F.struct("at", "price"))).alias("quotes"))
    by_hour = Window.partitionBy("currency").orderBy("hour")
    closing = F.element_at("quotes", -1)["price"]
    end = instants.select(hour_start(F.max("at")) + step).scalar()
    until = F.coalesce(F.lead("hour").over(by_hour) - step, end)
    spans = hours.select("currency", "hour", "quotes", closing.alias("closing"), F.lag(closing).over(by_hour).alias("carried"), until.alias("until"))
    own = F.col("at") == F.col("hour")
    return spans.withColumn("at", F.explode(F.sequence("hour", "until", step))).select(
        "currency", F.col("at").alias("hour"), F.when(own, F.col("quotes")).alias("quotes"), F.when(own, F.col("carried")).otherwise(F.col("closing")).alias("carried")
    )


def latest_price(quotes: Column, carried: Column, at: Column) -> Column:
    """The last of an hour's quotes at or before `at`, or else the price carried into the hour."""
    return F.coalesce(F.try_element_at(F.filter(quotes, lambda q: q["at"] <= at), F.lit(-1))["price"], carried)


def value_at_market(entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `usd_value`: the absolute amount at the currency's latest quote so far, however old.

    An as-of join made of an equi-join on currency and hour, so the trades of a
    busy currency spread over its hours.
    """
    known = quotes_by_hour(rates)
    last = known.select(F.max("hour")).scalar()
    keyed = entries.withColumn("hour", F.least(hour_start(F.col("timestamp_at")), last))
    price = latest_price(F.col("quotes"), F.col("carried"), F.col("timestamp_at"))
    return keyed.join(known, ["currency", "hour"], "left").withColumn("usd_value", F.abs("balance_delta") * price).drop("hour", "quotes", "carried")


def trade_execution_cost(entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Per trade and customer the market value given, received and lost.

    A side with an entry that has no price is null, and so is the cost then.
    """
    delta, value = F.col("balance_delta"), F.col("usd_value")

    def side(of: Column) -> Column:
        return F.when(F.count_if(of & value.isNull()) == 0, F.sum(F.when(of, value)))

    sides = value_at_market(entries, rates).groupBy("foreign_id", "user_id").agg(side(delta < 0).alias("given_usd"), side(delta > 0).alias("received_usd"))
    return sides.withColumn("cost_usd", F.round(F.col("given_usd") - F.col("received_usd"), 6))
