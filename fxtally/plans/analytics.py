"""The trading analytics as one lazily built plan over the four exchange tables.

``ExchangeAnalytics`` names each intermediate table of the pipeline once:

    ledger, accounts, trades -> legs -> active customer-months -> statuses
    rates -> hourly rates ----> priced legs -> trade facts -> activity

Every attribute is a lazy DataFrame; nothing is collected or cached, so a
report built from it is one Catalyst plan, pruned to the columns it reads.
A caller that runs many reports over the same data should persist or write
``legs``, ``facts`` or ``activity`` first, or start from ``with_trades_at``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.operators import comparison, lifecycle, valuation, volumes
from fxtally.sources.tables import ExchangeTables, load_exchange

# From so many accounts on, their owners are not broadcast to a written ledger.
MANY_ACCOUNTS = 1_000_000


class ExchangeAnalytics:
    """Shared intermediate tables of the trading analytics."""

    def __init__(
        self,
        tables: ExchangeTables,
        first_month: str | None = None,
        last_month: str | None = None,
    ):
        self.tables = tables
        self.first_month = first_month
        self.last_month = last_month

    @classmethod
    def open(cls, spark: SparkSession, base_path: str, **window) -> "ExchangeAnalytics":
        return cls(load_exchange(spark, base_path), **window)

    @cached_property
    def hourly_rates(self) -> DataFrame:
        return valuation.hourly_rates(self.tables.rates)

    @cached_property
    def legs(self) -> DataFrame:
        """Unpriced trade legs with owner, pair and calendar fields."""
        t = self.tables
        return valuation.trade_legs(t.accounts, t.ledger, t.trades)

    @cached_property
    def priced(self) -> DataFrame:
        """Legs with their USD value."""
        return valuation.price_legs(self.legs, self.hourly_rates)

    @cached_property
    def active(self) -> DataFrame:
        return lifecycle.monthly_active_users(self.legs)

    @cached_property
    def lifecycle_detail(self) -> DataFrame:
        return lifecycle.lifecycle_detail(self.active, self.first_month, self.last_month)

    @cached_property
    def statuses(self) -> DataFrame:
        return self.lifecycle_detail.select("user_id", "year_month", "status")

    @cached_property
    def priced_legs(self) -> DataFrame:
        return valuation.labelled_legs(self.priced, self.statuses)

    @cached_property
    def trades(self) -> DataFrame:
        """One row per trade, without a status."""
        return valuation.collapse_trades(self.priced)

    @cached_property
    def facts(self) -> DataFrame:
        return valuation.trade_facts(self.trades, self.statuses)

    @cached_property
    def activity(self) -> DataFrame:
        return lifecycle.customer_activity(self.facts, self.statuses)

    @cached_property
    def segments(self) -> DataFrame:
        return lifecycle.segment_counts(self.statuses)

    @cached_property
    def pair_months(self) -> DataFrame:
        return volumes.pair_month_volume(self.activity)

    @cached_property
    def client_avgs(self) -> DataFrame:
        return comparison.client_month_average(self.activity)

    @cached_property
    def status_avgs(self) -> DataFrame:
        return comparison.status_month_average(self.client_avgs)

    @cached_property
    def client_months(self) -> DataFrame:
        return volumes.client_monthly_volume(self.facts)

    def with_trades_at(self, path: str) -> "WrittenTrades":
        """Write the trades as a new table at `path`, and return the analytics that start from it."""
        return WrittenTrades(self, path)


class WrittenTrades(ExchangeAnalytics):
    """The analytics over trades written once, for jobs that write or use several of its tables.

    A trade keeps customer, month and day of each of its legs, so statuses need
    the ledger no more than facts do.  `legs` has these three columns only, and
    there are no priced legs.
    """

    def __init__(self, source: ExchangeAnalytics, path: str):
        super().__init__(source.tables, source.first_month, source.last_month)
        t = source.tables
        legs = valuation.trade_legs(t.accounts, t.ledger, t.trades, t.accounts.count() > MANY_ACCOUNTS)
        priced = valuation.price_legs(legs, source.hourly_rates)
        trades = valuation.collapse_trades(priced, legs=F.collect_list(F.struct("user_id", "year_month", "day")))
        trades.write.parquet(path)
        self._written = trades.sparkSession.read.schema(trades.schema).parquet(path)

    @cached_property
    def legs(self) -> DataFrame:
        return self._written.select(F.inline("legs"))

    @cached_property
    def trades(self) -> DataFrame:
        return self._written.drop("legs")
