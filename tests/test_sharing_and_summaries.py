"""Copies that name no customer, and monthly summaries that are written once per change."""

from __future__ import annotations

from pyspark.sql import functions as F

from fxtally.operators import periods
from fxtally.operators.reference_sql import reference_sql
from fxtally.operators.sharing import MEMO_KINDS, sealed
from fxtally.plans import jobs
from fxtally.plans.runs import current_run
from fxtally.plans.summaries import MonthlySummaries
from fxtally.sources.tables import load_exchange
from oracle import duckdb_frame, spark_frame


def test_copies_join_like_the_originals(spark, odd, scratch):
    tables = load_exchange(spark, odd)
    copy = jobs.shareable_ledger(spark, odd, f"{scratch}/copies", f"{scratch}/key")
    accounts = spark.read.parquet(f"{current_run(spark, f'{scratch}/copies')}/accounts")
    assert copy.columns == tables.ledger.columns and accounts.columns == tables.accounts.columns
    same = ["id", "foreign_id", "currency", "balance_delta", "timestamp_at", "created_at"]
    assert copy.select(same).exceptAll(tables.ledger.select(same)).count() == 0 and copy.count() == tables.ledger.count()
    sizes = lambda ledger, owners: sorted(
        r["count"] for r in ledger.join(owners.withColumnRenamed("id", "account_id").select("account_id", "user_id"), "account_id").groupBy("user_id").count().collect()
    )
    assert sizes(copy, accounts) == sizes(tables.ledger, tables.accounts)
    assert {r[0] for r in copy.select("description").distinct().collect()} <= {*MEMO_KINDS, None}
    old = {r[0] for r in tables.accounts.select("id").union(tables.accounts.select("user_id")).collect()} - {None}
    assert not old & {r[0] for r in accounts.select("id").union(accounts.select("user_id")).collect()}
    again = jobs.shareable_ledger(spark, odd, f"{scratch}/copies", f"{scratch}/key")
    assert again.exceptAll(copy).count() == 0
    other = jobs.shareable_ledger(spark, odd, f"{scratch}/copies", f"{scratch}/other")
    assert other.join(copy, "account_id", "left_semi").count() == 0


def test_sealed_numbers_are_a_permutation(spark):
    numbers = spark.range(20000).select(F.explode(F.array("id", -F.col("id") - 1, F.shiftleft("id", 40))).alias("n")).distinct()
    assert numbers.select(sealed(F.col("n"), F.lit("k")).alias("s")).distinct().count() == numbers.count()


def test_only_changed_months_are_stored_again(spark, scratch):
    stored = MonthlySummaries(spark, scratch)
    rows = [(u, m) for m, users in (("2020-01", range(50)), ("2020-02", range(25, 90)), ("2020-04", range(5))) for u in users]
    active = spark.createDataFrame(rows, "user_id long, year_month string")
    assert stored.refresh(periods.month_summaries(active)) == ["2020-01", "2020-02", "2020-04"]
    assert stored.refresh(periods.month_summaries(active)) == []
    found = {(r.from_month, r.to_month): r.customers for r in periods.active_customers_any_period(stored.table()).collect()}
    assert len(found) == 10 and found["2020-03", "2020-03"] == 0
    assert abs(found["2020-01", "2020-02"] - 90) <= 2 and found["2020-01", "2020-04"] == found["2020-01", "2020-02"]
    more = active.where("year_month <> '2020-04'").union(spark.createDataFrame([(99, "2020-02")], active.schema))
    assert stored.refresh(periods.month_summaries(more)) == ["2020-02"]
    assert sorted(r.year_month for r in stored.table().collect()) == ["2020-01", "2020-02"]


def test_periods_within_five_percent(spark, sf_mid, scratch):
    got = spark_frame(jobs.active_customers_any_period(spark, sf_mid, scratch))
    both = got.merge(duckdb_frame(reference_sql("active_customers_any_period"), sf_mid), on=["from_month", "to_month"], suffixes=("", "_exact"))
    assert len(both) == len(got)
    assert all(abs(e - x) <= (2 if x < 40 else 0.05 * x) for e, x in zip(both["customers"], both["customers_exact"]))
