"""Report jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the Parquet tables under ``base_path`` and returns a DataFrame
of its report.  Most are lazy, and the caller decides where they are written.
The tables that other work builds on (legs, trade facts, activity, ingested
and merged ledger) are written by their job, below the job's own folder unless
the caller names one.  Each run has a folder of its own there (see
``plans.runs``), so results of earlier runs stay readable.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from fxtally.config import job_folder
from fxtally.operators import (
    affinities,
    audits,
    balances,
    circles,
    cohorts,
    comparison,
    distributions,
    execution,
    grouping,
    lifecycle,
    merge,
    periods,
    prices,
    profit,
    propensity,
    restatement,
    revenue,
    sessions,
    sharing,
    shifts,
    volumes,
)
from fxtally.operators.trade_entries import trade_entries
from fxtally.plans import downloads, export, incremental, selection
from fxtally.plans.analytics import ExchangeAnalytics
from fxtally.plans.progress import Progress
from fxtally.plans.runs import new_run, write_run
from fxtally.plans.summaries import MonthlySummaries
from fxtally.sources import ledger_files
from fxtally.sources.csv import load_exchange_csv
from fxtally.sources.tables import ExchangeTables, load_exchange, read_table


def _a(spark: SparkSession, base_path: str) -> ExchangeAnalytics:
    return ExchangeAnalytics.open(spark, base_path)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new table at `path` and return the table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Valuation and lifecycle


def hourly_rates(spark: SparkSession, base_path: str) -> DataFrame:
    return _a(spark, base_path).hourly_rates


def priced_legs(spark: SparkSession, base_path: str, out_path: str | None = None) -> DataFrame:
    """Write the legs table and return it."""
    return write_run(_a(spark, base_path).priced_legs, out_path or job_folder(spark, "priced_legs", base_path))


def trade_facts(spark: SparkSession, base_path: str, out_path: str | None = None) -> DataFrame:
    """Write the table of trade facts and return it."""
    return write_run(_a(spark, base_path).facts, out_path or job_folder(spark, "trade_facts", base_path))


def monthly_active_users(spark: SparkSession, base_path: str) -> DataFrame:
    return _a(spark, base_path).active


def weekly_active_users(spark: SparkSession, base_path: str) -> DataFrame:
    return lifecycle.weekly_active_users(_a(spark, base_path).legs)


def lifecycle_status(spark: SparkSession, base_path: str) -> DataFrame:
    return _a(spark, base_path).statuses


def customer_activity(spark: SparkSession, base_path: str, out_path: str | None = None) -> DataFrame:
    """Write the activity table and return it."""
    return write_run(_a(spark, base_path).activity, out_path or job_folder(spark, "customer_activity", base_path))


def month_close_restatement(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return restatement.month_close_restatement(a.priced, a.statuses, a.facts)


def segment_counts(spark: SparkSession, base_path: str) -> DataFrame:
    return _a(spark, base_path).segments


def churn_rate(spark: SparkSession, base_path: str) -> DataFrame:
    return lifecycle.churn_rate(_a(spark, base_path).segments)


def month_last_trade(spark: SparkSession, base_path: str) -> DataFrame:
    return lifecycle.month_last_trade(_a(spark, base_path).facts)


# Volumes and shares


def pair_month_volume(spark: SparkSession, base_path: str) -> DataFrame:
    return _a(spark, base_path).pair_months


def pair_share_by_month(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.pair_share_by_month(_a(spark, base_path).pair_months)


def month_share_by_pair(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.month_share_by_pair(_a(spark, base_path).pair_months)


def hourly_volume(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.hourly_volume(_a(spark, base_path).facts)


def hourly_volume_share(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.hourly_volume_share(volumes.hourly_volume(_a(spark, base_path).facts))


def daily_volume(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.daily_volume(_a(spark, base_path).facts)


def daily_volume_share(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.daily_volume_share(volumes.daily_volume(_a(spark, base_path).facts))


def status_pair_volume(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.status_pair_volume(_a(spark, base_path).activity)


def status_share_by_pair(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.status_share_by_pair(volumes.status_pair_volume(_a(spark, base_path).activity))


def client_pair_volume(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.client_pair_volume(_a(spark, base_path).activity)


def client_share_by_pair(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.client_share_by_pair(volumes.client_pair_volume(_a(spark, base_path).activity))


def pairs_per_client(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.pairs_per_client(_a(spark, base_path).activity)


def pair_count_distribution(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.pair_count_distribution(volumes.pairs_per_client(_a(spark, base_path).activity))


def pair_count_share(spark: SparkSession, base_path: str) -> DataFrame:
    per_client = volumes.pairs_per_client(_a(spark, base_path).activity)
    return volumes.pair_count_share(volumes.pair_count_distribution(per_client))


def top_pairs(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.top_pairs(_a(spark, base_path).activity)


def pair_hour_volume(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.pair_hour_volume(_a(spark, base_path).facts)


def client_monthly_volume(spark: SparkSession, base_path: str) -> DataFrame:
    return _a(spark, base_path).client_months


def status_month_volume(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.status_month_volume(_a(spark, base_path).activity)


def pair_month_growth(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.pair_month_growth(_a(spark, base_path).pair_months)


def top_clients_monthly(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.top_clients_monthly(_a(spark, base_path).client_months)


def dimension_values(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.dimension_values(_a(spark, base_path).facts)


def approx_active_by_pair(spark: SparkSession, base_path: str) -> DataFrame:
    return volumes.approx_active_by_pair(_a(spark, base_path).legs)


def pair_daily_candles(spark: SparkSession, base_path: str) -> DataFrame:
    return prices.pair_daily_candles(prices.trade_prices(_a(spark, base_path).legs))


def customer_month_balances(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return balances.customer_month_balances(a.tables.ledger, a.tables.accounts, a.hourly_rates)


# What single customers do


def _trade_entries(a: ExchangeAnalytics) -> DataFrame:
    return trade_entries(a.tables.ledger, a.tables.accounts, a.tables.trades)


def trade_execution_cost(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return execution.trade_execution_cost(_trade_entries(a), a.tables.rates)


def realised_profit(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return profit.realised_profit(_trade_entries(a), a.hourly_rates)


def trading_circles(spark: SparkSession, base_path: str) -> DataFrame:
    return circles.trading_circles(circles.currency_passes(_trade_entries(_a(spark, base_path))))


def trading_sessions(spark: SparkSession, base_path: str) -> DataFrame:
    return sessions.trading_sessions(_a(spark, base_path).priced)


def pair_affinities(spark: SparkSession, base_path: str) -> DataFrame:
    return affinities.pair_affinities(_a(spark, base_path).legs)


def pair_volume_shifts(spark: SparkSession, base_path: str) -> DataFrame:
    return shifts.pair_volume_shifts(_a(spark, base_path).pair_months)


# Comparisons


def client_month_average(spark: SparkSession, base_path: str) -> DataFrame:
    return _a(spark, base_path).client_avgs


def month_average(spark: SparkSession, base_path: str) -> DataFrame:
    return comparison.month_average(_a(spark, base_path).activity)


def status_month_average(spark: SparkSession, base_path: str) -> DataFrame:
    return _a(spark, base_path).status_avgs


def clients_below_mean(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return comparison.clients_below_mean(a.client_avgs, a.status_avgs)


def client_comparison(spark: SparkSession, base_path: str) -> DataFrame:
    return comparison.client_comparison(_a(spark, base_path).activity)


def latest_client_snapshot(spark: SparkSession, base_path: str) -> DataFrame:
    return comparison.latest_client_snapshot(comparison.client_comparison(_a(spark, base_path).activity))


def returning_volume_summary(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return comparison.returning_volume_summary(comparison.clients_below_mean(a.client_avgs, a.status_avgs))


# Distributions


def trade_histogram(spark: SparkSession, base_path: str) -> DataFrame:
    return distributions.trade_histogram(_a(spark, base_path).facts)


def client_volume_density(spark: SparkSession, base_path: str) -> DataFrame:
    return distributions.client_volume_density(_a(spark, base_path).client_avgs)


def density_summary(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return distributions.density_summary(distributions.client_volume_density(a.client_avgs), a.status_avgs)


def client_volume_quantiles(spark: SparkSession, base_path: str) -> DataFrame:
    return distributions.client_volume_quantiles(_a(spark, base_path).client_avgs)


# Cohorts and transitions


def status_transition_matrix(spark: SparkSession, base_path: str) -> DataFrame:
    return cohorts.status_transition_matrix(_a(spark, base_path).statuses)


def cohort_retention(spark: SparkSession, base_path: str) -> DataFrame:
    return cohorts.cohort_retention(_a(spark, base_path).active)


def customer_lifetime_summary(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return cohorts.customer_lifetime_summary(a.statuses, a.facts)


def churned_prior_volume(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return cohorts.churned_prior_volume(a.statuses, a.client_months)


def new_client_first_pair(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return cohorts.new_client_first_pair(a.statuses, a.facts)


def new_client_survival(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return cohorts.new_client_survival(a.statuses, a.facts)


def active_customers_any_period(spark: SparkSession, base_path: str, state_dir: str | None = None) -> DataFrame:
    """Active customers of every period of months, from stored summaries; a rerun writes only changed months."""
    stored = MonthlySummaries(spark, state_dir or job_folder(spark, "active_customers_any_period", base_path))
    stored.refresh(periods.month_summaries(_a(spark, base_path).active))
    return periods.active_customers_any_period(stored.table())


def reactivation_gaps(spark: SparkSession, base_path: str) -> DataFrame:
    return cohorts.reactivation_gaps(_a(spark, base_path).lifecycle_detail)


# Data-quality audits


def _checked(audit: DataFrame, limits: dict[str, int], fail: bool) -> DataFrame:
    audit = audit.checkpoint()
    audits.enforce_limits(audit, limits, fail)
    return audit


def ledger_quality_audit(
    spark: SparkSession, base_path: str, limits: dict[str, int] = audits.LEDGER_LIMITS, fail: bool = False
) -> DataFrame:
    """Audit the ledger; warn, or raise when `fail` is set, about counts over `limits`."""
    t = load_exchange(spark, base_path)
    return _checked(audits.ledger_quality_audit(t.ledger, t.accounts, t.trades), limits, fail)


def reference_table_audit(
    spark: SparkSession, base_path: str, limits: dict[str, int] = audits.REFERENCE_LIMITS, fail: bool = False
) -> DataFrame:
    """Audit accounts, trades and rates; warn, or raise when `fail` is set, about counts over `limits`."""
    t = load_exchange(spark, base_path)
    return _checked(audits.reference_table_audit(t.accounts, t.trades, t.rates), limits, fail)


def account_owner_conflicts(spark: SparkSession, base_path: str) -> DataFrame:
    t = load_exchange(spark, base_path)
    return audits.account_owner_conflicts(t.accounts, t.ledger)


def trade_leg_shape_audit(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return audits.trade_leg_shape_audit(a.legs, a.tables.trades)


def unpriced_leg_audit(spark: SparkSession, base_path: str) -> DataFrame:
    return audits.unpriced_leg_audit(_a(spark, base_path).priced)


def rate_coverage_gaps(spark: SparkSession, base_path: str) -> DataFrame:
    return audits.rate_coverage_gaps(_a(spark, base_path).hourly_rates)


def currency_month_flow(spark: SparkSession, base_path: str) -> DataFrame:
    return audits.currency_month_flow(read_table(spark, base_path, "ledger_entries"))


def non_trade_flows(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    t = a.tables
    return audits.non_trade_flows(t.ledger, t.accounts, t.trades, a.hourly_rates)


def trading_fee_revenue(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    t = a.tables
    return revenue.trading_fee_revenue(t.ledger, t.accounts, t.trades, a.hourly_rates)


def market_maker_share(spark: SparkSession, base_path: str) -> DataFrame:
    a = _a(spark, base_path)
    return volumes.market_maker_share(a.priced, a.facts)


def late_leg_audit(spark: SparkSession, base_path: str) -> DataFrame:
    return audits.late_leg_audit(read_table(spark, base_path, "ledger_entries"))


# Export files and ledger merges


def shareable_ledger(spark: SparkSession, base_path: str, out_dir: str | None = None, key_dir: str | None = None) -> DataFrame:
    """Write copies of ledger and accounts that name no customer; return the ledger's.

    The secret key that links old and new numbers lies in `key_dir`, by default
    a folder of its own, and is made by the first run.  Keep it from those who
    get the copies.  All runs with one key give a customer the same number.
    The plan reads the key from its file, so that logs don't show it.
    """
    path = f"{(key_dir or job_folder(spark, 'sharing_key')).rstrip('/')}/key.json"
    Progress(spark, path).write({"key": secrets.token_hex(32)}, replace=False)
    key = spark.read.schema("key string").json(path).scalar()
    tables = load_exchange(spark, base_path)
    with new_run(spark, out_dir or job_folder(spark, "shareable_ledger", base_path)) as folder:
        _written(sharing.shareable_accounts(tables.accounts, key), f"{folder}/accounts")
        return _written(sharing.shareable_ledger(tables.ledger, key), f"{folder}/ledger_entries")


def activity_csv_export(spark: SparkSession, base_path: str) -> DataFrame:
    """Write the activity download as one CSV file in the job folder; return its rows."""
    out_file = f"{job_folder(spark, 'activity_csv_export', base_path)}/customer_activity.csv"
    return export.activity_csv_export(spark, _a(spark, base_path).activity, out_file)


def ledger_csv_ingest(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Write the export files' records, their malformed lines and counts per file; return all lines."""
    parsed = ledger_files.parse_ledger_lines(read_table(spark, base_path, "ledger_files"))
    with new_run(spark, out_dir or job_folder(spark, "ledger_csv_ingest", base_path)) as folder:
        return ledger_files.write_ingest(parsed, folder).drop("line")


def ledger_upsert(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged ledger and, beside it, the records that contradict it; return the ledger."""
    parsed = ledger_files.parse_ledger_lines(read_table(spark, base_path, "ledger_files"))
    ledger = read_table(spark, base_path, "ledger_entries")
    with new_run(spark, out_dir or job_folder(spark, "ledger_upsert", base_path)) as folder:
        records = _written(ledger_files.valid_records(parsed), f"{folder}/records")
        _written(merge.conflicting_replays(ledger, records), f"{folder}/conflicts")
        return _written(merge.ledger_upsert(ledger, records), f"{folder}/ledger")


def activity_from_csv(spark: SparkSession, folder: str, lines: DataFrame, out_dir: str) -> DataFrame:
    """Customer activity from the CSV files in `folder` and the ledger export `lines`.

    Writes in the run's folder under `out_dir`: `activity`, the ingested export
    lines, and `quarantine` with every malformed row and the counts per file.
    """
    with new_run(spark, out_dir) as run:
        tables = load_exchange_csv(spark, folder, f"{run}/quarantine")
        parsed = ledger_files.write_ingest(ledger_files.parse_ledger_lines(lines), f"{run}/exports")
        merged = _written(merge.ledger_upsert(tables.ledger, ledger_files.valid_records(parsed)), f"{run}/ledger")
        activity = ExchangeAnalytics(ExchangeTables(tables.accounts, merged, tables.trades, tables.rates)).activity
        return _written(activity, f"{run}/activity")


# Month-by-month jobs


def monthly_status_rollforward(spark: SparkSession, base_path: str, state_dir: str | None = None) -> DataFrame:
    """Statuses rolled forward month by month; a rerun resumes from the last finished month."""
    roll = incremental.StatusRollForward(spark, state_dir or job_folder(spark, "monthly_status_rollforward", base_path))
    roll.run(_a(spark, base_path).active)
    return roll.table()


def activity_incremental_refresh(spark: SparkSession, base_path: str, state_dir: str | None = None) -> DataFrame:
    """The activity table maintained month by month; a rerun does only what is left or has changed."""
    refresh = incremental.ActivityRefresh(spark, state_dir or job_folder(spark, "activity_incremental_refresh", base_path))
    refresh.run(load_exchange(spark, base_path))
    return refresh.table()


# Models


def churn_propensity(spark: SparkSession, base_path: str, model_dir: str | None = None) -> DataFrame:
    """Churn scores of the second-to-last month's active customers from a freshly trained model.

    The trades and the example table are written once to the model folder, so
    features, fitting, scoring and evaluation read them instead of recomputing
    the pipeline.
    """
    with new_run(spark, model_dir or job_folder(spark, "churn_propensity", base_path)) as folder:
        a = _a(spark, base_path).with_trades_at(f"{folder}/trades")
        examples = _written(propensity.churn_examples(a.lifecycle_detail, a.legs, a.facts), f"{folder}/examples")
        return propensity.train_and_score(examples, folder)[0]


def customer_groups(spark: SparkSession, base_path: str, model_dir: str | None = None) -> DataFrame:
    """Customers in four groups of like trading; saves the model in the model folder."""
    with new_run(spark, model_dir or job_folder(spark, "customer_groups", base_path)) as folder:
        measures = _written(grouping.customer_measures(_a(spark, base_path).facts), f"{folder}/measures")
        return grouping.group_customers(measures, folder)


def dashboard_selection(
    spark: SparkSession,
    base_path: str,
    month: str | None = None,
    pair: str | None = None,
    status: str | None = None,
    customer: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """All dashboard figures for a selection, whose parts default to the first row of the activity download.

    Every report is also written as a CSV download for the selection.
    """
    a = _a(spark, base_path)
    with new_run(spark, out_dir or job_folder(spark, "dashboard_selection", base_path)) as folder:
        facts, activity = downloads.write_tables(a, folder)
        chosen = selection.opening_selection(activity, year_month=month, market_pair=pair, status=status, user_id=customer)
        downloads.write_reports(spark, facts, activity, folder, chosen)
        return selection.selected_figures(facts, activity, chosen)


def dashboard_downloads(
    spark: SparkSession, base_path: str, out_dir: str | None = None, selection: downloads.Selection | None = None
) -> DataFrame:
    """Every dashboard download for `selection`, or for the busiest one; returns (download, rows, path)."""
    with new_run(spark, out_dir or job_folder(spark, "dashboard_downloads", base_path)) as folder:
        return downloads.write_downloads(spark, _a(spark, base_path), folder, selection)
