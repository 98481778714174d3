"""Selections of a report: the dashboard's month, pair, status and customer choices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_report(
    df: DataFrame,
    year_month: str | None = None,
    market_pair: str | None = None,
    status: str | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Keep the rows equal to each selection given; apply after shares and means are computed."""
    for column, value in (
        ("year_month", year_month),
        ("market_pair", market_pair),
        ("status", status),
        ("user_id", user_id),
    ):
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def monthly_series(df: DataFrame) -> DataFrame:
    """A customer's or pair's rows in month order (for a time-series chart)."""
    return df.orderBy("year_month")
