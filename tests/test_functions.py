"""Column expressions: UTC calendar fields, hour rounding, pairs, values and shares."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from fxtally.functions import (
    day_of_month,
    export_time_text,
    hour_of_day,
    hour_start,
    market_pair,
    month_key,
    month_label,
    months_apart,
    round_to_hour,
    shift_month,
    usd_value,
)


def _utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_round_to_hour_ties_to_even(spark):
    cases = {
        _utc(2020, 1, 10, 10, 30): _utc(2020, 1, 10, 10, 0),
        _utc(2020, 1, 10, 11, 30): _utc(2020, 1, 10, 12, 0),
        _utc(2020, 1, 10, 10, 29, 59, 999999): _utc(2020, 1, 10, 10, 0),
        _utc(2020, 1, 10, 10, 30, 0, 1): _utc(2020, 1, 10, 11, 0),
        _utc(2020, 1, 31, 23, 45): _utc(2020, 2, 1, 0, 0),
    }
    for given, expected in cases.items():
        got = _one(spark, round_to_hour(F.col("t")), given, "t timestamp")
        assert got.astimezone(timezone.utc) == expected, given


def test_calendar_fields_are_utc(spark):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = (
            spark.createDataFrame([(_utc(2020, 1, 31, 23, 45),)], "t timestamp")
            .select(
                month_key(F.col("t")).alias("m"),
                day_of_month(F.col("t")).alias("d"),
                hour_of_day(F.col("t")).alias("h"),
                hour_start(F.col("t")).alias("s"),
                export_time_text(F.col("t")).alias("x"),
            )
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert (row["m"], row["d"], row["h"]) == ("2020-01", 31, 23)
    assert row["s"].astimezone(timezone.utc) == _utc(2020, 1, 31, 23, 0)
    assert row["x"] == "2020-01-31 23:45:00.000000"


def test_month_arithmetic_and_labels(spark):
    row = (
        spark.createDataFrame([("2019-12", "2020-03")], "a string, b string")
        .select(
            shift_month(F.col("a"), 1).alias("next"),
            shift_month(F.col("a"), -12).alias("year_before"),
            months_apart(F.col("b"), F.col("a")).alias("apart"),
            month_label(F.col("b")).alias("label"),
        )
        .first()
    )
    assert row["next"] == "2020-01"
    assert row["year_before"] == "2018-12"
    assert row["apart"] == 3
    assert row["label"] == "Mar 2020"


def test_market_pair_keeps_codes_and_nulls(spark):
    rows = (
        spark.createDataFrame([("XBT", "ZAR"), (" XBT", "zar"), ("XBT", None)], "b string, c string")
        .select(market_pair(F.col("b"), F.col("c")).alias("p"))
        .collect()
    )
    assert [r["p"] for r in rows] == ["XBT/ZAR", " XBT/zar", None]


def test_usd_value_nulls_nan(spark):
    rows = (
        spark.createDataFrame(
            [(2.0, 3.0), (float("nan"), 3.0), (None, 3.0), (2.0, None), (2.0, 0.0)], "a double, r double"
        )
        .select(usd_value(F.col("a"), F.col("r")).alias("v"))
        .collect()
    )
    assert [r["v"] for r in rows] == [6.0, None, None, None, 0.0]
