"""The single-file activity download: positions, order, masking and file content."""

from __future__ import annotations

import csv
import math
from datetime import timezone

from pyspark.sql import functions as F

from fxtally.plans.analytics import ExchangeAnalytics
from fxtally.plans.export import activity_csv_export


def _file_rows(spark, path):
    local = path.replace("file:", "")
    with open(local, encoding="utf-8", newline="") as fh:
        return list(csv.reader(fh))


def test_export_matches_brute_force_order(spark, sf_mid, scratch):
    activity = ExchangeAnalytics.open(spark, sf_mid).activity
    out = f"{scratch}/activity.csv"
    rows = activity_csv_export(spark, activity, out).orderBy("position").collect()
    n = activity.count()
    assert [r["position"] for r in rows] == list(range(1, n + 1))

    plain = activity.collect()

    def key(r):
        churn = r["status"] == "Churned"
        ts = None if churn else r["timestamp_at"]
        return (r["year_month"], ts is None, ts or 0, r["user_id"], r["market_pair"],
                r["usd_volume"] is None, r["usd_volume"] or 0.0)

    expected = sorted(plain, key=key)
    for got, exp in zip(rows, expected):
        assert (got["year_month"], got["user_id"], got["market_pair"], got["status"]) == (
            exp["year_month"], exp["user_id"], exp["market_pair"], exp["status"])
        if exp["status"] == "Churned":
            assert got["timestamp_at"] == "-"
        else:
            assert got["timestamp_at"] == exp["timestamp_at"].astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")

    lines = _file_rows(spark, out)
    assert lines[0] == ["timestamp_at", "year_month", "user_id", "status", "market_pair", "usd_volume"]
    assert len(lines) == n + 1
    for line, r in zip(lines[1:], rows):
        assert line[0] == r["timestamp_at"] and line[1] == r["year_month"] and int(line[2]) == r["user_id"]
        assert line[3:5] == [r["status"], r["market_pair"]]
        if r["usd_volume"] is None:
            assert line[5] == ""
        else:
            assert math.isclose(float(line[5]), r["usd_volume"], rel_tol=1e-15)

    activity_csv_export(spark, activity, out)
    assert len(_file_rows(spark, out)) == n + 1


def test_export_time_text_is_utc(spark, sf_small, scratch):
    activity = ExchangeAnalytics.open(spark, sf_small).activity
    rows = activity_csv_export(spark, activity, f"{scratch}/a.csv")
    bad = rows.where(
        (F.col("timestamp_at") != "-") & ~F.col("timestamp_at").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$")
    )
    assert bad.count() == 0


def test_files_keep_the_spaces_of_text(spark, scratch):
    from fxtally.plans.export import write_single_csv

    pairs = [(" XBT/MYR", 1), ("XBT/ZAR ", 2), ('a "b", c', 3)]
    write_single_csv(spark, spark.createDataFrame(pairs, "market_pair string, n int").coalesce(1), f"{scratch}/pairs.csv")
    assert _file_rows(spark, f"{scratch}/pairs.csv")[1:] == [[p, str(n)] for p, n in pairs]
