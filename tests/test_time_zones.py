"""Reports do not depend on the session time zone: every calendar field is UTC."""

from __future__ import annotations

from pyspark.sql import functions as F

from fxtally.plans import jobs

REPORTS = ["customer_activity", "late_leg_audit", "trade_histogram", "ledger_csv_ingest"]


def _rows(df):
    cols = [
        F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.round(c, 9).alias(c) if t == "double" else F.col(c)
        for c, t in df.dtypes
    ]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_same_results_in_any_session_zone(spark, sf_small):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = {n: _rows(getattr(jobs, n)(spark, sf_small)) for n in REPORTS}
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for n in REPORTS:
            assert _rows(getattr(jobs, n)(spark, sf_small)) == base[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
