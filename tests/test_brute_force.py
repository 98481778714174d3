"""Hour rounding and the lifecycle against plain-Python statements, on seeded random input."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fxtally.functions import round_to_hour
from fxtally.operators import lifecycle

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _nearest_hour(t: datetime) -> datetime:
    us = (t - EPOCH) // timedelta(microseconds=1)
    q, r = divmod(us, 3_600_000_000)
    if 2 * r > 3_600_000_000 or (2 * r == 3_600_000_000 and q % 2 == 1):
        q += 1
    return EPOCH + timedelta(microseconds=q * 3_600_000_000)


def test_round_to_hour_matches_python(spark):
    rng = random.Random(7)
    base = datetime(2019, 9, 1, tzinfo=timezone.utc)
    times = []
    for _ in range(3000):
        t = base + timedelta(seconds=rng.randrange(400 * 86400), microseconds=rng.randrange(1_000_000))
        times.append(t)
        times.append(t.replace(minute=30, second=0, microsecond=0))
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp").select(
        "t", round_to_hour(F.col("t")).alias("r")
    ).collect()
    for row in rows:
        assert row["r"].astimezone(timezone.utc) == _nearest_hour(row["t"].astimezone(timezone.utc))


def _month(i: int) -> str:
    return f"{2019 + (i + 9) // 12:04d}-{(i + 9) % 12 + 1:02d}"


def _statuses(active: dict[int, set[int]]):
    months = sorted({m for ms in active.values() for m in ms})
    first, last = months[0], months[-1]
    out = set()
    for user, ms in active.items():
        for m in ms:
            if m == first or (m - 1) in ms:
                s = "Returning"
            elif not any(p < m for p in ms):
                s = "New"
            else:
                s = "Reactivated"
            out.add((user, _month(m), s))
            if m < last and (m + 1) not in ms:
                out.add((user, _month(m + 1), "Churned"))
    return out


def test_lifecycle_matches_set_rules(spark):
    rng = random.Random(11)
    active = {}
    for user in range(400):
        n = rng.randrange(1, 8)
        active[user] = {rng.randrange(14) for _ in range(n)}
    active[999] = {0, 13}
    rows = [(u, _month(m)) for u, ms in active.items() for m in ms]
    got = lifecycle.lifecycle_status(spark.createDataFrame(rows, "user_id long, year_month string"))
    assert {tuple(r) for r in got.collect()} == _statuses(active)
