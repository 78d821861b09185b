"""The shared expressions against exact arithmetic in Python, over random and edge-case inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from marketlens.functions.expressions import month_start, rounded_ratio, whole_days


def _exact(n: int, d: int, places: int, times: int) -> Decimal | None:
    if d == 0:
        return None
    q = Decimal(n * times) / Decimal(d)
    # Decimal's ROUND_HALF_UP rounds ties away from zero.
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_rounded_ratio_matches_exact_decimal_rounding(spark):
    rnd = random.Random(11)
    pairs = [(1, 8), (-1, 8), (5, 1000), (-5, 1000), (125, 10000), (40054, 10001), (0, 7), (7, 0)]
    for _ in range(400):
        d = rnd.choice([1, 2, 3, 7, 200, 10001, rnd.randrange(1, 10**12)])
        n = rnd.randrange(-(10**14), 10**14)
        pairs.append((n, d if rnd.random() < 0.9 else -d))
    df = spark.createDataFrame(pairs, "n long, d long")
    for places, times in [(2, 1), (2, 100), (6, 1)]:
        got = df.select("n", "d", rounded_ratio("n", "d", places=places, times=times).alias("r")).collect()
        for r in got:
            assert r.r == _exact(r.n, r.d, places, times), (r.n, r.d, places, times, r.r)


def test_whole_days_truncate_toward_zero(spark):
    rnd = random.Random(5)
    base = dt.datetime(2032, 3, 27, 12, 0, 0)
    rows = []
    for _ in range(300):
        a = base + dt.timedelta(microseconds=rnd.randrange(-(10**13), 10**13))
        b = base + dt.timedelta(microseconds=rnd.randrange(-(10**13), 10**13))
        rows.append((a, b))
    rows.append((base, None))
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    for r in df.select("a", "b", whole_days("a", "b").alias("d")).collect():
        if r.b is None:
            assert r.d is None
            continue
        micros = (r.a - r.b) // dt.timedelta(microseconds=1)
        expected = abs(micros) // 86_400_000_000 * (1 if micros >= 0 else -1)
        assert r.d == expected


def test_month_start_keeps_local_time(spark):
    df = spark.createDataFrame([(dt.datetime(2032, 3, 31, 23, 59, 59),), (None,)], "t timestamp_ntz")
    got = [r.m for r in df.select(month_start("t").alias("m")).collect()]
    assert got == [dt.datetime(2032, 3, 1), None]
