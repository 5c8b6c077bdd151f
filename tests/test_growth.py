"""Forecasts and unusual growth on small made-up histories."""

from __future__ import annotations

import datetime as dt

from fsledger.operators.growth import anomalous_growth, growth_forecast

CURRENT = "path string, uid bigint, pw_dirsum bigint, written_at timestamp"
STORED = "path string, imported_at timestamp, pw_dirsum bigint"


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def test_forecast_follows_a_straight_line(spark):
    history = spark.createDataFrame(
        [("/up", day(0), 100), ("/up", day(10), 200), ("/up", day(10), 200), ("/down", day(0), 900), ("/gone", day(0), 1)], STORED)
    current = spark.createDataFrame([("/up", 1, 300, day(20)), ("/down", 1, 100, day(20)), ("/once", 1, 7, day(20))], CURRENT)
    got = {r.path: (r.n_seen, r.forecast_bytes) for r in growth_forecast(history, current).collect()}
    assert got == {"/up": (3, 1200), "/down": (2, 0), "/once": (1, 7)}


def test_only_growth_unlike_both_peers_is_flagged(spark):
    # Owner 1's folders hardly grow and owner 2's all grow tenfold; one of owner 1's grows thousandfold.
    sizes = [(f"/one/{i}", 1, 1000 + i) for i in range(30)] + [(f"/two/{i}", 2, 10000 + i) for i in range(10)]
    sizes.append(("/one/burst", 1, 1_000_000))
    history = spark.createDataFrame([(p, day(0), 1000) for p, _, _ in sizes], STORED)
    current = spark.createDataFrame([(p, u, n, day(30)) for p, u, n in sizes], CURRENT)
    files = spark.createDataFrame(
        [(f"{p}/f.dat", "dat", n, -1) for p, _, n in sizes], "path string, extension string, st_size bigint, pw_fcount bigint")
    rows = anomalous_growth(history, current, files).collect()
    assert [(r.path, r.extension) for r in rows] == [("/one/burst", "dat")]
