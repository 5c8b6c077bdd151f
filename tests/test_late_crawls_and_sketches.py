"""Overdue crawls as their listing arrives, and estimates from stored sketches."""

from __future__ import annotations

import datetime as dt
import random

from fsledger.operators.sketches import crawl_sketches, estimates
from fsledger.streaming.late_crawls import announcements, current_alerts, start_late_crawl_alerts
from pyspark.sql import functions as F

LISTING = "file_name string, root_path string, written_at timestamp"
DAY = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def brute(rows):
    crawls = sorted({(r, w) for f, r, w in rows if r and f.endswith(".csv") and not f.startswith(("_", "."))})
    present = max((w for _, w in crawls), default=None)
    out = set()
    for root, written in crawls:
        later = [w for r, w in crawls if r == root and w > written]
        due = written + dt.timedelta(days=30)
        if due < present and not any(w <= due for w in later):
            out.add((root, written, due, min(later, default=None)))
    return out


def test_alerts_follow_the_arriving_listing(spark, tmp_path):
    deliveries = [
        [("a1.csv", "/a", DAY(0)), ("b1.csv", "/b", DAY(1)), ("_c.csv", "/c", DAY(0))],
        [("b2.csv", "/b", DAY(31))],  # in time to the second; "/a" is overdue now
        [("a3.csv", "/a", DAY(50)), ("b1again.csv", "/b", DAY(1))],
        [("a2.csv", "/a", DAY(29)), ("x.txt", None, DAY(400))],  # late row: "/a" was in time after all
        [("b9.csv", "/b", DAY(90))],
        [],
    ]
    drop, store, seen = f"{tmp_path}/drop", f"{tmp_path}/store", []
    for delivered in deliveries:
        spark.createDataFrame(delivered, LISTING).write.mode("append").parquet(drop)
        start_late_crawl_alerts(spark.readStream.schema(LISTING).parquet(drop), store, f"{tmp_path}/checkpoint").awaitTermination()
        seen += delivered
        assert {tuple(r) for r in current_alerts(spark, store).collect()} == brute(seen)
    told = [(r.root_path, r.last_crawl, r.status) for r in announcements(spark, store).orderBy("epoch", "root_path", "last_crawl").collect()]
    assert told == [("/a", DAY(0), "raised"), ("/a", DAY(0), "answered"), ("/a", DAY(0), "withdrawn"), ("/a", DAY(50), "raised"), ("/b", DAY(31), "raised")]


def test_estimates_of_merged_sketches(spark):
    draw = random.Random(5)
    rows = [(f"{i % 3}.csv", f"/d/{draw.randrange(9000)}", int(draw.lognormvariate(9, 3)), -1) for i in range(30_000)]
    inv = spark.createDataFrame([*rows, ("3.csv", "/d", 0, 4), ("4.csv", None, 7, -1)], "source_file string, path string, st_size bigint, pw_fcount bigint")
    got = estimates(crawl_sketches(inv), [F.lit("all").alias("which")]).first()
    names, sizes = {p for _, p, _, _ in rows}, sorted([s for _, _, s, _ in rows] + [7])
    assert (got.n_crawls, got.n_files, got.bytes) == (4, 30_001, sum(sizes))
    assert abs(got.distinct_names_est - len(names)) < 0.04 * len(names)
    for share, value in ((0.5, got.size_p50), (0.9, got.size_p90), (0.99, got.size_p99)):
        assert abs(sum(s <= value for s in sizes) / len(sizes) - share) < 0.015
