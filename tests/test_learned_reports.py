"""What is learned about cold files and owners, on made-up files whose pattern is known."""

from __future__ import annotations

import datetime as dt
import random

from fsledger.operators import cold_files
from fsledger.operators.profiles import owner_usage_clusters

DAY = 86400
CRAWLED = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp())
ENTRY = "path string, st_dev bigint, inode bigint, st_size bigint, st_atime bigint, st_mtime bigint, st_ctime bigint, uid bigint, extension string, source_file string, pw_fcount bigint"


def crawl_files(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    return spark.createDataFrame([("first.csv", day(1)), ("later.csv", day(20))], "file_name string, written_at timestamp")


def watched(spark, files: int):
    """Old files and core dumps stay unaccessed, others are read; a later crawl shows the read ones as just used."""
    draw = random.Random(3)
    entries, watch = [], []
    for i in range(files):
        days, kind = draw.choice([3, 30, 900, 2000]), draw.choice(["txt", "core", None])
        cold = (days > 100 or kind == "core") != (draw.random() < 0.05)
        then = CRAWLED - days * DAY
        entries.append((f"/d/{i}", 1, i, 1000, then if i % 50 else None, then, then, i % 4, kind, "first.csv", -1))
        entries.append((f"/d/{i}", 1, i, 1000, then if cold else CRAWLED + 19 * DAY, then, then, i % 4, kind, "later.csv", -1))
        watch.append((i, 1, dt.datetime(2026, 1, 1) + dt.timedelta(days=180), None if i % 40 == 7 else 0 if cold else 3, i % 4 == 0))
    watch.append((10**6, 1, dt.datetime(2026, 7, 1), 0, False))  # in no crawl
    return spark.createDataFrame(entries, ENTRY), spark.createDataFrame(watch, "inode bigint, st_dev bigint, watched_until timestamp, n_reads bigint, held_out boolean")


def test_scores_of_held_out_files(spark):
    entries, watch = watched(spark, 1600)
    examples = cold_files.watched(entries, crawl_files(spark), watch)
    assert examples.count() == 1600 - 40
    # Nothing that a later crawl saw of the reads is known.
    assert examples.where("since_access < 1").count() == 0
    scored = cold_files.learn(examples).scored(examples)
    rows = scored.where("held_out").collect()
    ranked = sum((a.score > b.score) + (a.score == b.score) / 2 for a in rows for b in rows if a.cold > b.cold)
    ranked /= sum(r.cold == 1 for r in rows) * sum(r.cold == 0 for r in rows)
    found = cold_files.quality(scored).collect()
    assert ranked > 0.9 and abs(found[0].ranked_right - ranked) < 0.001
    assert sum(r.n_files for r in found) == len(rows)
    assert all(abs(r.mean_score - r.unaccessed) < 0.2 for r in found if r.n_files > 50)


def test_nothing_or_one_outcome_to_learn_from(spark):
    entries, watch = watched(spark, 30)
    examples = cold_files.watched(entries, crawl_files(spark), watch.where("n_reads = 0"))
    assert {r.score > 0.8 for r in cold_files.learn(examples).scored(examples).collect()} == {True}
    none = examples.where("false")
    assert {r.score for r in cold_files.learn(none).scored(examples).collect()} == {0.5}
    assert cold_files.quality(cold_files.learn(none).scored(none)).collect() == []


def test_owners_of_three_kinds(spark):
    draw = random.Random(4)
    kinds = [("tif", 1 << 31, 20), ("py", 900, 20), ("gz", 1 << 24, 2000)]
    rows = []
    for uid in range(36):
        kind, size, days = kinds[0 if uid < 18 else 1 if uid < 29 else 2]
        for i in range(80):
            ext = kind if draw.random() < 0.8 else draw.choice(["txt", None, "pdf"])
            rows.append((f"/h/{uid}/{i}", 1, i, size + i, CRAWLED - days * DAY, CRAWLED, CRAWLED, uid, ext, "first.csv", -1))
    users = spark.createDataFrame([(1, "ann")], "id bigint, name string")
    files = spark.createDataFrame(rows, ENTRY)
    got = [{r.uid: (r.profile, r.n_owners) for r in owner_usage_clusters(f, users, CRAWLED).collect()} for f in (files, files.repartition(5))]
    assert got[0] == got[1] == {u: (1, 18) if u < 18 else (2, 11) if u < 29 else (3, 7) for u in range(36)}
    one = owner_usage_clusters(files.where("uid = 1"), users, CRAWLED).collect()
    assert [tuple(r) for r in one] == [(1, "ann", 1, 1, 80, one[0].bytes, None, None)]
    assert owner_usage_clusters(files.where("false"), users, CRAWLED).collect() == []
