"""Moved directories, families of names and archive plans on small made-up inventories."""

from __future__ import annotations

import datetime as dt
import random
from itertools import accumulate

from fsledger.operators.archiving import archive_plan, name_families
from fsledger.operators.changes import moved_trees
from fsledger.operators.ranking import with_running_totals
from pyspark.sql import functions as F

DAY = 86400
FILES = "path string, st_size bigint, st_atime bigint, st_mtime bigint"


def crawled(spark, before, after):
    """Two crawls of ``/r``; directories have a size of None."""
    crawls = spark.createDataFrame(
        [(f"{n}.csv", "/r", 1, dt.datetime(2026, 1, n), 1, "typed") for n in (1, 2)],
        "file_name string, root_path string, st_dev bigint, written_at timestamp, bytes bigint, delivered_as string")
    rows = [(f"{n}.csv", p, i, size or 0, 1, 1, 7, 0 if size is None else -1) for n, found in ((1, before), (2, after)) for p, i, size in found]
    return spark.createDataFrame(rows, "source_file string, path string, inode bigint, st_size bigint, st_ctime bigint, st_mtime bigint, st_dev bigint, pw_fcount bigint"), crawls


def test_moved_directories(spark):
    before = [("/r", 1, None), ("/r/a", 2, None), ("/r/a/in", 3, None), ("/r/a/in/deep", 4, None), ("/r/a/out", 5, None), ("/r/gone", 6, None), ("/r/same", 7, None),
              ("/r/a/x", 20, 10), ("/r/a/in/y", 21, 20), ("/r/a/in/deep/z", 22, 40), ("/r/a/w", 23, 80), ("/r/same/s", 24, 5)]
    after = [("/r", 1, None), ("/r/b", 2, None), ("/r/b/in", 3, None), ("/r/b/in/deep", 4, None), ("/r/far", 5, None), ("/r/new", 8, None), ("/r/same", 7, None),
             ("/r/b/x", 20, 10), ("/r/b/in/y", 21, 21), ("/r/b/in/deep/z", 22, 40), ("/r/b/w", 99, 80), ("/r/b/fresh", 30, 160), ("/r/bb", 31, 3), ("/r/same/s", 24, 5)]
    got = moved_trees(*crawled(spark, before, after)).collect()
    assert sorted(tuple(r) for r in got) == [("/r", 7, 2, "/r/a", "/r/b", 5, 311, 50), ("/r", 7, 5, "/r/a/out", "/r/far", 0, 0, 0)]


def test_a_directory_moved_within_a_moved_one(spark):
    before = [("/r/a", 1, None), ("/r/a/c", 2, None), ("/r/a/c/d", 3, None), ("/r/a/c/d/f", 9, 4)]
    after = [("/r/b", 1, None), ("/r/b/e", 2, None), ("/r/b/e/d", 3, None), ("/r/b/e/d/f", 9, 4)]
    got = moved_trees(*crawled(spark, before, after)).collect()
    # The file counts for both; in "/r/b" it isn't where it was in "/r/a".
    assert sorted(tuple(r)[3:] for r in got) == [("/r/a", "/r/b", 1, 4, 0), ("/r/a/c", "/r/b/e", 1, 4, 4)]


def test_families_of_names(spark):
    names = {"run_07.h5": 3, "run_8.h5": 2, "run_9.h6": 9, "app.log.1": 1, "app.log.12": 1, "a1b2": 1, "a10b": 5, "a3b4": 1, "x.": 1, "y1.": 1, "y2.": 2, "v1.mp3": 1, "v1.mp4": 1, "#.h5": 0, "run_#.h5": 1}
    rows = [(f"/d/{n}", 10 + i, None, t) for i, (n, t) in enumerate(names.items())] + [("/e/run_1.h5", 1, None, 1)]
    got = name_families(spark.createDataFrame(rows, FILES)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("/d", "a#b#", 2, 32, "a3b4", 15), ("/d", "app.log.#", 2, 27, "app.log.12", 13), ("/d", "run_#.h5", 3, 45, "run_07.h5", 35), ("/d", "y#.", 2, 39, "y2.", 19)]


def test_fewest_folders_to_archive(spark):
    draw = random.Random(2)
    sizes = {f"/d{i}": draw.choice([1, 5, 5, 5, 40, 300]) for i in range(300)}
    rows = [(f"{d}/{n}", s, 0, 0) for d, s in sizes.items() for n in range(2)] + [("/warm/x", 10**9, 999 * DAY, 0), ("/d1/unknown", 10**9, None, 0)]
    got = [tuple(r) for r in archive_plan(spark.createDataFrame(rows, FILES).repartition(7), 1000 * DAY).orderBy("rank").collect()]
    order = sorted(sizes, key=lambda d: (-sizes[d], d))
    freed = list(accumulate(2 * sizes[d] for d in order))
    needed = next(i for i, f in enumerate(freed) if 10 * f >= 9 * freed[-1]) + 1
    assert got == [(i + 1, order[i], 2, 2 * sizes[order[i]], freed[i]) for i in range(needed)]
    nothing = [("/a/x", 0, 0, 0), ("/b/y", 5, None, 0)]
    assert archive_plan(spark.createDataFrame(nothing, FILES), 1000 * DAY).collect() == []
    assert archive_plan(spark.createDataFrame([], FILES), 1000 * DAY).collect() == []


def test_running_totals_over_many_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("v"))
    got = with_running_totals(rows, [F.desc("k")], "v").orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 5001)) and [r.k for r in got] == list(range(4999, -1, -1))
    assert [r.total for r in got] == list(accumulate(r.v for r in got))
