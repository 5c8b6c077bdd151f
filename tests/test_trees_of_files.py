"""Reports on directory trees and changes between crawls, on small made-up inventories."""

from __future__ import annotations

import datetime as dt

from fsledger.operators.changes import crawl_changes
from fsledger.operators.trees import archive_trees, exposed_data
from fsledger.plans import reports

DAY = 86400
ENTRY = "path string, uid bigint, st_size bigint, st_atime bigint, pw_fcount bigint, st_mode string"
USERS = [(1, "zoe"), (1, "ann")]


def test_topmost_cold_trees(spark):
    cold, warm, as_of = 0, 900 * DAY, 1000 * DAY
    files = [("/r/old/x", cold), ("/r/old/in/y", cold), ("/r/older/z", cold), ("/r/mix/a", cold), ("/r/mix/b", warm),
             ("/r/mix/sub/c", cold), ("/r/none/d", None), ("loose", cold)]
    latest = spark.createDataFrame([(p, 1, 10, t, -1, "0100644") for p, t in files], ENTRY)
    folders = spark.createDataFrame(
        [(p, u) for p, u in [("/r", 1), ("/r/old", 1), ("/r/old/in", 1), ("/r/older", 2), ("/r/mix", 1), ("/r/mix/sub", 2),
                             ("/r/none", 1), ("/r/empty", 1)]], "path string, uid bigint")
    users = spark.createDataFrame(USERS, "id bigint, name string")
    rows = archive_trees(latest, folders, users, as_of).collect()
    assert sorted((r.path, r.user, r.n_files, r.bytes) for r in rows) == [
        ("/r/mix/sub", "2", 1, 10), ("/r/old", "ann", 2, 20), ("/r/older", "2", 1, 10)]


def test_exposed_files_need_open_directories(spark):
    entries = [("/o", 0, "0040755"), ("/o/shut", 0, "0040750"), ("/o/shut/in", 0, "0040755")]
    files = [("/o/a", "0100644"), ("/o/b", "0100666"), ("/o/c", "0100640"), ("/o/shut/in/d", "0100666"),
             ("/o/shutter/e", "0100602"), ("/o/f", "odd"), ("g", "0100604")]
    rows = [(p, 1, 0, 0, n, m) for p, n, m in entries] + [(p, 1, 10, 0, -1, m) for p, m in files]
    users = spark.createDataFrame(USERS, "id bigint, name string")
    got = exposed_data(spark.createDataFrame(rows, ENTRY), users).collect()
    assert [tuple(r) for r in got] == [(1, "ann", 3, 30, 2, 20)]


def test_exposed_files_of_odd_entries(spark):
    directories = [("/t", 2, "0040755"), ("/t", 3, "0040750"), ("/n", 1, None), (None, 1, "0040750"), ("/e", 1, "0040750")]
    files = [("/t/a", 1, "0100644"), ("/n/a", 1, "0100644"), (None, 1, "0100604"), ("/e", 1, "0100602"), ("/o/a", None, "0100646"),
             ("/o/a", None, "0100646"), ("/o/b", 2, None), ("/e/a", 2, "0100644")]
    rows = [(p, u, 5, 0, 0, m) for p, u, m in directories] + [(p, u, 10, 0, -1, m) for p, u, m in files] + [("/o/c", 1, 10, 0, None, "0100646")]
    got = exposed_data(spark.createDataFrame(rows, ENTRY), spark.createDataFrame(USERS, "id bigint, name string")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "ann", 1, 10, 1, 10), (None, None, 2, 20, 2, 20)]


def test_exposed_data_reads_the_inventory_once(spark, tables, entries_read):
    read, rows = entries_read
    reports.exposed_data(spark, tables).collect()
    assert read.value == rows


def test_changes_between_the_last_two_crawls(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    listing = [("1.csv", "/r", day(1)), ("2.csv", "/r", day(2)), ("3.csv", "/r", day(2)), ("only.csv", "/s", day(1))]
    crawls = spark.createDataFrame(
        [(f, r, 1, w, 1, "typed") for f, r, w in listing],
        "file_name string, root_path string, st_dev bigint, written_at timestamp, bytes bigint, delivered_as string")
    rows = [("1.csv", "/r/ancient", 1, 1), ("2.csv", "/r/same", 1, 1), ("3.csv", "/r/same", 1, 1), ("2.csv", "/r/gone", 4, 1),
            ("3.csv", "/r/new", 5, 1), ("2.csv", "/r/grown", 1, 1), ("3.csv", "/r/grown", 9, 2), ("3.csv", "/r/grown", 8, 1),
            ("only.csv", "/s/x", 1, 1)]
    inv = spark.createDataFrame(
        [(f, p, s, c, 1, 1, -1) for f, p, s, c in rows],
        "source_file string, path string, st_size bigint, st_ctime bigint, st_mtime bigint, inode bigint, pw_fcount bigint")
    assert sorted(tuple(r)[1:] for r in crawl_changes(inv, crawls).collect()) == [
        ("/r/gone", "missing", 4, None, -4), ("/r/grown", "changed", 1, 9, 8), ("/r/new", "new", None, 5, 5)]
