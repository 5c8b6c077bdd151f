"""Shared files of folders and copied trees against brute force over small made-up inventories."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from fsledger.operators.overlap import copied_trees, folder_overlap
from fsledger.plans import reports

ENTRY = "path string, st_mtime bigint, st_size bigint, pw_fcount bigint"


def brute_overlap(rows):
    files = defaultdict(set)
    for path, mtime, size, count in rows:
        if count == -1 and path is not None:
            folder, _, name = path.rpartition("/")
            files[folder].add((name, mtime, size))
    out = {}
    for folder, own in files.items():
        others = {o: len(own & theirs) for o, theirs in files.items() if o != folder and own & theirs}
        if others:
            shared = {e for e in own if any(e in files[o] for o in others)}
            best = min(others, key=lambda o: (-others[o], o))
            out[folder] = (len(own), len(shared), sum(e[2] for e in shared), best, others[best], others[best] == len(own))
    return out


@pytest.mark.parametrize("crowd", [2, 6, 1000])
def test_best_matches(spark, crowd):
    """Some files lie in most folders, as a licence text does; some folders hold nothing else."""
    draw = random.Random(1)
    rows = [(f"/f{i}/LICENSE", 1, 7, -1) for i in range(60)]
    for i in range(60):
        for common in range(4):
            if draw.random() < 0.6:
                rows.append((f"/f{i}/common{common}", 5, 100 + common, -1))
        for _ in range(draw.choice([0, 0, 1, 6])):
            k = draw.randrange(25)
            rows.append((f"/f{i}/x{k}", k % 3, k, -1))
    rows += [("/f3", 0, 0, 4), ("loose", 1, 1, -1), ("/f1/own", 1, 1, -1), ("/f1/own", 2, 1, -1), (None, 1, 1, -1), ("/f0/LICENSE", 1, 7, -1), ("/é b/own", 2, 1, -1)]
    got = {r[0]: tuple(r)[1:] for r in folder_overlap(spark.createDataFrame(rows, ENTRY), crowd).collect()}
    assert got == brute_overlap(rows)


def test_one_file_in_very_many_folders(spark):
    rows = [(f"/d{i:05}/__init__.py", 1, 0, -1) for i in range(20000)] + [("/d00007/a", 1, 1, -1), ("/z/a", 1, 1, -1)]
    got = {r.folder: r for r in folder_overlap(spark.createDataFrame(rows, ENTRY)).collect()}
    assert len(got) == 20001
    assert {r.best_match for r in got.values()} == {"/d00000", "/d00001", "/d00007"}
    assert got["/d00000"].best_match == "/d00001" and got["/z"].best_match == "/d00007" and got["/d00007"].n_with_best == 1


def test_no_shared_files(spark):
    assert folder_overlap(spark.createDataFrame([], ENTRY)).collect() == []
    assert folder_overlap(spark.createDataFrame([("/a/x", 1, 1, -1), ("/b/y", 1, 1, -1)], ENTRY)).collect() == []


def test_topmost_copied_trees(spark):
    trees = {"/a/one": ["x", "in/y"], "/b/two": ["x", "in/y"], "/b/two/in/deep": [], "/c": ["in/y"], "/d/part": ["x"], "/e": ["x", "in/y", "more"]}
    paths = [f"{t}/{f}" for t, files in trees.items() for f in files] + ["top"]
    files = spark.createDataFrame([(p, 1, len(p.rpartition("/")[2])) for p in paths], "path string, st_mtime bigint, st_size bigint")
    folders = ["/a", "/a/one", "/a/one/in", "/b", "/b/two", "/b/two/in", "/b/two/in/deep", "/c", "/c/in", "/d/part", "/e", "/e/in"]
    got = copied_trees(files, spark.createDataFrame([(f,) for f in folders], "path string")).collect()
    # "/a" holds "one/x", so it is no copy of "/b"; "in" is copied, and lies beneath no copied tree in "/c" and "/e".
    assert sorted(tuple(r) for r in got) == [
        ("/a/one", "/a/one", 2, 2, 2), ("/b/two", "/a/one", 2, 2, 2), ("/c/in", "/a/one/in", 4, 1, 1), ("/e/in", "/a/one/in", 4, 1, 1)]
    assert copied_trees(files.where("false"), spark.createDataFrame([], "path string")).collect() == []


def test_copied_trees_read_the_inventory_once(spark, tables, entries_read):
    read, rows = entries_read
    reports.copied_trees(spark, tables).collect()
    assert read.value == rows


def test_copied_trees_of_odd_paths(spark):
    paths = [None, "", "loose", "a/x", "b/x", "/x", "//x", "c/x/", "d/x/"]
    files = spark.createDataFrame([(p, None, 3) for p in paths] * 2, "path string, st_mtime bigint, st_size bigint")
    folders = spark.createDataFrame([(f,) for f in [None, "", "/", "a", "b", "c", "d", "c/x", "d/x", "loose"]], "path string")
    assert sorted(tuple(r) for r in copied_trees(files, folders).collect()) == [
        ("/", "/", 3, 1, 3), ("a", "/", 3, 1, 3), ("b", "/", 3, 1, 3), ("c", "c", 2, 1, 3), ("d", "c", 2, 1, 3)]
