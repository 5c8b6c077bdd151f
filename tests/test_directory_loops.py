"""Tree walks over directories whose parent links form loops; all rows are made up."""

from __future__ import annotations

import pytest

from fsledger.operators.tree import rebuild_paths, subtree_usage

ENTRY = (
    "source_file string, st_dev bigint, inode bigint, parent_inode bigint, depth int, path string, "
    "pw_fcount bigint, pw_dirsum bigint"
)


@pytest.mark.parametrize("length", [2, 6])
def test_each_directory_of_a_loop_counts_once(spark, length):
    loop = [("a.csv", 1, n, n % length + 1, 1, f"/loop{n}", 1, 10**n) for n in range(1, length + 1)]
    # A branch of two directories and a file hang off the loop; another tree is sound.
    branch = [("a.csv", 1, 20, 1, 1, "/b", 1, 3), ("a.csv", 1, 21, 20, 2, "/b/c", 1, 4), ("a.csv", 1, 22, 21, 3, "/b/c/f", -1, 0)]
    sound = [("a.csv", 1, 30, 0, -1, "/r", 1, 5), ("a.csv", 1, 31, 30, 0, "/r/s", 1, 6), ("a.csv", 1, 32, 31, 1, "/r/s/f", -1, 0)]
    inv = spark.createDataFrame(loop + branch + sound, ENTRY)

    total = sum(r[-1] for r in loop) + 7
    expected = {f"/loop{n}": (total, length + 2) for n in range(1, length + 1)}
    expected |= {"/b": (7, 2), "/b/c": (4, 1), "/r": (11, 2), "/r/s": (6, 1)}
    assert {r.path: (r.subtree_bytes, r.subtree_dirs) for r in subtree_usage(inv).collect()} == expected

    rebuilt = {r.path: (r.hops, r.rebuilt) for r in rebuild_paths(inv).collect()}
    assert {p: v for p, v in rebuilt.items() if v[0] is not None} == {
        "/r": (0, "/r"), "/r/s": (1, "/r/s"), "/r/s/f": (2, "/r/s/f")}
    assert len(rebuilt) == length + 6
