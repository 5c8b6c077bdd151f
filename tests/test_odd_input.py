"""Hand-written cases with known answers: odd records, file names and loops of directories."""

from __future__ import annotations

import pytest
from fsledger.operators.tree import rebuild_paths, subtree_usage
from fsledger.plans.commands import drop_folder_listing, scan_drop_folder
from fsledger.sources.inventory import write_inventory_csv


def directories(spark, links):
    rows = [("c.csv", 1, inode, parent, 1, f"/d{inode}", 10 * inode, 1) for inode, parent in links]
    return spark.createDataFrame(rows, "source_file string, st_dev long, inode long, parent_inode long, depth int, path string, pw_dirsum long, pw_fcount long")


@pytest.mark.parametrize("length", [2, 6, 7])
def test_loops_of_directories(spark, length):
    """Each directory of the loop holds all of it once; a branch off the loop only itself."""
    links = [(i, i % length + 1) for i in range(1, length + 1)] + [(50, 1), (51, 50)]
    got = {r.inode: (r.subtree_bytes, r.subtree_dirs) for r in subtree_usage(directories(spark, links)).collect()}
    whole = (10 * sum(i for i, _ in links), len(links))
    assert got == {i: whole for i in range(1, length + 1)} | {50: (1010, 2), 51: (510, 1)}
    assert all(r.rebuilt is None for r in rebuild_paths(directories(spark, links)).collect())


def test_file_names_stay_as_they_are(spark, tables, tmp_path):
    entries = spark.read.parquet(f"{tables}/fs_entries.parquet").where("path not like '%\\n%'").limit(5).coalesce(1)
    write_inventory_csv(entries, str(tmp_path / "out"))
    text = next((tmp_path / "out").glob("part-*")).read_bytes()
    names = ["a+b.csv", "p%20q.csv", "with space.csv", "é.csv"]
    (tmp_path / "drop").mkdir()
    for name in names:
        (tmp_path / "drop" / name).write_bytes(text)
    found = {r.source_file: r["count"] for r in scan_drop_folder(spark, str(tmp_path / "drop")).groupBy("source_file").count().collect()}
    assert found == dict.fromkeys(names, 5)
    assert {r.file_name for r in drop_folder_listing(spark, str(tmp_path / "drop")).collect()} == set(names)
