"""Batches for copying files, checked against the limits that they must keep."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from fsledger.operators.batches import Batch, copy_batches, merged
from fsledger.operators import history
from fsledger.plans import reports
from fsledger.plans.tables import InventoryTables

FILES = "path string, st_size bigint"


def check(rows, files, max_bytes, max_files):
    """``rows`` hold each file once, in batches that keep the limits and can't be merged."""
    assert sorted((r.path, r.st_size) for r in rows) == sorted(files)
    batches, folders = defaultdict(list), defaultdict(list)
    for r in rows:
        batches[r.batch].append(r.st_size)
        folders[r.path.rpartition("/")[0]].append(r)
    assert all(len(b) == 1 or sum(b) <= max_bytes and len(b) <= max_files for b in batches.values())
    for found in folders.values():
        if len(found) <= max_files and sum(r.st_size for r in found) <= max_bytes:
            assert len({r.batch for r in found}) == 1
    sums = [(sum(b), len(b)) for b in batches.values()]
    assert not any(a + c <= max_bytes and b + d <= max_files for (a, b), (c, d) in combinations(sums, 2))
    return batches


@pytest.mark.parametrize("seed", range(3))
def test_merged_batches_fit_with_no_other(seed):
    draw = random.Random(seed)
    for _ in range(200):
        check_merged(draw)


def check_merged(draw):
    given = [Batch(draw.randint(1, draw.choice([3, 20])), draw.choice([0, 1, draw.randint(0, 100), 130]), 0, [i]) for i in range(draw.randint(0, 40))]
    got = merged(given, 100, 20)
    assert sorted(p for b in got for p in b.pieces) == list(range(len(given)))
    for batch in got:
        members = [given[p] for p in batch.pieces]
        assert batch[:2] == (sum(m.n_files for m in members), sum(m.bytes for m in members))
        assert len(members) == 1 or batch.bytes <= 100 and batch.n_files <= 20
    assert not any(a.bytes + b.bytes <= 100 and a.n_files + b.n_files <= 20 for a, b in combinations(got, 2))


@pytest.mark.parametrize("block_size", [20, 100_000])
def test_files_in_folders_of_all_sizes(spark, block_size):
    draw = random.Random(4)
    files = [(f"/small{i}/{n}", draw.choice([0, 1, 30, 200])) for i in range(150) for n in range(draw.randint(1, 6))]
    files += [(f"/hot/{n}", draw.randint(0, 40)) for n in range(700)]  # too many files for a batch
    files += [(f"/heavy/{n}", draw.randint(300, 900)) for n in range(30)] + [("/heavy/huge", 5000), ("/huge", 1001), ("top", 1)]
    batches = check(copy_batches(spark.createDataFrame(files, FILES).repartition(5), 1000, 50, block_size).collect(), files, 1000, 50)
    assert [5000] in batches.values() and [1001] in batches.values()


def test_odd_files(spark):
    assert copy_batches(spark.createDataFrame([], FILES)).collect() == []
    rows = copy_batches(spark.createDataFrame([("/a/x", None), ("/b/y", -5), (None, 3), ("/c/z", 10)], FILES), 10, 3).collect()
    assert sorted((r.path, r.st_size) for r in rows if r.path) == [("/a/x", None), ("/b/y", -5), ("/c/z", 10)] and len({r.batch for r in rows}) == 1


def test_batches_of_the_current_files(spark, tables):
    t = InventoryTables(spark, tables)
    current = history.files_from_latest(history.latest_entries(t.entries(), t.crawl_files()))
    files = [(r.path, r.st_size) for r in current.collect()]
    check(reports.copy_batches(spark, tables).collect(), files, 10 * 2**40, 100_000)
