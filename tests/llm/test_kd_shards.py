"""Shards of nearly equal size, against a plain k-d tree over the same rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fsledger.llm import kd_shards

SCHEMA = "doc_id long, text string, source string, shard string, size string"


def made(rows: int) -> list[tuple]:
    """Texts of very different lengths; a third of the rows copy one text, two thirds have one source."""
    random = np.random.default_rng(5)
    texts = ["copied text" if i % 3 == 0 else "é" * int(random.pareto(1.2) * 40 % 3000) for i in range(rows)]
    return [(i, t, "hot" if i % 3 < 2 else f"s{i % 17}", "x", None) for i, t in enumerate(texts)]


def result(frame, **how):
    metadata = [F.ln(kd_shards.size_of(F.col("text"))), F.col("doc_id"), kd_shards.category(F.col("source"))]
    return kd_shards.sharded(frame, {"doc_id": F.col("doc_id"), "shard": F.col("shard")}, metadata, **how).collect()


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_sizes_and_slots(spark, shards):
    rows = made(2500)
    got = result(spark.createDataFrame(rows, SCHEMA), shards=shards)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        assert r.size == len((rows[r.document.doc_id][1] or "").encode()) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(r.document.doc_id for r in got) == list(range(2500))
    assert sorted(sizes) == list(range(shards))
    # Each of the splits above a shard is off by half a document at most.
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_splits_of_a_plain_tree(spark):
    """Two numbers as metadata, distinct in every row: the shards are those of a tree built from sorted lists."""
    random = np.random.default_rng(6)
    a, b, size = random.permutation(600), random.permutation(600) ** 2, random.integers(1, 60, 600)
    frame = spark.createDataFrame([(i, "x" * int(size[i] - 1), int(a[i]), int(b[i])) for i in range(600)], "doc_id long, text string, a long, b long")
    got = kd_shards.sharded(frame, {"doc_id": F.col("doc_id")}, [F.col("a"), F.col("b")], shards=6).collect()

    unit = [np.floor(v / v.max() * (2**21 - 1)) for v in (a, b)]
    expected = {}

    def divide(rows, first, shards):
        if shards == 1:
            expected.update(dict.fromkeys(rows, first))
            return
        widths = [np.ptp(u[rows]) for u in unit]
        rows = sorted(rows, key=lambda r: unit[int(np.argmax(widths))][r])
        sums, left = np.cumsum(size[rows]), shards // 2
        cut = int(np.abs(np.concatenate([[0], sums]) - sums[-1] * left / shards)[::-1].argmin())
        cut = len(rows) - cut
        divide(rows[:cut], first, left)
        divide(rows[cut:], first + left, shards - left)

    divide(list(range(600)), 0, 6)
    assert {r.document.doc_id: r.shard for r in got} == expected


def test_target_size(spark):
    frame = spark.createDataFrame(made(900), SCHEMA)
    total = sum(r.size for r in result(frame, shards=1))
    assert len({r.shard for r in result(frame, target_bytes=total // 7)}) == 8


def test_odd_rows(spark):
    odd = [(None, None, None, None, None), (1, "", "a", "x", None), (1, "", "a", "x", None), (2, "a b", None, None, "y")]
    got = result(spark.createDataFrame(odd, SCHEMA), shards=16)
    assert sorted(r.size for r in got) == [1, 1, 1, 4]
    repeated = [r.shard for r in got if r.document.doc_id == 1]
    assert repeated[0] == repeated[1]
    assert all(0 <= r.shard < 16 for r in got)
    assert result(spark.createDataFrame([], SCHEMA), shards=16) == []
    assert result(spark.createDataFrame([], SCHEMA), target_bytes=100) == []
