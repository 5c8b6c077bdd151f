"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from fsledger.llm import simhash
from fsledger.llm.components import connected_components


def slow_simhash(text: str | None) -> int:
    words = [w.decode() for w in (text or "").encode().lower().split()]
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Every id's smallest reachable id, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_groups_of_texts(spark):
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "\t ", "One", "ONE", "one two", "Ünïcode ÜNÏCODE x", "same " * 50]
    for _ in range(40):
        base = random.choice(words, 300).tolist()
        texts.append(" ".join(base))
        for _ in range(3):
            base[random.integers(300)] = "changed"
            texts.append(" ".join(base))
    rows = [(i * 7 % 1000, t, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = simhash.near_duplicates(frame).withColumn("hex", simhash.as_hex(F.col("fingerprint"))).collect()
    prints = {i: slow_simhash(t) for i, t, _ in rows}
    assert {r.doc_id: r.hex for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    groups = slow_groups(prints, 2)
    assert {r.doc_id: r.component_id for r in got} == groups
    assert len(set(groups.values())) < len(rows) - 20


def test_links_of_crowded_fingerprints(spark):
    """Many fingerprints around one, so that they meet under the same key, and some far away."""
    random = np.random.default_rng(2)
    centre = int(random.integers(1 << 62))
    prints = {centre}
    for _ in range(400):
        flips = random.choice(64, random.integers(1, 5), replace=False)
        prints.add(centre ^ sum(1 << int(b) for b in flips))
    prints |= {int(x) for x in random.integers(0, 1 << 63, 100, dtype=np.uint64)} | {0, (1 << 64) - 1, 1 << 63}
    by_id = dict(enumerate(sorted(prints)))
    signed = {i: p - (1 << 64) if p >> 63 else p for i, p in by_id.items()}
    frame = spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long")
    for distance, segments in ((2, 16), (2, 8), (4, 16)):
        expected = slow_groups(by_id, distance)
        for crowd in (4, 10_000):
            root = {r.node: r.root for r in connected_components(simhash.links(frame, distance, segments, crowd)).collect()}
            same = {}
            for i, p in signed.items():
                same.setdefault(root.get(p, p), set()).add(i)
            brute = {}
            for i, r in expected.items():
                brute.setdefault(r, set()).add(i)
            assert sorted(map(sorted, same.values())) == sorted(map(sorted, brute.values()))


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (600, 600)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_empty_and_repeated_rows(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(frame).count() == 0
    twice = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert sorted(r.component_id for r in simhash.near_duplicates(twice).collect()) == [4, 4, 4]
