"""Packed sequences are gapless and within capacity, and near the fewest possible."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from fsledger.llm import packing
from fsledger.llm.tokens import vocabulary


def check_sequences(rows, capacity):
    for _, group in rows.groupby("sequence_id"):
        ordered = group.sort_values("offset")
        assert ordered.offset.tolist() == [0, *np.cumsum(ordered.length)[:-1]]
        assert ordered.length.sum() <= capacity


def test_odd_texts(spark):
    """Null, blank, repeated and very long texts, with another column named like a result."""
    texts = [None, "", " \n", "one two", "one two", "long text " * 300, "x"]
    rows = [(i % 6, t, "kept out") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = packing.pack(packing.pieces(frame, vocabulary(), 64, keep_ids=True), 64).toPandas()
    check_sequences(got, 64)
    tokenizer = Tokenizer.from_file(vocabulary())
    expected = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(doc_id, n, 64 * n, tuple(ids[64 * n : 64 * n + 64])) for n in range(-(-len(ids) // 64))]
    assert sorted(zip(got.doc_id, got.piece, got.start, map(tuple, got.ids))) == sorted(expected)
    assert got.ids_crc32.tolist() == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in got.ids]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.pieces(frame, vocabulary())).count() == 0


def test_all_pieces_are_placed_once():
    random = np.random.default_rng(3)
    for capacity in (1, 7, 64, 300):
        counts = np.concatenate([[0], random.integers(0, 40, capacity) * (random.random(capacity) < 0.4)]).astype(np.int64)
        used = np.zeros(capacity + 1, np.int64)
        for pattern, times in packing.configurations(counts):
            assert times > 0 and sum(a * b for a, b in pattern) <= capacity
            for length, copies in pattern:
                used[length] += copies * times
        assert (used == counts).all()


def test_near_the_lower_bound():
    """Many pieces of many lengths: at most 1% above the sum of lengths."""
    random = np.random.default_rng(5)
    lengths = np.minimum(random.lognormal(5.5, 1, 20_000).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    sequences = sum(times for _, times in packing.configurations(counts))
    assert sequences <= 1.01 * lengths.sum() / 2048 + 1


def test_better_than_longest_first():
    """Lengths for which packing the longest first wastes room: 6+3+3 and 4+4+4 fill 12, 6+4 doesn't."""
    counts = np.zeros(13, np.int64)
    counts[[6, 4, 3]] = 600, 600, 1200
    assert sum(times for _, times in packing.configurations(counts)) <= 808
