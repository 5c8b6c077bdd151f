"""Fixed-size document fingerprints that stay alike when a text is edited.

Triplets of bytes are hashed into buckets and counted.  The digest holds, for
each bucket, the quartile its count falls into among all buckets, and the text's
length on a logarithmic scale.  Two digests are compared by how far their
quartiles and lengths are apart, up to a bound beyond which texts count as
unrelated.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 256
#: Places of a triplet's bytes, counted from its first.
SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
#: Mean distance of the quartiles, from which on texts count as unrelated.
BOUND = 1.0
#: Steps of the length scale that weigh as much as the bound.
LENGTH_BOUND = 32
AT_ONCE = 1 << 20

_TABLES = np.random.Generator(np.random.PCG64(11)).permuted(np.tile(np.arange(BUCKETS, dtype=np.uint8), (3 * len(SHAPES), 1)), axis=1)


def bucket_counts(data: bytes) -> np.ndarray:
    """How many triplets fall into each bucket."""
    read, counts = np.frombuffer(data, np.uint8), np.zeros(BUCKETS, np.int64)
    reach = max(max(s) for s in SHAPES)
    for at in range(0, max(0, len(read) - reach), AT_ONCE):  # a very long text in blocks
        part = read[at : at + AT_ONCE + reach]
        n = len(part) - reach
        for i, shape in enumerate(SHAPES):
            hashed = _TABLES[3 * i][part[shape[0] : shape[0] + n]]
            for k in (1, 2):
                hashed = hashed ^ _TABLES[3 * i + k][part[shape[k] : shape[k] + n]]
            counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


def fingerprint(text: str | None) -> str:
    """130 hex digits: two of length, then two bits for each bucket.

    Null counts as empty.  Texts of fewer than four bytes have no triplets and
    differ by length alone.
    """
    data = (text or "").encode("utf-8", "replace")
    counts = bucket_counts(data)
    quartiles = np.searchsorted(np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]], counts, side="left").astype(np.uint8)
    codes = quartiles.reshape(-1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    length = min(255, round(12 * np.log2(1 + len(data))))
    return bytes([length, *codes]).hex()


def difference(a: str, b: str) -> float:
    """From 0 (the same digest) to 1 (at or beyond the bound)."""
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8) for d in (a, b))
    apart = _APART[x[1:], y[1:]].sum() / BUCKETS / BOUND + abs(int(x[0]) - int(y[0])) / LENGTH_BOUND / 4
    return float(min(1.0, apart))


_CODES = np.arange(256)[:, None] >> np.array([6, 4, 2, 0]) & 3
#: Summed distance of the four quartiles in two bytes.
_APART = np.abs(_CODES[:, None] - _CODES[None]).sum(axis=2).astype(np.int64)
