"""Methods against plain versions of them, which loop over small made-up input."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log2, log10

import numpy as np
import pytest

from fsledger.llm import fingerprint, mixing, ngram_model, outliers


def plain_discounts(counts):
    """Those of modified Kneser-Ney smoothing, for counts of 1, 2 and more."""
    n = Counter(counts)
    y = n[1] / (n[1] + 2 * n[2])
    return [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]


def plain_scorer(texts):
    """The log10 probability of a text by word pairs, their second words alone, and equal chances."""
    pairs = Counter(p for t in texts for p in zip(["<s>", *t.split()], [*t.split(), "</s>"]))
    begun, before, different = Counter(), Counter(), defaultdict(Counter)
    for (a, b), count in pairs.items():
        begun[a] += count
        before[b] += 1
        different[a][min(count, 3)] += 1
    off, off_alone = plain_discounts(pairs.values()), plain_discounts(before.values())

    def alone(b):
        left = sum(off_alone[min(n, 3)] for n in before.values())
        return (max(before[b] - off_alone[min(before[b], 3)], 0) + left / (len(before) + 1)) / len(pairs)

    def chance(a, b):
        if not begun[a]:
            return alone(b)
        left = sum(off[k] * n for k, n in different[a].items())
        return (max(pairs[a, b] - off[min(pairs[a, b], 3)], 0) + left * alone(b)) / begun[a]

    return lambda text: sum(log10(chance(*p)) for p in zip(["<s>", *text.split()], [*text.split(), "</s>"]))


@pytest.mark.parametrize("range_bytes", [500, 1 << 24])
def test_chances_of_texts(spark, range_bytes):
    random = np.random.default_rng(31)
    vocabulary = np.array([f"w{i}" for i in range(400)])  # so many that no discount reaches a limit
    weights = 1 / np.arange(1, 401)
    text = lambda: " ".join(random.choice(vocabulary, random.integers(0, 30), p=weights / weights.sum()))
    texts = [text() for _ in range(200)]
    new = [text() for _ in range(30)] + ["", "unknown", "w1 unknown w1", texts[3]]
    model = ngram_model.learn(spark.createDataFrame([(t,) for t in texts], "text string"), range_bytes=range_bytes)
    score = plain_scorer(texts)
    got = ngram_model.scored(spark.createDataFrame([(t,) for t in new], "text string"), model).collect()
    assert {r.text: r.scores.score for r in got} == pytest.approx({t: score(t) for t in new})


def plain_digest(text):
    """Length and quartiles, from a count of every hashed triplet."""
    data, counts = text.encode(), [0] * 256
    tables = fingerprint._TABLES.tolist()
    for at in range(len(data) - 3):
        for i, shape in enumerate(((0, 1, 2), (0, 1, 3), (0, 2, 3))):
            counts[tables[3 * i][data[at + shape[0]]] ^ tables[3 * i + 1][data[at + shape[1]]] ^ tables[3 * i + 2][data[at + shape[2]]]] += 1
    ordered = sorted(counts)
    return min(255, round(12 * log2(1 + len(data)))), [sum(c > ordered[64 * q] for q in (1, 2, 3)) for c in counts]


def test_digests():
    random = np.random.default_rng(32)
    texts = ["", "abc", "abcd", "é" * 40, *("".join(random.choice(list("abcdefgh é\n"), n)) for n in (30, 500, 4000, 4100))]
    digests = [plain_digest(t) for t in texts]
    for text, (length, quartiles) in zip(texts, digests):
        read = bytes.fromhex(fingerprint.fingerprint(text))
        assert read[0] == length and [b >> s & 3 for b in read[1:] for s in (6, 4, 2, 0)] == quartiles
    for a, (la, qa) in zip(texts, digests):
        for b, (lb, qb) in zip(texts, digests):
            apart = sum(abs(x - y) for x, y in zip(qa, qb)) / 256 + abs(la - lb) / 128
            assert fingerprint.difference(*map(fingerprint.fingerprint, (a, b))) == pytest.approx(min(1, apart))


def test_thresholds(spark):
    """By a sort of each source's documents: up to the place that brings the sum nearest to the budget."""
    random = np.random.default_rng(33)
    rows = [(int(random.integers(0, 900)), "w " * int(random.integers(0, 40)), str(random.choice(["a", "b", "c"], p=[0.7, 0.2, 0.1]))) for _ in range(1200)]
    sizes = mixing.measured(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by_place = defaultdict(Counter)
    for r in sizes.collect():
        by_place[r.source][r.place] += r["size"]
    for share in (0.2, 0.9):
        shares = mixing.targets(mixing.source_sizes(sizes), {"a": 1, "b": 2, "c": 3}, share)
        mixing.find_thresholds(sizes, shares)
        for found in shares:
            taken, given = 0, sum(n for p, n in by_place[found.source].items() if p <= found.threshold)
            for _, size in sorted(by_place[found.source].items()):
                if taken + size >= found.rest:
                    taken += size if taken + size - found.rest <= found.rest - taken else 0
                    break
                taken += size
            assert given == (taken if found.rest else 0)


def plain_minimum_covariance(rows, n_words):
    """Concentration steps over the nearest three quarters, then one over all rows but outliers."""
    noise = np.array(list(outliers.NOISE.values()))
    by_chance = outliers.REPEATED_BY_CHANCE / np.maximum(n_words, 1)

    def distances(centre, root):
        whitened = np.zeros_like(rows)
        for i in range(rows.shape[1]):
            scale = np.sqrt(root[i, i] ** 2 + (by_chance if i == rows.shape[1] - 1 else 0))
            whitened[:, i] = (rows[:, i] - centre[i] - whitened[:, :i] @ root[i, :i]) / scale
        return (whitened**2).sum(axis=1)

    def estimate(near, share):
        covariance = np.cov(near.T, bias=True) * outliers.spread_factor(share)
        return near.mean(axis=0), np.linalg.cholesky(covariance + np.diag(noise**2))

    nth = lambda values, share: np.sort(values, axis=0)[int(np.ceil(share * len(values))) - 1]
    spread = (nth(rows, 0.75) - nth(rows, 0.25)) / 1.349
    centre, root = nth(rows, 0.5), np.diag(np.sqrt(spread**2 + noise**2))
    for _ in range(4):
        found = distances(centre, root)
        centre, root = estimate(rows[found <= nth(found, 0.75)], 0.75)
    return estimate(rows[distances(centre, root) <= outliers.chi_squared_quantile(0.975, rows.shape[1])], 0.975)


def test_robust_estimates(spark):
    """Two groups of correlated rows, a tenth of which lie far off."""
    random = np.random.default_rng(34)
    parts, groups = len(outliers.PARTS), {}
    for cell, many in (("a", 400), ("b", 90)):
        rows = random.normal(size=(many, parts)) @ random.normal(size=(parts, parts)) + random.normal(size=parts)
        rows[: many // 10] += 40
        groups[cell] = rows, random.integers(50, 900, many)
    given = [(c, int(n), *map(float, r)) for c, (rows, words) in groups.items() for r, n in zip(rows, words)]
    frame = spark.createDataFrame(given, "cell string, n_words long, " + ", ".join(f"{p} double" for p in outliers.PARTS))
    got = {r.cell: r for r in outliers.minimum_covariance(frame).collect()}
    assert got.keys() == groups.keys()
    for cell, (rows, words) in groups.items():
        centre, root = plain_minimum_covariance(rows, words)
        assert [got[cell][f"centre_{i}"] for i in range(parts)] == pytest.approx(list(centre))
        assert [got[cell][f"root_{i}_{j}"] for i, j in outliers.LOWER] == pytest.approx([root[i, j] for i, j in outliers.LOWER])
        assert abs(centre - rows[len(rows) // 10 :].mean(axis=0)).max() < 1
