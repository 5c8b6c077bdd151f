"""What the corpus queries return for each row, computed by hand from a small made-up table."""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from math import log10

import numpy as np
import pytest

from fsledger.llm import queries

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
words = lambda text: SPACE.findall(text or "")
lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
crc = lambda i: zlib.crc32(str(i).encode())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Sources of very different sizes, repeated texts, and texts without words."""
    random = np.random.default_rng(21)
    vocabulary = [f"{a}{b}" for a in ("Ka", "lo", "mi", "é") for b in range(60)]
    text = lambda n: " ".join(random.choice(vocabulary, n))
    texts = [None, "", " \t\n", "one", *(text(int(random.integers(5, 400))) for _ in range(240))]
    texts += texts[10:40]
    sources = ["big"] * 180 + ["c"] * 60 + ["a"] * 20 + [None] * 14
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, t, "aa", s) for i, (t, s) in enumerate(zip(texts, sources, strict=True))], "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, f"http://a.example/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return str(path), dict(enumerate(texts)), dict(enumerate(sources))


def test_mixed_sources(spark, folder):
    path, texts, sources = folder
    got = queries.mixed_sources(spark, path).collect()
    sizes = Counter()
    for i, t in texts.items():
        sizes[sources[i]] += len(words(t))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: 1 + i % 3 for i, s in enumerate(order)}
    targets, rest, open_ = {}, float(sizes.total()), set(order)
    while True:  # what a source can't give, at three times its size, the others give
        share = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            break
        targets |= {s: 3.0 * sizes[s] for s in over}
        rest, open_ = rest - sum(3 * sizes[s] for s in over), open_ - over
    targets |= share
    taken = Counter()
    for r in got:
        assert (r.size, r.source_size) == (len(words(texts[r.doc_id])), sizes[sources[r.doc_id]])
        assert r.target == pytest.approx(targets[sources[r.doc_id]]) and r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
    assert len(got) == len(texts) and all(abs(taken[s] - targets[s]) <= 400 for s in order)


def test_archived_pages(spark, folder):
    path, texts, _ = folder
    firsts = {}
    for i, t in texts.items():
        firsts.setdefault(t or "", i)
    expected = {(i, len((t or "").encode()), b32encode(sha1((t or "").encode()).digest()).decode(), *(("response", None) if firsts[t or ""] == i else ("revisit", firsts[t or ""]))) for i, t in texts.items()}
    assert {tuple(r)[:5] for r in queries.archived_pages(spark, path).collect()} == expected


def test_fingerprinted_documents(spark, folder):
    path, texts, _ = folder
    prints = {}
    for r in queries.fingerprinted_documents(spark, path).collect():
        own, following = texts[r.doc_id] or "", texts[(r.doc_id - 1) % len(texts)] or ""
        half = len(own) // 2
        assert (r.n_chars, r.edited_sha256) == (len(own), sha256((own[: len(own) - half] + following[:half]).encode()).hexdigest())
        assert prints.setdefault(own, r.fingerprint) == r.fingerprint and 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert len(prints) == len({t or "" for t in texts.values()})


def test_scored_texts(spark, folder):
    path, texts, _ = folder
    learned = Counter()
    for i, t in texts.items():
        if crc(i) % 7 != 2:
            learned.update([*words(lower(t)), None])
    whole, distinct = learned.total(), len(learned)
    for r in queries.scored_texts(spark, path).collect():
        tokens = [*words(lower(texts[r.doc_id])), None]
        base = sum(log10((learned[t] + 1) / (whole + distinct + 1)) for t in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (crc(r.doc_id) % 7 == 2, len(tokens), sum(t in learned for t in tokens), whole)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_sharded_and_rearranged_documents(spark, folder):
    path, texts, _ = folder
    got = queries.sharded_documents(spark, path).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert {r.law for r in got} == {"bytes"} and {r.shard for r in got} == set(range(16)) and {r.grown_shard for r in got} == {None}
    back = {r.doc_id: r.restored_sha256 for r in queries.fill_in_middle_documents(spark, path).collect()}
    assert back == {i: sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
