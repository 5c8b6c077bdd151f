"""Counts against a search by hand; outliers among made-up sources."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fsledger.llm import outliers
from fsledger.llm.statistics import text_statistics

WORD = r"[^\x20\x09-\x0D]+"


def slow_counts(text: str | None) -> tuple:
    words, lines, seen, repeated = re.findall(WORD, text or ""), (text or "").split("\n"), set(), 0
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    many = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if many[run] > 1 for k in range(3)}
    for line in lines:
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside)


def test_counts(spark):
    random = np.random.default_rng(6)
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "x x x x x", "l\nl\n \n \nl ", "é ü|é # ü", "a b   c"]
    texts += ["".join(random.choice(["a ", "b ", "c ", "d\n", "e", "%"], n)) for n in (10, 60, 60, 500)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    got = text_statistics(frame, "text", [F.col("n")]).orderBy("n").collect()
    assert [tuple(r)[1:] for r in got] == [slow_counts(t) for t in texts]


def test_outliers_go(spark):
    """A fifth of one source is full of symbols, and another source has four texts; a column is named like a result."""
    random = np.random.default_rng(7)
    word = lambda: "".join(random.choice(list("abcdefghij"), random.integers(3, 8)))
    text = lambda n, mark="": " ".join(word() + mark for _ in range(n))
    rows = [(i, text(80, "%%" if i % 5 == 0 else ""), "x", "web", "own") for i in range(400)]
    rows += [(1000 + i, text(60), None, None, "own") for i in range(4)] + [(2000, None, "x", "web", "own"), (2001, "few words", "x", "web", "own")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance string")
    got = {r.document.doc_id: r for r in outliers.judged(frame, frame.columns).collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if r.kept} == {i for i in range(400) if i % 5} | {1000, 1001, 1002, 1003}
    assert {i for i, r in got.items() if r.base_failed} == {2000, 2001}
    assert outliers.judged(frame.limit(0), ["doc_id"]).count() == 0


def test_small_sources_are_judged_by_their_own_texts(spark):
    """Thirty plain sources with some junk, and small ones whose texts are all full of symbols, as code is."""
    random = np.random.default_rng(11)
    word = lambda: "".join(random.choice(list("abcdefghij"), random.integers(3, 8)))
    text = lambda mark="": " ".join(word() + mark for _ in range(80))
    rows = [(f"plain {s} {i}", text(), "x", f"s{s}") for s in range(30) for i in range(20)]
    rows += [(f"junk {s}", text("%%"), "x", f"s{s}") for s in range(0, 30, 3)]
    rows += [(f"code {n} {i}", text("%%"), "x", f"code{n}") for n in (3, 12, 40) for i in range(n)]
    rows += [("alone", text("%%"), "x", "one text")]
    frame = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")
    got = {r.document.doc_id for r in outliers.judged(frame, ["doc_id"]).where("kept").collect()}
    assert got == {r[0] for r in rows if r[0].startswith(("plain", "code"))}


def test_long_repetitive_texts_go(spark):
    """In a source without repetition: texts with over two fifths of their words in repeated runs."""
    random = np.random.default_rng(12)
    words = lambda n: ["".join(random.choice(list("abcdefghij"), random.integers(5, 9))) for _ in range(n)]
    rows = [(f"plain {i}", words(300)) for i in range(150)]
    for name, n in (("long", 2000), ("short", 60)):
        run = words(n * 22 // 100)
        rows.append((name, run + words(n - 2 * len(run)) + run))
    frame = spark.createDataFrame([(i, " ".join(w), "x", "web") for i, w in rows], "doc_id string, text string, lang string, source string")
    got = {r.document.doc_id: r for r in outliers.judged(frame, ["doc_id"]).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i for i, r in got.items() if not r.kept} == {"long"}


def test_distribution():
    assert abs(outliers.chi_squared_quantile(0.95, 4) - 9.4877) < 1e-3
    assert 1 < outliers.spread_factor(0.975) < outliers.spread_factor(0.5)
