"""Rearranged texts against a plain list of lines, and their way back."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from fsledger.llm import fill_in_middle as fim

TEXTS = [
    None, "", "\n", "one line", "one line\n", "\n\n\n", "a\r\nb\rc", "Grüße\nan 🌍\n\nalle", "has <P> inside\nit", "x\n" * 9000,
    "é" * 5000 + "\n" + "ü\n" * 3000 + "end", " \t\n ", "a\n<m>\nb",
]


def slow(doc_id: int | None, text: str | None, percent: int = 100) -> tuple:
    """Number of lines, form, characters of prefix and middle, and output, by listing all lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    start, end = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:start], lines[start:end], lines[end:]))
    if not text or any(m in text for m in fim.MARKS) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    spm = h[3] % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), output


def test_cuts_and_restored_texts(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 6)] + [(None, "no id\nhere", None), (3, TEXTS[3], "again")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for percent in (100, 40):
        found = fim.rearranged(frame, ["doc_id", "text", "output"], percent=percent).withColumn("back", fim.restored(F.col("output"), F.col("form")))
        got = found.collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == slow(r.document.doc_id, r.document.text, percent)
            assert r.back == (r.document.text or "")
        assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_tree_finds_every_line_end():
    random = np.random.default_rng(3)
    for size in (0, 1, 5, 64, 700):
        text = "".join(random.choice(list("aé\n🌍"), size, p=[0.4, 0.2, 0.3, 0.1]).tolist())
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        tree = fim.LineTree(text.encode(), block=8)
        assert tree.lines == len(lines)
        assert [tree.chars_of(k) for k in range(len(lines) + 1)] == [len("".join(lines[:k])) for k in range(len(lines) + 1)]


def test_empty_table(spark):
    assert fim.rearranged(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
