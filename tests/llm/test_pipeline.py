"""All stages of the pipeline over a small made-up table with columns whose names clash with those of the stages."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

CLASHING = ["language", "document", "text.length", "fingerprint", "place", "cell", "chat"]


def test_other_columns_survive(spark, tmp_path):
    random = np.random.default_rng(9)
    syllables = ["ka", "lo", "mi", "tu", "ren", "sol"]
    text = lambda: " ".join("".join(random.choice(syllables, 3)) for _ in range(120))
    texts = [text() for _ in range(60)]
    rows = [(i, t, "aa" if i % 4 else None, "one") for i, t in enumerate([*texts, texts[0], None, "", "too short"])]
    frame = spark.createDataFrame([(*r, *(f"{c} {r[0]}" for c in CLASHING)) for r in rows], "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING))
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    docs = frame
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == frame.columns, name
        got = docs.collect()
        assert all(r[c] == f"{c} {r.doc_id}" for r in got for c in CLASHING), name
        assert {r.doc_id for r in got} >= set(range(1, 60)) and {r.lang for r in got} == {"aa"}, name
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in placed} == set(range(60))
