"""The rule ensemble and the pair model on small made-up corpora."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fsledger.llm import ngram_model, rule_ensemble


def test_rules_of_held_out_texts(spark):
    random = np.random.default_rng(9)
    good = lambda n: " ".join("".join(random.choice(list("abcdefghij"), 5)) for _ in range(n))
    rows = [(i, good(60) if i % 3 else "buy now! " * 30, int(i % 3 > 0)) for i in range(600)] + [(700, None, None), (701, "", 1), (702, "x", 5)]
    texts = rule_ensemble.described(spark.createDataFrame(rows, "doc_id long, text string, label int"), ["doc_id", "label"])
    held_out = F.col("document.doc_id") % 4 == 0
    known = texts.where(~held_out).withColumn("label", F.col("document.label"))
    model = rule_ensemble.fit(known, F.col("document.doc_id"))
    assert model.weights
    wrong = texts.where(held_out & (F.col("document.doc_id") < 600) & ((model.score() >= 0.5) != (F.col("document.label") == 1)))
    assert wrong.count() == 0
    assert texts.where(model.score().between(0, 1)).count() == len(rows)
    assert rule_ensemble.fit(known.where("label = 1"), F.col("document.doc_id")).weights == {}
    assert rule_ensemble.fit(known.limit(0), F.col("document.doc_id")) == rule_ensemble.RuleEnsemble(0.0)


def test_chances_add_up(spark):
    """After any word, the chances of all known words and one unknown word sum to 1."""
    random = np.random.default_rng(10)
    vocabulary = [f"w{i}" for i in range(12)]
    texts = [" ".join(random.choice(vocabulary, random.integers(0, 12), p=np.arange(1, 13) / 78)) for _ in range(60)] + [None, "W1  w2"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    model = ngram_model.learn(frame, range_bytes=200)
    assert model.tokens == sum(len((t or "").split()) + 1 for t in texts) and model.distinct == 13
    after = lambda w: 10 ** _pair(model, "w3", w)
    assert abs(sum(map(after, [*vocabulary, "unknown", None])) - 1) < 1e-9


def _pair(model, first, second):
    """The log chance of one pair: what a text gains by it."""
    tokens = ngram_model.hashed_words(first if second is None else f"{first} {second}")
    original = ngram_model.hashed_words
    try:
        ngram_model.hashed_words = lambda _: tokens[1:3]
        return model.score([None])[3][0]
    finally:
        ngram_model.hashed_words = original


def test_order_matters_and_empty_corpus(spark):
    frame = spark.createDataFrame([("one two three four",)] * 20 + [("four two one",)], "text string")
    known, shuffled = (ngram_model.scored(spark.createDataFrame([(t,)], "text string"), ngram_model.learn(frame)).first().scores for t in ("one two three four", "three one four two"))
    assert known.score > shuffled.score and abs(known.base_score - shuffled.base_score) < 1e-9 and known.n_known == 5
    nothing = ngram_model.learn(frame.limit(0))
    assert ngram_model.scored(frame.limit(1), nothing).first().scores.score == 0
