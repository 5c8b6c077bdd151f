"""Mixes meet their targets, repeat documents at most as allowed, and are nested."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from fsledger.llm import mixing


def documents(spark):
    """One source has two thirds of all rows; some rows have nulls or no words, one is very long."""
    return spark.range(3000).select(
        F.when(F.col("id") % 500 != 7, F.col("id")).alias("doc_id"),
        F.when(F.col("id") == 5, F.repeat(F.lit("word "), F.lit(5000)))
        .when(F.col("id") % 11 == 0, "").when(F.col("id") % 13 != 0, F.repeat(F.lit("a b "), (F.col("id") % 9).cast("int"))).alias("text"),
        F.when(F.col("id") % 3 != 0, "big").when(F.col("id") % 2 == 0, "Small").when(F.col("id") % 5 != 0, "é").alias("source"),
        F.lit("own").alias("size"),
    )


def test_targets_by_hand():
    """Of 600 words, weights 1, 2, 3 want 100, 200, 300; c has 30 words, so at most 90, and the rest goes 1 to 2."""
    shares = mixing.targets([("a", 300), ("b", 270), ("c", 30)], {"a": 1, "b": 2, "c": 3})
    assert [s.target for s in shares] == [170, 340, 90]
    assert [s.passes for s in shares] == [0, 1, 3]


def test_targets_without_words_or_weight():
    shares = mixing.targets([("a", 0), ("b", 10), ("c", 5)], {"a": 1, "b": 1})
    assert [s.target for s in shares] == [0, 15, 0]
    assert mixing.targets([], {}) == []


def test_mix_meets_targets(spark):
    docs = documents(spark)
    sizes = mixing.measured(docs)
    totals = mixing.source_sizes(sizes)
    assert [s for s, _ in totals] == ["Small", "big", "é", None]
    weights = mixing.repeating_weights([s for s, _ in totals])
    plan = mixing.mixing_plan(sizes, weights, totals=totals)
    mixed = mixing.mix(docs, plan)
    assert mixed.columns == docs.columns
    taken = dict(mixing.source_sizes(mixing.measured(mixed)))
    for share in mixing.targets(totals, weights):
        longest = 5000 if share.source == "big" else 16
        assert abs(taken.get(share.source, 0) - share.target) <= Fraction(longest)
    assert mixed.groupBy("doc_id").count().where("doc_id is not null and count > 3").count() == 0


def test_larger_budget_keeps_what_a_smaller_takes(spark):
    sizes = mixing.measured(documents(spark)).where("doc_id is not null")
    small, large = (
        {r["doc_id"] for r in mixing.mix(sizes, mixing.mixing_plan(sizes, {"big": 1}, share)).collect()} for share in (0.1, 0.3)
    )
    assert small and small < large


def test_empty_table(spark):
    docs = documents(spark).limit(0)
    assert mixing.mix(docs, mixing.mixing_plan(mixing.measured(docs), {})).count() == 0
