"""A quality classifier of few readable rules.

A random forest over text statistics proposes rules: every path from a root
down to a node is a conjunction of limits.  A logistic regression with lasso
penalty then weighs all rules at once and drops most.  What is left is compiled
into one column expression, so scoring needs neither the model nor Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fsledger.llm.common import stored, words
from fsledger.llm.statistics import SYMBOLS_PATTERN, repeated_lines

BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


@dataclass(frozen=True)
class Rule:
    """Limits on statistics: above the first, at most the second; None where there is none."""

    limits: tuple[tuple[str, float | None, float | None], ...]

    def holds(self) -> Column:
        parts = [F.col(n) > low for n, low, _ in self.limits if low is not None] + [F.col(n) <= high for n, _, high in self.limits if high is not None]
        return reduce(Column.__and__, parts)

    def __str__(self) -> str:
        return " and ".join(f"{'' if low is None else f'{low:.4g} < '}{n}{'' if high is None else f' <= {high:.4g}'}" for n, low, high in self.limits)


@dataclass
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float] = field(default_factory=dict)

    def score(self) -> Column:
        """The probability of label 1, over the columns of ``described``."""
        total = sum((F.when(rule.holds(), weight).otherwise(0.0) for rule, weight in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def described(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` and the statistics that rules speak of, for whole texts; null counts as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    held = documents.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("document"), value.alias("whole"), words(value).alias("words"))
    without = {name: F.length(F.regexp_replace("whole", pattern, "")) for name, pattern in PATTERNS.items()}
    counted = held.select(
        "document", F.size("words").alias("n_words"), F.length("whole").alias("n_chars"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.size(F.array_distinct("words")).alias("n_distinct"), repeated_lines(F.col("whole")).alias("n_dup_lines"), *(c.alias(n) for n, c in without.items()),
    )
    n_words, n_chars = F.greatest("n_words", F.lit(1)), F.greatest("n_chars", F.lit(1))
    return counted.select(
        "document", F.ln(n_words).alias("log_words"), (F.col("word_chars") / n_words).alias("word_length"),
        (F.col("n_distinct") / n_words).alias("distinct_share"), (F.ln(F.greatest("n_distinct", F.lit(1))) / F.ln(n_words + 1)).alias("variety"),
        (F.col("n_dup_lines") / n_words).alias("repeated_lines"), *((1 - F.col(n) / n_chars).alias(n) for n in PATTERNS),
    )


#: Shares of characters, by what is counted; of an empty text all are 1.
PATTERNS = {"symbol_share": SYMBOLS_PATTERN, "capital_share": r"\p{Lu}", "mark_share": r"[.,;:!?]", "digit_share": r"[0-9]"}
SAMPLE_PARTS = 4
STATISTICS = ["log_words", "word_length", "distinct_share", "variety", "repeated_lines", *PATTERNS]


def tree_rules(description: str) -> list[Rule]:
    """The rules of a tree ensemble as Spark prints it: one for every path to a node below a root."""
    path: list[tuple[int, str, str, float]] = []
    found: dict[Rule, None] = {}
    for line in description.splitlines():
        if branch := BRANCH.match(line):
            depth = len(branch[1])
            path = [step for step in path if step[0] < depth] + [(depth, STATISTICS[int(branch[2])], branch[3], float(branch[4]))]
            names = sorted({name for _, name, _, _ in path})
            low = {n: max((x for _, m, sign, x in path if m == n and sign == ">"), default=None) for n in names}
            high = {n: min((x for _, m, sign, x in path if m == n and sign == "<="), default=None) for n in names}
            found[Rule(tuple((n, low[n], high[n]) for n in names))] = None
    return list(found)


def sampled(rows: DataFrame, about: int, key: Column) -> DataFrame:
    """All rows if there are at most ``about``, else so many, chosen by the hash of ``key``."""
    share = min(1.0, about / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)))


def fit(labelled: DataFrame, key: Column, label: str = "label", trees: int = 20, depth: int = 3, penalty: float = 0.002, sample_rows: int = 20_000) -> RuleEnsemble:
    """Learns ``label`` (0 or 1) from rows with the statistics of ``described``.

    ``sample_rows`` bounds what is learned from, about.  Rows without a label
    teach nothing.  With one label alone, its share is the score of every text;
    without any, the score is a half.
    """
    known = labelled.where(F.col(label).isin(0, 1))
    # Learning goes over the sample hundreds of times, so it lies in a few parts, however large the table is.
    sample = sampled(known, sample_rows, key).select(key.alias("key"), F.col(label).cast("double").alias("label"), *STATISTICS)
    rows = stored(sample.repartition(SAMPLE_PARTS, "key").sortWithinPartitions("key", *STATISTICS), "sample").cache()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        rows.unpersist()
        return RuleEnsemble({0.0: -7.0, 1.0: 7.0}[next(iter(counts))] if counts else 0.0)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, subsamplingRate=0.5, seed=7)
    model = forest.fit(rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = tree_rules(model.toDebugString)
    if not rules:  # the statistics are the same for both labels
        rows.unpersist()
        share = counts[1.0] / sum(counts.values())
        return RuleEnsemble(log(share / (1 - share)))
    held = F.array(*(rule.holds().cast("double") for rule in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    weighed = lasso.fit(rows.select("label", array_to_vector(held).alias("features")))
    rows.unpersist()
    return RuleEnsemble(weighed.intercept, {r: float(w) for r, w in zip(rules, weighed.coefficients) if abs(w) > 1e-6})
