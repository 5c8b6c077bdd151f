"""Quality rules: fixed limits, then robust multivariate outliers by language and source.

The counts of a text become a vector of four numbers that hardly depend on its
length.  For every pair of language and source, the minimum covariance
determinant gives the centre and spread of the bulk of its texts, whatever a
minority of junk looks like.  It is found by concentration steps: starting from
medians, the rows nearest to the centre give the next centre and covariance.
Texts whose Mahalanobis distance from the centre is beyond the limit go.

Few rows say little about their spread.  So the estimate of each pair is blended
with its language's, and that with the estimate of all texts; the more rows, the
more their own estimate counts.

All steps are native aggregations over a narrow stored table; no step gathers
the rows of a group.
"""

from __future__ import annotations

from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fsledger.llm.common import stored
from fsledger.llm.statistics import text_statistics

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: By part of the vector, the spread that says nothing: it is added to what a source shows.
NOISE = {"word_length": 0.06, "symbols": 0.03, "repeated_lines": 0.06, "repeated_words": 0.05}
#: Variance of the share of repeated words in a text of one word; it shrinks with the number of words.
REPEATED_BY_CHANCE = 0.6
PARTS = list(NOISE)
ALL = "all"
#: A cell's rows are joined in so many parts, as one cell may hold most of them.
SALTS = 16
LOWER = [(i, j) for i in range(len(PARTS)) for j in range(i + 1)]  # of a symmetric matrix


def vector() -> dict[str, Column]:
    """The transformed statistics, by name; texts without words have no vector."""
    n = F.col("n_words")
    return {
        "word_length": F.ln(F.col("word_chars") / n),
        "symbols": F.sqrt(F.col("n_symbols") / F.col("word_chars")),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / n),
        "repeated_words": F.col("n_repeat_words") / n,
    }


def chi_squared(x: float, degrees: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - exp(-x / 2) * sum((x / 2) ** k / factorial(k) for k in range(degrees // 2))


def chi_squared_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_squared(middle, degrees) < share else (low, middle)
    return high


def spread_factor(share: float) -> float:
    """By this the covariance of the nearest ``share`` of normal rows is too small."""
    limit = chi_squared_quantile(share, len(PARTS))
    return share / chi_squared(limit, len(PARTS) + 2)


def failed_limits(least_words: int = 50, most_repeated: int = 50) -> Column:
    """Too few words, or over ``most_repeated`` percent of them in repeated runs."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def squared_distance() -> Column:
    """Mahalanobis distance squared, from ``n_words`` and the columns of an estimate (see ``estimates``).

    In a short text one repeated run is a large share, so the last part has more room there.
    """
    whitened: list[Column] = []
    for i, part in enumerate(PARTS):
        inner = sum((F.col(f"root_{i}_{j}") * whitened[j] for j in range(i)), F.lit(0.0))
        root = F.col(f"root_{i}_{i}")
        if part == "repeated_words":  # the last one, so that no other root depends on its variance
            root = F.sqrt(root * root + REPEATED_BY_CHANCE / F.greatest("n_words", F.lit(1)))
        whitened.append((F.col(part) - F.col(f"centre_{i}") - inner) / root)
    return sum((y * y for y in whitened), F.lit(0.0))


def with_roots(out: DataFrame, noise: list[float]) -> DataFrame:
    """``out`` with the triangular root (Cholesky) of its covariance plus ``noise`` squared, in place of the covariance."""
    for i, j in LOWER:
        value = F.col(f"covariance_{i}_{j}") - sum((F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}") for k in range(j)), F.lit(0.0))
        # Noise bounds each diagonal value from below, but for rounding.
        root = F.sqrt(F.greatest(value, F.lit(0.0)) + noise[i] ** 2) if i == j else value / F.col(f"root_{j}_{j}")
        out = out.withColumn(f"root_{i}_{j}", root)
    return out.drop(*(f"covariance_{i}_{j}" for i, j in LOWER))


def estimates(rows: DataFrame, factor: float) -> DataFrame:
    """By cell: how many rows, their centre, and the root of their covariance with noise added."""
    means = [F.avg(p).alias(f"centre_{i}") for i, p in enumerate(PARTS)]
    covariances = [(F.covar_pop(PARTS[i], PARTS[j]) * factor).alias(f"covariance_{i}_{j}") for i, j in LOWER]
    return with_roots(rows.groupBy("cell").agg(F.count("*").alias("many"), *means, *covariances), list(NOISE.values()))


def blended(own: DataFrame, wider: DataFrame, steady_rows: int) -> DataFrame:
    """The estimates ``own``, each mixed with that of the cell ``within`` which it lies, from ``wider``.

    The wider one counts like ``steady_rows`` rows, and a single row has no say
    against it.  The result is the centre and covariance of both groups taken
    together, so it also spans the way from one centre to the other: rows that
    agree with each other are no outliers for being unlike the rest.
    """
    share = (F.col("many") - 1) / (F.col("many") - 1 + steady_rows)
    values = [*(f"centre_{i}" for i in range(len(PARTS))), *(f"root_{i}_{j}" for i, j in LOWER)]
    both = own.join(wider.select(F.col("cell").alias("within"), *(F.col(v).alias(f"wider_{v}") for v in values)), "within")
    apart = [F.col(f"centre_{i}") - F.col(f"wider_centre_{i}") for i in range(len(PARTS))]

    def covariance(i: int, j: int) -> Column:
        inner, outer = (sum((F.col(f"{of}root_{i}_{k}") * F.col(f"{of}root_{j}_{k}") for k in range(j + 1)), F.lit(0.0)) for of in ("", "wider_"))
        return share * inner + (1 - share) * outer + share * (1 - share) * apart[i] * apart[j]

    centres = [(F.col(f"wider_centre_{i}") + share * apart[i]).alias(f"centre_{i}") for i in range(len(PARTS))]
    mixed = both.select("cell", *centres, *(covariance(i, j).alias(f"covariance_{i}_{j}") for i, j in LOWER))
    return with_roots(mixed, [0.0] * len(PARTS))  # both have their noise


def first_estimates(rows: DataFrame) -> DataFrame:
    """By cell: medians, and spreads from the distance between the quartiles."""
    quartiles = rows.groupBy("cell").agg(*(F.percentile_approx(p, [0.25, 0.5, 0.75]).alias(p) for p in PARTS))
    spread = {p: F.sqrt(F.pow((F.col(p)[2] - F.col(p)[0]) / 1.349, 2) + NOISE[p] ** 2) for p in PARTS}
    return quartiles.select(
        "cell", *(F.col(p)[1].alias(f"centre_{i}") for i, p in enumerate(PARTS)),
        *((spread[PARTS[i]] if i == j else F.lit(0.0)).alias(f"root_{i}_{j}") for i, j in LOWER),
    )


def minimum_covariance(rows: DataFrame, nearest: float = 0.75, steps: int = 4, reweighted: float = 0.975) -> DataFrame:
    """The estimate of every cell: ``steps`` concentration steps over its nearest
    rows, then one over all rows that are no outliers by the result."""
    rows = rows.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    with_cell = lambda by_cell: rows.join(by_cell.withColumn("salt", salts), ["cell", "salt"])
    found = stored(first_estimates(rows), "spread")
    for _ in range(steps):
        limits = with_cell(found).groupBy("cell").agg(F.percentile_approx(squared_distance(), nearest, 1000).alias("limit"))
        limited = stored(found.join(limits, "cell"), "limits")  # one row for each cell, so that its size is known
        near = with_cell(limited).where(squared_distance() <= F.col("limit"))
        found = stored(estimates(near.select("cell", *PARTS), spread_factor(nearest)), "spread")
    inside = with_cell(found).where(squared_distance() <= chi_squared_quantile(reweighted, len(PARTS)))
    return stored(estimates(inside.select("cell", *PARTS), spread_factor(reweighted)), "spread")


def judged(
    documents: DataFrame, keep: list[str], text: str = "text", lang: str = "lang", source: str = "source",
    outlying: float = 1e-6, steady_rows: int = 30,
) -> DataFrame:
    """``document`` (a struct of the columns ``keep``), the counts of
    ``text_statistics``, ``base_failed``, ``distance`` and ``kept``.

    ``outlying`` is the share of normal rows that the limit on the distance
    would reject.  The estimate of a wider group counts like ``steady_rows`` rows
    of a narrower one (see ``blended``).  Texts that fail the fixed limits, as null and blank ones do,
    have no distance and don't shape the estimates.  Null languages and sources
    are values of their own.  Repeated rows are judged alike and all returned.
    """
    key = F.to_json(F.struct(F.col(lang).alias("lang"), F.col(source).alias("source")))
    kept = [F.struct(*(F.col(f"`{c}`") for c in keep)).alias("document"), F.col(lang).alias("lang"), key.alias("key")]
    counted = stored(text_statistics(documents, text, kept).withColumn("base_failed", failed_limits()), "counts")
    sound = counted.where("not base_failed")
    of_lang = F.concat(F.lit("all of "), F.to_json(F.struct("lang"))).alias("of_lang")
    rows = stored(sound.select("key", of_lang, "n_words", *(v.alias(n) for n, v in vector().items())), "vectors")
    found = minimum_covariance(rows.select(F.explode(F.array("key", "of_lang", F.lit(ALL))).alias("cell"), "n_words", *PARTS))
    keys = stored(rows.select(F.col("key").alias("cell"), F.col("of_lang").alias("within")).distinct(), "keys")
    languages = keys.select(F.col("within").alias("cell"), F.lit(ALL).alias("within")).distinct()
    by_lang = stored(blended(found.join(languages, "cell"), found, steady_rows), "spread-by-language")
    by_key = blended(found.join(keys, "cell"), by_lang, steady_rows).withColumnRenamed("cell", "key")
    by_key = stored(by_key, "spread-by-source")  # small, and known to be
    limit = chi_squared_quantile(1 - outlying, len(PARTS))
    measured = counted.join(by_key, "key", "left").withColumns({n: F.when(~F.col("base_failed"), v) for n, v in vector().items()})
    return measured.withColumn("distance", F.sqrt(squared_distance())).select(
        "document", *COUNTS, "base_failed", "distance", F.coalesce(F.col("distance") <= limit**0.5, F.lit(False)).alias("kept")
    )
