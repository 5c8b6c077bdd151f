"""Counts over the words and lines of each text, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fsledger.llm.common import WHITE_SPACE, words

SYMBOLS_PATTERN = r"[#*$%&|<>]"


def repeated_words(found: Column, window: int = 3) -> Column:
    """How many of the words ``found`` lie in a run of ``window`` words that occurs twice or more.

    Runs are compared by 64-bit hash.  Only where two are equal are all runs
    sorted to find their places.
    """
    starts = F.sequence(F.lit(0), F.size(found) - window)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(window))))

    def covered(hashed: Column) -> Column:
        ordered = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        same = _let(ordered, lambda s: F.filter(s, lambda x, k: (x["hash"] == F.get(s, k + 1)["hash"]) | (x["hash"] == F.get(s, k - 1)["hash"])))
        places = F.sort_array(F.transform(same, lambda x: x["at"]))
        new = _let(places, lambda p: F.transform(p, lambda at, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - at, F.lit(window)))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(found) < window, F.lit(0)).otherwise(counted)


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def text_statistics(documents: DataFrame, text: str, keep: list[Column]) -> DataFrame:
    """``keep`` and, as longs: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.  Null texts count as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length("whole") - F.length(F.regexp_replace("whole", SYMBOLS_PATTERN, "")),
        "n_dup_lines": repeated_lines(F.col("whole")),
        "n_repeat_words": repeated_words(F.col("words")),
    }
    return documents.select(F.struct(*keep).alias("kept"), value.alias("whole"), words(value).alias("words")).select(
        "kept.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)
