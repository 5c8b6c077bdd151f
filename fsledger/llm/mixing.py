"""Mixing sources to target weights by nested hash thresholds.

Every document has a fixed place between 0 and 2^63: the hash of its id.  A
source contributes all its documents some whole number of times, and once more
those whose place is at or below the source's threshold.  A larger budget only
raises the threshold, so mixes of growing size are nested.

The threshold is found without sorting.  Words are summed by source and hash
bucket; the bucket in which the running sum passes the budget is split into
finer buckets, and only its documents are read again, until one place is left.
That last document is in the mix if this brings the sum nearer to the budget.

The driver holds one row per source, as the caller's weights do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fsledger.llm.common import stored, words

PLACE_BITS, LEVEL_BITS = 63, 9
#: Up to this many sources the plan is broadcast; beyond it Spark chooses the join.
BROADCAST_SOURCES = 100_000

PLAN_SCHEMA = "mix_source string, mix_source_size long, mix_target double, mix_passes int, mix_threshold long"


@dataclass
class SourceShare:
    """What one source gives: ``passes`` times everything, and once more the
    documents whose place is at most ``threshold``."""

    source: str | None
    size: int
    target: Fraction
    passes: int = 0
    threshold: int = -1

    def __post_init__(self) -> None:
        self.passes = int(self.target // self.size) if self.size else 0

    @property
    def rest(self) -> float:
        return float(self.target - self.passes * self.size)


def place(doc_id: Column, seed: int) -> Column:
    """A document's fixed place, from 0 to 2^63 - 1; rows with one id share it."""
    return F.xxhash64(F.lit(seed), doc_id.cast("string")).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def measured(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 42) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words (null text: 0) and ``place``, stored."""
    return stored(
        documents.select(
            F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
            F.size(words(F.col(text))).cast("long").alias("size"), place(F.col(doc_id), seed).alias("place"),
        ),
        "mix-sizes",
    )


def source_sizes(sizes: DataFrame) -> list[tuple[str | None, int]]:
    """Words by source, by code point of the source's name, null last."""
    rows = [(r["source"], r["size"]) for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or ""))


def targets(sizes: Sequence[tuple[str | None, int]], weights: Mapping[str | None, float], share: float = 1.0, most_passes: int = 3) -> list[SourceShare]:
    """Shares ``share`` of all words among the sources by weight.

    No target exceeds ``most_passes`` times its source's size; what is above
    goes to the others by weight.  A source without a weight gets nothing.
    """
    open_, left = {s: (size, Fraction(weights.get(s, 0))) for s, size in sizes}, Fraction(share) * sum(size for _, size in sizes)
    target = {s: Fraction(0) for s in open_}
    while open_:
        weight = sum(w for _, w in open_.values())
        full = {s for s, (size, w) in open_.items() if w == 0 or left * w >= most_passes * size * weight}
        for s in full or open_:
            size, w = open_[s]
            target[s] = Fraction(0) if w == 0 else min(Fraction(most_passes * size), left * w / weight)
        if not full:
            break
        left -= sum(target[s] for s in full)
        open_ = {s: x for s, x in open_.items() if s not in full}
    return [SourceShare(s, size, target[s]) for s, size in sizes]


def find_thresholds(sizes: DataFrame, shares: list[SourceShare]) -> None:
    """Sets each share's threshold so that its words come nearest to the target."""
    spark = sizes.sparkSession
    # By source: the hash bucket that holds the threshold, and the words still wanted from it.
    search = {s.source: (0, s.rest) for s in shares if s.rest > 0}
    by_source = {s.source: s for s in shares}
    for shift in range(PLACE_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        if not search:
            return
        wanted = spark.createDataFrame([(s, bucket, rest) for s, (bucket, rest) in search.items()], "wanted_source string, wanted_bucket long, rest double")
        inside = sizes.join(
            _small(wanted, len(search)),
            F.col("source").eqNullSafe(F.col("wanted_source")) & (F.shiftright("place", shift + LEVEL_BITS) == F.col("wanted_bucket")),
        )
        histogram = inside.groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.first("rest").alias("rest"), F.min("place").alias("low"), F.max("place").alias("high"),
        )
        running = Window.partitionBy("source").orderBy("bucket")
        edge = (
            histogram.withColumn("upto", F.sum("size").over(running))
            .where("upto >= rest")
            .withColumn("nth", F.row_number().over(running))
            .where("nth = 1")
        )
        rows = {r["source"]: r for r in edge.collect()}
        for source, (_, rest) in list(search.items()):
            row = rows[source]
            before = row["upto"] - row["size"]
            if row["low"] == row["high"]:
                taken = row["upto"] - rest <= rest - before
                by_source[source].threshold = row["high"] if taken else row["low"] - 1
                del search[source]
            else:
                search[source] = (row["bucket"], rest - before)


def plan_frame(spark: SparkSession, shares: list[SourceShare]) -> DataFrame:
    """One row per source, in the form that ``copies`` joins with."""
    rows = [(s.source, s.size, float(s.target), s.passes, s.threshold) for s in shares]
    return _small(spark.createDataFrame(rows, PLAN_SCHEMA), len(rows))


def mixing_plan(
    sizes: DataFrame, weights: Mapping[str | None, float], share: float = 1.0, most_passes: int = 3,
    totals: list[tuple[str | None, int]] | None = None,
) -> DataFrame:
    """The plan that brings the sources in ``sizes`` (see ``measured``) to ``weights``.

    ``totals`` saves summing them again where ``source_sizes`` is known.
    """
    shares = targets(source_sizes(sizes) if totals is None else totals, weights, share, most_passes)
    find_thresholds(sizes, shares)
    return plan_frame(sizes.sparkSession, shares)


def copies(place_: Column) -> Column:
    """How often the mix takes a document at this place of its source."""
    return F.col("mix_passes") + (place_ <= F.col("mix_threshold")).cast("int")


def mix(documents: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source", seed: int = 42) -> DataFrame:
    """The mixed documents with their own columns; one taken twice is there twice.

    Needs no sizes and no shuffle: each row is kept, repeated or dropped by its
    id's place.  Null sources are a source of their own, null ids share a place,
    and an empty table gives an empty mix.  ``documents`` may hold any columns
    whose names don't begin with ``mix_``.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    return (
        documents.join(plan, F.col(source).cast("string").eqNullSafe(F.col("mix_source")))
        .withColumn("mix_copy", F.explode(F.array_repeat(F.lit(True), copies(place(F.col(doc_id), seed)))))
        .select(*columns)
    )


def repeating_weights(sources: Sequence[str | None], cycle: Sequence[float] = (1, 2, 3)) -> dict[str | None, float]:
    """Weights dealt to the sources in turn."""
    return {s: cycle[i % len(cycle)] for i, s in enumerate(sources)}


def _small(frame: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(frame) if rows <= BROADCAST_SOURCES else frame
