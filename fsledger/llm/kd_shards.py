"""Divides documents into shards of nearly equal size that hold similar documents, by a k-d tree.

Every node of the tree is a range of shards.  Its documents are split along the
metadata dimension in which they spread widest, at the weighted median: the
place where the bytes on both sides are as the numbers of shards on both sides.
This goes on until a node is one shard, so no shard is far from the target size.

All nodes of a level are split together.  A median is found digit by digit: a
histogram of bytes over the first digit shows which bucket holds it, the next
histogram refines this bucket only.  Nothing is sorted, and each histogram is
small, however many documents lie in one node.

All steps are native aggregations over a narrow stored table.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fsledger.llm.common import stored

#: Bits of a place along a dimension, and of what orders documents at the same place.
PLACE_BITS, TIE_BITS = 21, 24
DIGIT_BITS = 15
DIGITS = (PLACE_BITS + TIE_BITS) // DIGIT_BITS
#: About so many rows are numbered together.
BLOCK_ROWS = 20_000


def size_of(text: Column) -> Column:
    """Bytes in UTF-8 plus one, as if a line feed ended the text; null counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def category(value: Column) -> Column:
    """A number for a value that has no order, so that equal ones lie at one place."""
    return F.crc32(F.coalesce(value.cast("string"), F.lit("")).cast("binary"))


def placed(rows: DataFrame, dimensions: int) -> DataFrame:
    """``rows`` with ``places``: each of the numbers ``at`` as its place between the least and the greatest of all rows.

    What is null or no number lies at the beginning.
    """
    number = lambda i: F.when(~F.isnan(F.col("at")[i]) & (F.abs(F.col("at")[i]) < float("inf")), F.col("at")[i])
    ends = rows.agg(*(f(number(i)) for i in range(dimensions) for f in (F.min, F.max))).first()
    places = []
    for i, (low, high) in enumerate(zip(ends[::2], ends[1::2])):
        extent = (high - low) if low is not None and high > low else 1.0
        places.append(F.coalesce(F.floor((number(i) - (low or 0.0)) / extent * (2**PLACE_BITS - 1)).cast("int"), F.lit(0)))
    return rows.withColumn("places", F.array(*places)).drop("at")


def borders(rows: DataFrame, dimensions: int) -> DataFrame:
    """For each ``node`` of several shards: the ``axis`` to split along, and the first key of the right side."""
    open_nodes = rows.where("shards > 1")
    widths = [(F.max(F.col("places")[i]) - F.min(F.col("places")[i])).alias(f"w{i}") for i in range(dimensions)]
    widest = F.greatest(*(F.col(f"w{i}") for i in range(dimensions)), F.lit(-1))
    nodes = open_nodes.groupBy("node", "shards").agg(F.sum("size").alias("bytes"), *widths).select(
        "node", (F.array_position(F.array(*(F.col(f"w{i}") for i in range(dimensions))), widest) - 1).cast("int").alias("axis"),
        (F.col("bytes") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("goal"),
        F.lit(0).cast("long").alias("found"), F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("here"),
    )
    for digit in range(DIGITS):
        left = DIGIT_BITS * (DIGITS - 1 - digit)
        # One row for each node, of which there are fewer than shards.
        near = open_nodes.join(F.broadcast(nodes), "node").withColumn("bucket", F.shiftright(key(F.col("axis")), left))
        inside = near.where(F.shiftright("bucket", DIGIT_BITS) == F.col("found"))
        histogram = inside.groupBy("node", "axis", "goal", "before", "bucket").agg(F.sum("size").alias("here"))
        so_far = F.sum("here").over(Window.partitionBy("node").orderBy("bucket")) + F.col("before")
        reached = histogram.withColumn("until", so_far).where(F.col("until") >= F.col("goal"))
        first = reached.groupBy("node").agg(F.min_by(F.struct("axis", "goal", F.col("bucket").alias("found"), (F.col("until") - F.col("here")).alias("before"), "here"), "bucket").alias("x"))
        nodes = first.select("node", "x.*")
    # The rows at the median itself go to the side that this leaves nearer to its goal.
    nearer_with = F.col("before") + F.col("here") - F.col("goal") <= F.col("goal") - F.col("before")
    return nodes.select("node", "axis", (F.col("found") + nearer_with.cast("long")).alias("border"))


def key(axis: Column) -> Column:
    """A row's place along a dimension; rows at the same place are ordered by ``tie``."""
    return F.shiftleft(F.get("places", axis).cast("long"), TIE_BITS).bitwiseOR(F.col("tie"))


def split(rows: DataFrame, dimensions: int) -> DataFrame:
    """``rows`` one level further down the tree."""
    found = borders(rows, dimensions)
    half = F.floor(F.col("shards") / 2)
    right = key(F.col("axis")) >= F.col("border")
    moved = rows.join(F.broadcast(found), "node", "left")  # one row for each node
    return stored(moved.select(
        *(c for c in rows.columns if c not in ("node", "shards")),
        F.when(right, F.col("node") + half).otherwise(F.col("node")).alias("node"),
        F.when(right, F.col("shards") - half).when(~right, half).otherwise(F.col("shards")).alias("shards"),
    ), "level")


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``slot`` in their ``shard``, from 0 without gaps.

    Rows are numbered in blocks by the hash of their id, so no task gets a whole shard.
    """
    blocks = 1 + rows.count() // BLOCK_ROWS
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("tie", "size"), F.lit(blocks)))
    sizes = blocked.groupBy("shard", "block").agg(F.count("*").alias("many"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("tie", "size", "order"))
    return blocked.withColumn("nth", within).join(starts, ["shard", "block"]).withColumn("slot", F.col("start") + F.col("nth") - 1)


def sharded(
    documents: DataFrame, keep: dict[str, Column], metadata: list[Column], target_bytes: int | None = None, shards: int | None = None,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``document`` (a struct of the columns ``keep``), ``size`` (see ``size_of``), ``shard`` and ``slot`` of every row.

    Give either the size that a shard should have or the number of ``shards``,
    numbered from 0.  ``metadata`` are numbers, of which nulls count as the
    least.  Documents at the same place are told apart by a hash of text and id:
    copies of a text mostly stay together, and a text copied so often that it
    doesn't fit a shard is divided.  Rows that repeat an id and its text stay
    together.  With fewer documents than shards, some shards are empty; an empty
    table gives an empty result.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    half = TIE_BITS // 2
    bits = lambda value: F.shiftrightunsigned(value, 64 - half)
    tie = F.shiftleft(bits(F.xxhash64(text)), half).bitwiseOR(bits(F.xxhash64(doc_id)))
    described = stored(documents.select(
        F.struct(*(c.alias(n) for n, c in keep.items())).alias("document"), F.xxhash64(doc_id, text).alias("order"),
        size_of(F.col(text)).alias("size"), tie.alias("tie"), F.array(*(m.cast("double") for m in metadata)).alias("at"),
    ), "described")
    if shards is None:
        shards = max(1, ceil((described.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    root = {"node": F.lit(0).cast("long"), "shards": F.lit(shards).cast("long")}
    rows = stored(placed(described, len(metadata)).withColumns(root), "level")
    for _ in range((shards - 1).bit_length()):
        rows = split(rows, len(metadata))
    return numbered(rows.withColumn("shard", F.col("node").cast("int"))).select("document", "size", "shard", "slot")
