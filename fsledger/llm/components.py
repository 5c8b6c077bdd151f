"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for links (``a``, ``b``).

    Each pass hangs the neighbours of every node below the smallest of them,
    first the larger ones, then the smaller ones; links only ever get shorter,
    and when a pass changes nothing, every node hangs below its root.  The
    number of passes grows with the logarithm of the longest chain.  Nodes
    without a link aren't in the result.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        edges = stored(_lower(_upper(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
    return tuple(row)


def _upper(edges: DataFrame) -> DataFrame:
    """Larger neighbours of a node hang below its smallest neighbour, or itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return (
        both.join(lowest, F.col("a") == F.col("node"))
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("least", "node").alias("b"))
        .distinct()
    )


def _lower(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours hang below the smallest of them."""
    lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = edges.join(lowest, F.col("a") == F.col("node")).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(lowest).distinct()
