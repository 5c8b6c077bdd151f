"""Near duplicates by SimHash, with pigeonring filtering of the candidates.

Two 64-bit fingerprints that differ in at most ``distance`` bits are cut into
equal segments, laid in a ring.  From at least one segment on, every run of
consecutive segments stays within its share of the budget: the first l of m
segments differ in at most l * distance / m bits.  While that share is below
one bit, the segments are equal, so they serve as the key under which
candidates meet; the longer runs are then checked one by one, up to the full
Hamming distance.

Exact copies share a fingerprint and are handled once.  Where more fingerprints
than ``crowd`` meet under one key, as those of a page copied thousands of times
with small edits, they aren't paired.  Each is listed under every fingerprint
within half the distance instead: two are linked exactly if they meet there, and
one link per member joins them all.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from fsledger.llm.common import stored
from fsledger.llm.components import connected_components

BITS, SEED = 64, 42


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text, unsigned; 0 if it has no word.

    Words are lower-cased in ASCII.  A text of fewer words than a shingle is one
    shingle.  A bit is set if it is in more than half the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64, n)
    bits = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 14):  # a very long text in blocks
        block = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bits > n, bitorder="little").view(np.uint64)[0])


def simhash_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a long (its 64 bits read as signed)."""

    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(prints, T.LongType())(text.cast("binary"))


def as_hex(fingerprint: Column) -> Column:
    """16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2, segments: int = 16, crowd: int = 64) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest id that links lead to.  Null, empty and
    blank texts share fingerprint 0 and are linked like any other; a null id is
    never the smallest unless its component has no other.
    """
    prints = stored(documents.select(F.col(doc_id).alias("doc_id"), simhash_column(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    groups = grouped(prints, distance, segments, crowd).select("fingerprint", F.col("kept.doc_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2, segments: int = 16, crowd: int = 64) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that of the smallest id.

    Rows that repeat an id are told apart by their fingerprints.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    prints = stored(documents.select(F.col(doc_id).alias("doc_id"), simhash_column(F.col(text), shingle).alias("fingerprint"), whole.alias("document")), "fingerprints")
    groups = grouped(prints.select("doc_id", "fingerprint"), distance, segments, crowd)
    first = groups.where("fingerprint = kept.fingerprint").select(F.col("fingerprint").alias("kept_print"), F.col("kept.doc_id").alias("kept_id"))
    kept = prints.join(first, (F.col("fingerprint") == F.col("kept_print")) & F.col("doc_id").eqNullSafe(F.col("kept_id")))
    return kept.dropDuplicates(["fingerprint", "doc_id"]).select("document.*")


def grouped(prints: DataFrame, distance: int, segments: int, crowd: int) -> DataFrame:
    """By ``fingerprint``, its group's ``kept``: the smallest ``doc_id`` and the fingerprint of that document."""
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(links(nodes.select("fingerprint"), distance, segments, crowd))
    own = F.struct(F.col("first_id").isNull().alias("without_id"), F.col("first_id").alias("doc_id"), "fingerprint")
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select("fingerprint", "root", own.alias("kept"))
    linked = rooted.where("root is not null")
    smallest = linked.groupBy(F.col("root").alias("of")).agg(F.min("kept").alias("kept"))
    in_groups = linked.drop("kept").join(smallest, F.col("root") == F.col("of")).select("fingerprint", "kept")
    return stored(in_groups.union(rooted.where("root is null").select("fingerprint", "kept")), "components")


def links(nodes: DataFrame, distance: int = 2, segments: int = 16, crowd: int = 64) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``distance`` bits.

    Every pair within the distance is connected, directly or through others that
    are within it of each other, and no link is longer.
    """
    if distance % 2 or segments not in (4, 8, 16, 32) or not 0 < distance < segments:
        raise ValueError("distance must be even, above 0 and below segments, which are 4, 8, 16 or 32")
    width = BITS // segments
    equal = -(-segments // distance) - 1  # so many segments have a budget below one bit
    rings = [_rotated(F.col("fingerprint"), i * width) for i in range(segments)]
    chains = nodes.select(F.explode(F.array(*(
        F.struct(
            F.shiftrightunsigned(ring, BITS - equal * width).bitwiseXOR(F.lit(i << (BITS - 7))).alias("chain"),
            F.lit(i).alias("start"), F.col("fingerprint"),
        )
        for i, ring in enumerate(rings)
    ))).alias("x")).select("x.*")
    sizes = stored(chains.groupBy("chain").agg(F.count("*").alias("members")).where("members > 1"), "chains")
    few = chains.join(sizes.where(F.col("members") <= crowd), "chain", "left_semi")
    a, b = few.alias("a"), few.select(F.col("chain").alias("chain_b"), F.col("start").alias("start_b"), F.col("fingerprint").alias("b")).alias("b")
    differ = _rotated_by(F.col("fingerprint").bitwiseXOR(F.col("b")), F.col("start") * width)
    within = [F.bit_count(F.shiftrightunsigned(differ, BITS - n * width)) <= n * distance // segments for n in range(equal + 1, segments + 1)]
    pairs = a.join(b, (F.col("chain") == F.col("chain_b")) & (F.col("start") == F.col("start_b")) & (F.col("fingerprint") < F.col("b")) & reduce(Column.__and__, within))

    crowded = chains.join(sizes.where(F.col("members") > crowd), "chain", "left_semi").select("fingerprint").distinct()
    flips = [sum(1 << i for i in which) for n in range(distance // 2 + 1) for which in combinations(range(BITS), n)]
    signed = [x - (1 << BITS) if x >> (BITS - 1) else x for x in flips]
    near = crowded.select("fingerprint", F.explode(F.transform(F.array(*map(F.lit, signed)).cast("array<bigint>"), lambda x: x.bitwiseXOR(F.col("fingerprint")))).alias("middle"))
    # A middle's smallest member links to all others; what has one member is dropped by the filter.
    first = near.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.count("*").alias("members")).where("members > 1")
    stars = near.join(first, "middle").where("fingerprint <> b")
    return pairs.select(F.col("fingerprint").alias("a"), "b").union(stars.select("fingerprint", "b"))


def _rotated(value: Column, by: int) -> Column:
    return value if by == 0 else F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by))


def _rotated_by(value: Column, by: Column) -> Column:
    """``value`` turned left; the JVM takes shifts modulo 64, so 0 needs no case."""
    return F.call_function("shiftleft", value, by).bitwiseOR(F.call_function("shiftrightunsigned", value, F.lit(BITS) - by))
