"""Rearranges documents so that a model learns to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix, which are then
written in another order behind marks.  To find the cuts without listing all
lines, a Fenwick tree holds the numbers of lines and of code points in blocks of
the text; descending it by powers of two leads to the block in which a line
ends, and only that block is searched.

Python finds the places of the cuts.  Spark's own string functions do the rest,
so that no text comes back from the workers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4096
LINE_FEED = 10
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: What precedes prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


class LineTree:
    """Counts over the blocks of a UTF-8 text, in a Fenwick tree.

    Node ``i`` (from 1) sums the blocks from ``i`` down to, but not including,
    ``i`` without its lowest set bit: line feeds in the first column, code points
    in the second.
    """

    def __init__(self, text: bytes, block: int = BLOCK):
        self.text, self.block = text, block
        data = np.frombuffer(text, np.uint8)
        starts = np.arange(0, len(data), block)
        columns = [np.add.reduceat(x, starts, dtype=np.int64) if len(data) else np.zeros(0, np.int64) for x in (data == LINE_FEED, _starts(data))]
        sums = np.concatenate([np.zeros((1, 2), np.int64), np.stack(columns, axis=1).cumsum(axis=0)])
        node = np.arange(len(sums))
        self.nodes = sums - sums[node & (node - 1)]
        feeds, self.chars = map(int, sums[-1])
        self.lines = feeds + (len(data) > 0 and data[-1] != LINE_FEED)

    def chars_of(self, lines: int) -> int:
        """How many code points the first ``lines`` lines have, their line feeds included."""
        if lines == 0:
            return 0
        if lines >= self.lines:
            return self.chars
        blocks, chars, missing = 0, 0, lines
        for step in (1 << bit for bit in reversed(range(len(self.nodes).bit_length()))):
            if blocks + step < len(self.nodes) and self.nodes[blocks + step, 0] < missing:
                blocks += step
                missing -= int(self.nodes[blocks, 0])
                chars += int(self.nodes[blocks, 1])
        found = np.frombuffer(self.text, np.uint8)[blocks * self.block : (blocks + 1) * self.block]
        end = np.flatnonzero(found == LINE_FEED)[missing - 1] + 1
        return chars + int(_starts(found[:end]).sum())


def _starts(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a code point."""
    return (data & 0xC0) != 0x80


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the id and ``seed`` alone; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def cut(text: Column, first: Column, second: Column) -> Column:
    """A struct of ``n`` (lines), ``prefix_chars`` and ``middle_chars``.

    The prefix ends after the smaller of ``first`` and ``second`` modulo n + 1
    lines, the middle after the larger.
    """
    kind = pa.struct([("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

    def places(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *drawn in batches:
            found = []
            for value, *numbers in zip(texts, *(d.to_pylist() for d in drawn)):
                tree = LineTree(value.as_py())
                start, end = (tree.chars_of(lines) for lines in sorted(x % (tree.lines + 1) for x in numbers))
                found.append((tree.lines, start, end - start))
            yield pa.array([dict(zip(("n", "prefix_chars", "middle_chars"), f)) for f in found], kind)

    # Called nondeterministic, so that each text is cut once and not for every field used.
    udf = F.arrow_udf(places, "n long, prefix_chars long, middle_chars long").asNondeterministic()
    return udf(F.coalesce(text, F.lit("")).cast("binary"), first, second)


def rearranged(
    documents: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text",
    seed: int = 7, percent: int = 100, suffix_first_percent: int = 50, marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """``document`` (a struct of the columns ``keep``), ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, and ``suffix_first_percent`` of these
    have the suffix before the prefix.  Form and cuts depend on the id, ``seed``
    and the text alone, so repeated rows give repeated results.  Null texts count
    as empty.  An empty text, or one that holds a mark, stays as it is: its form
    is ``plain`` and its numbers of characters are null.  An empty table gives an
    empty result.
    """
    first, second, whether, order = draws(F.col(doc_id), seed)
    value = F.coalesce(F.col(text), F.lit(""))
    marked = reduce(Column.__or__, (F.contains(value, F.lit(m)) for m in marks))
    form = (
        F.when((value == "") | marked | (whether % 100 >= percent), PLAIN)
        .when(order % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    )
    kept = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("document")
    found = documents.select(kept, value.alias("whole"), form.alias("form"), cut(value, first, second).alias("cut"))
    start, length = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    part = lambda at, size: F.substring("whole", (at + 1).cast("int"), size.cast("int"))
    prefix, middle, suffix = part(F.lit(0), start), part(start, length), part(start + length, F.length("whole"))
    before = dict(zip(("prefix", "suffix", "middle"), map(F.lit, marks)))
    behind = F.concat(before["middle"], middle)
    output = (
        F.when(F.col("form") == PLAIN, F.col("whole"))
        .when(F.col("form") == SUFFIX_FIRST, F.concat(before["suffix"], suffix, before["prefix"], prefix, behind))
        .otherwise(F.concat(before["prefix"], prefix, before["suffix"], suffix, behind))
    )
    cuts = [F.when(F.col("form") != PLAIN, F.col(f"cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")]
    return found.select("document", "cut.n", "form", *cuts, output.alias("output"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)  # nothing stands before the first mark
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == PLAIN, output)
        .when(form == SUFFIX_FIRST, F.concat(second, middle, first))
        .otherwise(F.concat(first, middle, second))
    )
