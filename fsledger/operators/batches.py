"""Divides files into batches of limited size, for copying a file system in parallel.

Folders within the limits stay whole; the files of larger ones are dealt one by
one.  A running total over these units cuts them into pieces of up to a batch.
Pieces are then merged until no two would fit together: they are kept in blocks,
and every pair of blocks meets once in a task of its own.
"""

from __future__ import annotations

from heapq import heappop, heappush
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.functions.columns import directory_of
from fsledger.operators.ranking import with_running_totals
from fsledger.schema import TIB
from fsledger.workspace import checkpoint_dir, scratch_path


class Batch(NamedTuple):
    n_files: int
    bytes: int
    block: int
    pieces: list[int]

    def with_other(self, other: Batch) -> Batch:
        return Batch(self.n_files + other.n_files, self.bytes + other.bytes, self.block, self.pieces + other.pieces)


def merged(batches: list[Batch], max_bytes: int, max_files: int) -> list[Batch]:
    """Merges batches until no two of them would keep both limits together."""
    small = None
    heavy, many = [], []  # over half of the bytes; of the others, over half of the files
    for batch in sorted(batches):
        if 2 * batch.bytes <= max_bytes and 2 * batch.n_files <= max_files:
            batch = small.with_other(batch) if small else batch  # two small ones always fit
            small = None
        if 2 * batch.bytes > max_bytes:
            heavy.append(batch)
        elif 2 * batch.n_files > max_files:
            many.append(batch)
        else:
            small = batch
    many.sort(key=lambda b: -b.bytes)
    found, fitting = [], []
    for batch in sorted(heavy, key=lambda b: -b.bytes):  # each has room for at least the bytes that the one before had
        while many and many[-1].bytes + batch.bytes <= max_bytes:
            heappush(fitting, many.pop())
        if fitting and fitting[0].n_files + batch.n_files <= max_files:
            batch = batch.with_other(heappop(fitting))
        found.append(batch)
    found += fitting + many
    if small:
        room = (i for i, b in enumerate(found) if b.bytes + small.bytes <= max_bytes and b.n_files + small.n_files <= max_files)
        place = next(room, None)
        if place is None:
            found.append(small)
        else:
            found[place] = found[place].with_other(small)
    return found


def merge_batches(batches: DataFrame, max_bytes: int, max_files: int, block_size: int = 100_000) -> DataFrame:
    """Merges ``piece, n_files, bytes`` into batches, no two of which would keep both limits together.

    Returns each ``piece`` with its ``batch``.  A task holds two blocks of about
    ``block_size`` rows.  Two batches that don't fit together never will, as
    batches only grow, so it is enough that each pair of blocks meets once.
    """
    checkpoint_dir(batches.sparkSession)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        given = [Batch(int(n), int(b), int(k), [int(p) for p in ps]) for n, b, k, ps in rows[list(Batch._fields)].itertuples(index=False)]
        return pd.DataFrame(merged(given, max_bytes, max_files), columns=list(Batch._fields))

    last = 2 * (batches.count() // (2 * block_size)) + 1  # an even number of blocks, from 0 to this
    block = F.pmod(F.xxhash64("piece"), F.lit(last + 1)).cast("bigint")
    found = batches.select("n_files", "bytes", block.alias("block"), F.array("piece").alias("pieces"))
    for turn in range(last):
        mirrored = F.pmod(2 * turn - F.col("block"), F.lit(last))
        other = F.when(F.col("block") == last, turn).when(mirrored == F.col("block"), last).otherwise(mirrored)
        pair = F.least("block", other)
        found = found.groupBy(pair.alias("pair")).applyInPandas(merge, found.schema).checkpoint()
    return found.select(F.explode("pieces").alias("piece"), F.array_min("pieces").alias("batch"))


def copy_batches(files: DataFrame, max_bytes: int = 10 * TIB, max_files: int = 100_000, block_size: int = 100_000) -> DataFrame:
    """Every file's ``path``, ``st_size`` and ``batch``, which holds ``max_bytes`` and ``max_files`` at most.

    ``files`` has a row for each path; rows without one are left out.  Missing
    and negative sizes count as 0.  Files of a folder share a batch unless all
    of them together exceed a limit.  A file larger than ``max_bytes`` is alone
    in its batch.  No two batches together would keep both limits.
    """
    spark = files.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    sized = stored(
        files.where("path is not null").select("path", "st_size", directory_of("path").alias("folder"), F.greatest("st_size", F.lit(0)).alias("bytes")),
        "files-to-copy",
    )
    # Stored, so that Spark can split the rows of a very large folder when it joins them.
    folders = stored(sized.groupBy("folder").agg(F.count(F.lit(1)).alias("n_files"), F.sum("bytes").alias("bytes")), "folders-to-copy")
    fits = (F.col("n_files") <= max_files) & (F.col("bytes") <= max_bytes)
    single = sized.join(folders.where(~fits).select("folder"), "folder", "left_semi")
    units = folders.where(fits).select("folder", F.lit(None).cast("string").alias("path"), F.lit(None).cast("bigint").alias("st_size"), "n_files", "bytes").unionByName(
        single.select("folder", "path", "st_size", F.lit(1).cast("bigint").alias("n_files"), "bytes")
    )
    # Units that weigh ``full`` together keep both limits, as shares of bytes are rounded up.
    full = 1000 * max_files
    weight = 1000 * F.col("n_files") + F.floor(F.col("bytes") / max_bytes * full) + 1
    weighed = units.withColumn("weight", F.when(2 * weight <= full, weight).otherwise(0))  # 0: a piece of its own
    half = F.floor((F.col("total") - F.col("weight")) * 2 / full)
    piece = F.when(F.col("weight") == 0, 2 * F.col("rank") + 1).otherwise(2 * half).cast("bigint")
    placed = stored(with_running_totals(weighed, [F.asc("folder"), F.asc("path")], "weight").withColumn("piece", piece), "pieces-to-copy")
    pieces = placed.groupBy("piece").agg(F.sum("n_files").alias("n_files"), F.sum("bytes").alias("bytes"))
    batches = merge_batches(pieces, max_bytes, max_files, block_size)
    whole = sized.join(placed.where("path is null").select("folder", "piece"), "folder").select("path", "st_size", "piece")
    return whole.unionByName(placed.where("path is not null").select("path", "st_size", "piece")).join(batches, "piece").select("path", "st_size", "batch")
