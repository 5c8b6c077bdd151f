"""What changed or moved between the last two crawls of each tree, for incremental backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fsledger.functions.columns import directory_of
from fsledger.operators.crawls import select_crawl_files
from fsledger.workspace import checkpoint_dir


def last_two_crawls(listing: DataFrame) -> DataFrame:
    """``root_path, source_file, age`` of each root's latest crawl (0) and the one before it (1).

    Roots crawled once are left out; of crawls written at the same time the
    larger file name is the later.
    """
    crawls = select_crawl_files(listing).where((F.col("delivered_as") == "typed") & F.col("root_path").isNotNull())
    root = Window.partitionBy("root_path")
    newest_first = root.orderBy(F.desc("written_at"), F.desc("file_name"))
    return (
        crawls.withColumn("age", F.row_number().over(newest_first) - 1)
        .withColumn("n", F.count(F.lit(1)).over(root))
        .where((F.col("n") > 1) & (F.col("age") < 2))
        .select("root_path", F.col("file_name").alias("source_file"), "age")
    )


def crawl_changes(inv: DataFrame, listing: DataFrame) -> DataFrame:
    """Files that are new, missing or changed in each root's latest crawl.

    ``status`` is ``changed`` when size, modification time or inode differ;
    access times don't matter.  Of rows repeating a path within a crawl the one
    with the largest change time (then modification time, size, inode) counts.
    Both crawls are reduced in one aggregate by path, without a join of the two.
    """
    files = inv.where(F.col("pw_fcount") == -1).join(last_two_crawls(listing), "source_file")
    seen = F.struct("st_ctime", "st_mtime", "st_size", "inode")
    pairs = files.groupBy("root_path", "path").agg(
        F.max(F.when(F.col("age") == 1, seen)).alias("old"), F.max(F.when(F.col("age") == 0, seen)).alias("new")
    )
    same = F.lit(True)
    for c in ("st_size", "st_mtime", "inode"):
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    status = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "missing").when(~same, "changed")
    old, new = F.col("old.st_size"), F.col("new.st_size")
    return pairs.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "root_path", "path", "status", old.alias("old_bytes"), new.alias("new_bytes"),
        (F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).cast("bigint").alias("delta_bytes"),
    )


def moved_trees(inv: DataFrame, listing: DataFrame) -> DataFrame:
    """Directories that have another path in their root's latest crawl than in the one before.

    A directory is known by device and inode.  One that only moved along with a
    directory above it isn't listed.  ``kept_bytes`` is the part of its files'
    ``bytes`` that the earlier crawl holds at the same place with equal inode,
    size and time, and which a backup can therefore move instead of copying.
    """
    rows = inv.join(last_two_crawls(listing), "source_file")
    paths = rows.where("pw_fcount >= 0").groupBy("root_path", "st_dev", "inode").agg(
        F.min(F.when(F.col("age") == 1, F.col("path"))).alias("old_path"), F.min(F.when(F.col("age") == 0, F.col("path"))).alias("new_path")
    )
    checkpoint_dir(inv.sparkSession)
    moved = paths.where("old_path <> new_path").checkpoint()

    # What both paths end with, cut off step by step, leads to the directories that may have taken it along.
    old, new = F.split("old_path", "/", -1), F.split("new_path", "/", -1)
    steps = F.sequence(F.lit(1), F.greatest(F.least(F.size(old), F.size(new)) - 1, F.lit(1)))
    cut = lambda parts, n: F.array_join(F.slice(parts, 1, F.size(parts) - n), "/")
    end = lambda parts, n: F.slice(parts, F.size(parts) - n + 1, n)
    possible = F.least(F.size(old), F.size(new)) > 1
    above = F.transform(F.filter(steps, lambda n: possible & (end(old, n) == end(new, n))), lambda n: F.struct(cut(old, n).alias("old_path"), cut(new, n).alias("new_path")))
    key = ["root_path", "st_dev", "inode"]
    along = moved.select(*key, F.inline(above)).join(moved.select("root_path", "old_path", "new_path"), ["root_path", "old_path", "new_path"], "left_semi")
    top = moved.join(along.select(*key).distinct(), key, "left_anti").checkpoint()

    seen = F.struct("st_ctime", "st_mtime", "st_size", "inode")
    files = rows.where("pw_fcount = -1").groupBy("root_path", "path").agg(
        F.max(F.when(F.col("age") == 1, seen)).alias("old"), F.max(F.when(F.col("age") == 0, seen)).alias("new")
    )
    later = files.where("new is not null").select("root_path", "path", F.when(F.contains("path", F.lit("/")), directory_of("path")).alias("directory"), "new")
    parts = F.split("directory", "/", -1)
    folders = later.select("root_path", "directory").where("directory is not null").distinct().withColumn(
        "new_path", F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    )
    inside = folders.join(top, ["root_path", "new_path"]).select("root_path", "directory", "st_dev", F.col("inode").alias("of_inode"), "old_path", "new_path")
    place = F.concat("old_path", F.substring("path", F.length("new_path") + 1, F.length("path")))
    found = later.join(inside, ["root_path", "directory"]).withColumn("old_place", place)
    earlier = files.where("old is not null").select("root_path", F.col("path").alias("old_place"), "old")
    same = F.lit(True)
    for c in ("inode", "st_size", "st_mtime"):
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    size = F.col("new.st_size")
    sums = found.join(earlier, ["root_path", "old_place"], "left").groupBy("root_path", "st_dev", F.col("of_inode").alias("inode")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum(size).alias("bytes"), F.sum(F.when(F.col("old").isNotNull() & same, size)).alias("kept_bytes")
    )
    totals = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_files", "bytes", "kept_bytes")]
    return top.join(sums, key, "left").select(*key, "old_path", "new_path", *totals)
