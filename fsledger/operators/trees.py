"""Reports on whole directory trees, by the paths of current entries.

An entry lies beneath a folder when its path begins with the folder's path and
a slash.  Files are first summed by directory, and only these sums are repeated
for the folders above, so the rows grow with directories and depth, not files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fsledger.functions.columns import age_days, directory_of
from fsledger.operators.lookup import attach_name
from fsledger.workspace import checkpoint_dir


def _directory() -> Column:
    """The directory of ``path``; null for a path without a slash, which lies beneath nothing."""
    return F.when(F.contains("path", F.lit("/")), directory_of("path"))


def _with_all_above(directory: str) -> Column:
    """A directory's path and those of all directories above it."""
    parts = F.split(directory, "/", -1)
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def archive_trees(
    latest: DataFrame, folders: DataFrame, users: DataFrame, as_of: int, min_days: int = 365
) -> DataFrame:
    """The topmost folders with files beneath them, none of which was accessed for ``min_days``.

    ``latest`` holds the current entries and ``folders`` the current populated
    folders.  A file without an access time isn't cold.  No file counts twice.
    """
    cold = F.coalesce(age_days("st_atime", as_of) > min_days, F.lit(False))
    by_directory = latest.where(F.col("pw_fcount") == -1).groupBy(_directory().alias("directory")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("st_size").alias("bytes"),
        F.max("st_atime").alias("last_access"), F.bool_and(cold).alias("cold"),
    )
    beneath = by_directory.withColumn("path", F.explode(_with_all_above("directory"))).groupBy("path").agg(
        F.sum("n_files").alias("n_files"), F.sum("bytes").cast("bigint").alias("bytes"),
        F.max("last_access").alias("last_access"), F.bool_and("cold").alias("cold"),
    )
    checkpoint_dir(latest.sparkSession)
    archivable = beneath.where("cold").join(folders.select("path", "uid"), "path").checkpoint()
    inner = (
        archivable.select("path", _directory().alias("directory"))
        .select("path", F.explode(_with_all_above("directory")).alias("above"))
        .join(archivable.select(F.col("path").alias("above")), "above", "left_semi")
    )
    top = archivable.join(inner.select("path").distinct(), "path", "left_anti")
    return attach_name(top, users, "uid", "user").select("path", "uid", "user", "n_files", "bytes", "last_access")


def exposed_data(latest: DataFrame, users: DataFrame) -> DataFrame:
    """Per owner, the files that every account can reach and read or overwrite.

    The last digit of ``st_mode`` states the rights of others: 4 read, 2 write,
    1 pass through; without such a digit there are none.  A file is reachable
    when all directories above it that are in ``latest`` let others pass.
    """
    rights = F.when(F.col("st_mode").rlike(r"[0-7]\z"), F.right("st_mode", F.lit(1)).cast("int")).otherwise(0)
    entries = latest.select("path", "uid", "st_size", "pw_fcount", rights.alias("rights"))
    reads, writes = (F.col("rights").bitwiseAND(bit) != 0 for bit in (4, 2))

    def totals(name: str, allowed: Column) -> list[Column]:
        return [
            F.count(F.when(allowed, 1)).alias(f"n_{name}"),
            F.coalesce(F.sum(F.when(allowed, F.col("st_size"))), F.lit(0)).alias(f"{name}_bytes"),
        ]

    is_file = F.col("pw_fcount") == -1
    closed = (F.col("pw_fcount") >= 0) & (F.col("rights").bitwiseAND(1) == 0)
    checkpoint_dir(latest.sparkSession)
    # The sums of files by owner and directory, and the closed directories: one pass finds both.
    found = (
        entries.where((is_file & (reads | writes)) | closed)
        .groupBy(
            closed.alias("closed"), F.when(is_file, F.col("uid")).alias("uid"),
            F.when(is_file, _directory()).otherwise(F.col("path")).alias("directory"),
        ).agg(*totals("readable", reads), *totals("writable", writes)).checkpoint()
    )
    sums = found.where(~F.col("closed"))
    unreachable = (
        sums.select("directory").distinct()
        .withColumn("path", F.explode(_with_all_above("directory")))
        .join(found.where("closed").select(F.col("directory").alias("path")), "path", "left_semi").select("directory").distinct()
    )
    columns = ["n_readable", "readable_bytes", "n_writable", "writable_bytes"]
    owners = sums.join(unreachable, "directory", "left_anti").groupBy("uid").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in columns]
    )
    return attach_name(owners, users, "uid", "user").select("uid", "user", *columns)
