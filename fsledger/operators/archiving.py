"""What to clean up first: older versions of files, and folders of long unused ones."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fsledger.functions.columns import age_days, base_name, directory_of
from fsledger.operators.ranking import with_running_totals


def name_pattern(name: Column) -> Column:
    """``name`` with ``#`` for every run of digits; an extension stays as it is unless it is a number."""
    extension = F.substring_index(name, ".", -1)
    kept = F.contains(name, F.lit(".")) & ~extension.rlike(r"\A[0-9]*\z")
    stem = F.when(kept, F.substring(name, F.lit(1), F.length(name) - F.length(extension))).otherwise(name)
    return F.concat(F.regexp_replace(stem, "[0-9]+", "#"), F.when(kept, extension).otherwise(""))


def name_families(files: DataFrame) -> DataFrame:
    """Files of a folder whose names differ in numbers only: numbered or dated versions of each other.

    ``files`` are the current files.  ``older_bytes`` is what all but the newest hold.
    """
    named = files.where(F.col("path").isNotNull()).select(directory_of("path").alias("folder"), base_name("path").alias("name"), "st_size", "st_mtime")
    families = named.groupBy("folder", name_pattern(F.col("name")).alias("pattern")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("st_size").cast("bigint").alias("bytes"), F.max(F.struct("st_mtime", "name", "st_size")).alias("last"),
    )
    return families.where("n_files > 1").select(
        "folder", "pattern", "n_files", "bytes", F.col("last.name").alias("newest"), (F.col("bytes") - F.col("last.st_size")).alias("older_bytes")
    )


def archive_plan(files: DataFrame, as_of: int, min_days: int = 365, share: Fraction = Fraction(9, 10)) -> DataFrame:
    """The fewest folders whose cold files hold ``share`` of the bytes of all cold files, largest first.

    ``files`` are the current files; cold ones weren't accessed for ``min_days``.
    ``freed_bytes`` is what archiving a folder and all before it frees.
    """
    cold = files.where((age_days("st_atime", as_of) > min_days) & F.col("path").isNotNull())
    folders = cold.groupBy(directory_of("path").alias("folder")).agg(F.count(F.lit(1)).alias("n_files"), F.sum("st_size").cast("bigint").alias("bytes"))
    ranked = with_running_totals(folders, [F.desc("bytes"), F.asc("folder")], "bytes")
    whole = ranked.agg(F.max("total").alias("whole"))
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    short = exact("total") - exact("bytes")  # before this folder
    needed = short * share.denominator < exact("whole") * share.numerator
    return ranked.join(F.broadcast(whole), F.col("whole") > 0).where(needed).select(  # a single row
        F.col("rank").cast("bigint").alias("rank"), "folder", "n_files", "bytes", F.col("total").alias("freed_bytes")
    )
