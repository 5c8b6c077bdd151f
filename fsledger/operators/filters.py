"""Row filters over an inventory.

All are plain predicates, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_EXCLUDED_NAMES = ("miniconda3", "miniconda2")
DUPLICATE_MIN_BYTES = 1048576


def sized_entries(inv: DataFrame) -> DataFrame:
    """Rows that count towards space usage: ``pw_dirsum = 0``.

    That is every file plus directories whose direct files hold no bytes; the
    latter keep their own ``st_size``, as the inventory tools always did.
    """
    return inv.where(F.col("pw_dirsum") == 0)


def nonempty_entries(inv: DataFrame) -> DataFrame:
    """Sized entries holding at least one byte."""
    return sized_entries(inv).where(F.col("st_size") > 0)


def files_only(inv: DataFrame) -> DataFrame:
    """Files: rows with ``pw_fcount = -1``."""
    return inv.where(F.col("pw_fcount") == -1)


def populated_folders(inv: DataFrame) -> DataFrame:
    """Directories holding at least one entry; files and empty directories drop out."""
    return inv.where(F.col("pw_fcount") > 0)


def exclude_directories(
    inv: DataFrame, names: Iterable[str] = DEFAULT_EXCLUDED_NAMES
) -> DataFrame:
    """Drop entries lying beneath a directory with one of ``names``.

    Matching is case-sensitive on ``/{name}/``, so ``Miniconda3`` and
    ``miniconda3x`` stay, and so does the named directory's own row.
    """
    cond = F.lit(True)
    for name in names:
        cond = cond & ~F.col("path").contains(f"/{name}/")
    return inv.where(cond)


def larger_than(inv: DataFrame, min_bytes: int = DUPLICATE_MIN_BYTES) -> DataFrame:
    """Entries strictly larger than ``min_bytes``."""
    return inv.where(F.col("st_size") > F.lit(int(min_bytes)))
