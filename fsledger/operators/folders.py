"""Folder table and hotspot reports.

The folder table has one row per populated directory with its direct bytes
(``pw_dirsum`` is not recursive, so summing it never double counts).  A
hotspot is a folder holding at least ``threshold_gib`` whole GiB directly; the
filter is on raw bytes so it reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.functions.columns import (
    age_days,
    average_mib,
    days_to_years,
    rounded_units,
    whole_units,
)
from fsledger.operators.filters import populated_folders
from fsledger.operators.lookup import attach_name, ranked_top
from fsledger.schema import FOLDER_COLUMNS, GIB
from fsledger.sources.writers import write_csv_report, write_table

DEFAULT_THRESHOLD_GIB = 10
DEFAULT_AGE_THRESHOLDS = (30, 90, 365, 1095, 1825, 3650, 5475)
HOTSPOT_REPORT_COLUMNS = [
    "folder", "user", "group", "days_acc", "days_mod",
    "pw_fcount", "pw_dirsum", "TiB", "GiB", "MiBAvg",
]


def folder_units(df: DataFrame) -> DataFrame:
    """Add ``TiB``, ``GiB`` and ``MiBAvg`` (truncating integer divisions)."""
    return (
        df.withColumn("TiB", whole_units("pw_dirsum", "TiB"))
        .withColumn("GiB", whole_units("pw_dirsum", "GiB"))
        .withColumn("MiBAvg", average_mib("pw_dirsum", "pw_fcount"))
    )


def folder_table(inv: DataFrame) -> DataFrame:
    """Populated directories with sizes in whole TiB, GiB and average MiB per entry.

    Repeated rows stay, so a path may appear more than once.
    """
    rows = populated_folders(inv).select(*FOLDER_COLUMNS[:7])
    return folder_units(rows).select(*FOLDER_COLUMNS)


def write_folder_table(folders: DataFrame, dst: str, mode: str = "errorifexists") -> None:
    """Store the folder table sorted largest first; an existing table is an error.

    The global sort clusters large folders in the first row groups, so reports
    that filter on ``pw_dirsum`` skip most of the file by its statistics.
    """
    write_table(folders.orderBy(F.desc("pw_dirsum"), F.asc("path")), dst, mode)


def hotspots(folders: DataFrame, threshold_gib: int = DEFAULT_THRESHOLD_GIB) -> DataFrame:
    """Folder-table rows holding at least ``threshold_gib`` whole GiB directly."""
    return folders.where(F.col("pw_dirsum") >= F.lit(int(threshold_gib) * GIB))


def hotspot_report(
    folders: DataFrame,
    users: DataFrame,
    groups: DataFrame,
    as_of: int,
    threshold_gib: int = DEFAULT_THRESHOLD_GIB,
) -> DataFrame:
    """Hotspots with owner and group names and days since access and change.

    Unknown ids appear as text; ages are floored days, negative for future
    times and null for null times.  Unit columns are taken as given.
    """
    hot = hotspots(folders, threshold_gib)
    named = attach_name(attach_name(hot, users, "uid", "user"), groups, "gid", "group")
    return named.select(
        F.col("path").alias("folder"),
        "user",
        "group",
        age_days("st_atime", as_of).alias("days_acc"),
        age_days("st_mtime", as_of).alias("days_mod"),
        "pw_fcount", "pw_dirsum", "TiB", "GiB", "MiBAvg",
    )


def write_hotspots_csv(
    report: DataFrame, dst: str, single_file: bool = False, mode: str = "errorifexists"
) -> None:
    """Write a hotspot report as CSV, largest first, then by folder."""
    write_csv_report(
        report.select(*HOTSPOT_REPORT_COLUMNS), dst,
        [("pw_dirsum", False), ("folder", True)], single_file=single_file, mode=mode,
    )


def hotspot_summary(hot: DataFrame) -> DataFrame:
    """Number of hotspots and their total bytes and TiB (zeros when none)."""
    return hot.agg(
        F.count(F.lit(1)).alias("n_hotspots"),
        F.coalesce(F.sum("pw_dirsum"), F.lit(0)).cast("bigint").alias("total_bytes"),
    ).withColumn("total_tib", rounded_units("total_bytes", "TiB"))


def folder_total(folders: DataFrame) -> DataFrame:
    """Bytes held directly in all folders before any threshold, in bytes and TiB."""
    return folders.agg(
        F.coalesce(F.sum("pw_dirsum"), F.lit(0)).cast("bigint").alias("total_bytes")
    ).withColumn("total_tib", rounded_units("total_bytes", "TiB"))


def age_histogram(
    folders: DataFrame,
    as_of: int,
    thresholds: Iterable[int] = DEFAULT_AGE_THRESHOLDS,
    threshold_gib: int = DEFAULT_THRESHOLD_GIB,
) -> DataFrame:
    """Hotspot bytes not accessed for more than each threshold of days.

    Cumulative: a folder counts under every threshold its age exceeds.  Uses
    the directory's own access time.  One pass computes every threshold; one
    row per threshold is returned even when its bytes are 0.
    """
    thresholds = [int(t) for t in thresholds]
    days = age_days("st_atime", as_of)
    aggs = [
        F.coalesce(F.sum(F.when(days > F.lit(t), F.col("pw_dirsum"))), F.lit(0)).cast("bigint").alias(f"b{i}")
        for i, t in enumerate(thresholds)
    ]
    totals = hotspots(folders, threshold_gib).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(t).cast("bigint").alias("days"), F.col(f"b{i}").alias("bytes"))
        for i, t in enumerate(thresholds)
    ])
    return totals.select(F.inline(rows)).select(
        "days",
        days_to_years("days").alias("years"),
        "bytes",
        rounded_units("bytes", "TiB").alias("tib"),
    )


def largest_folders(folders: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` largest folders by direct bytes, ranked from 1."""
    order = [
        F.desc("pw_dirsum"), F.asc("path"), F.asc("uid"), F.asc("gid"),
        F.asc_nulls_last("st_atime"), F.asc("st_mtime"), F.asc("pw_fcount"),
    ]
    ranked = ranked_top(folders, order, limit)
    return ranked.select(F.col("rank").cast("int"), *FOLDER_COLUMNS)


def hotspots_by_owner(
    folders: DataFrame, users: DataFrame, threshold_gib: int = DEFAULT_THRESHOLD_GIB
) -> DataFrame:
    """Number and size of hotspots per uid, with its largest hotspot's path."""
    per_uid = (
        hotspots(folders, threshold_gib)
        .groupBy("uid")
        .agg(
            F.count(F.lit(1)).alias("n_hotspots"),
            F.sum("pw_dirsum").cast("bigint").alias("total_bytes"),
            F.min(F.struct((-F.col("pw_dirsum")).alias("neg"), F.col("path"))).alias("_largest"),
        )
        .withColumn("total_tib", rounded_units("total_bytes", "TiB"))
    )
    out = attach_name(per_uid, users, "uid", "user")
    return out.select(
        "uid", "user", "n_hotspots", "total_bytes", "total_tib",
        F.col("_largest.path").alias("largest_folder"),
    )


def cold_data_by_owner(
    folders: DataFrame,
    users: DataFrame,
    as_of: int,
    min_days: int = 365,
    threshold_gib: int = DEFAULT_THRESHOLD_GIB,
) -> DataFrame:
    """Hotspot bytes per owner and the part unaccessed for more than ``min_days``."""
    cold = age_days("st_atime", as_of) > F.lit(int(min_days))
    per_uid = hotspots(folders, threshold_gib).groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_hotspots"),
        F.sum("pw_dirsum").cast("bigint").alias("hotspot_bytes"),
        F.coalesce(F.sum(F.when(cold, F.col("pw_dirsum"))), F.lit(0)).cast("bigint").alias("cold_bytes"),
    )
    out = attach_name(per_uid, users, "uid", "user")
    return out.select(
        "uid", "user", "n_hotspots", "hotspot_bytes", "cold_bytes",
        F.try_divide(F.col("cold_bytes").cast("double"), F.col("hotspot_bytes").cast("double")).alias("cold_share"),
    )


def folder_ages(inv: DataFrame, as_of: int) -> DataFrame:
    """Days since each populated folder was last accessed and modified."""
    return populated_folders(inv).select(
        "path", "st_atime", "st_mtime",
        age_days("st_atime", as_of).alias("days_acc"),
        age_days("st_mtime", as_of).alias("days_mod"),
    )
