"""Likely duplicate files: same name, modification time and size.

Contents are never compared, so a group is an estimate: exact repeats of a row
and hard links count as copies.  Work is split so that singletons, the vast
majority of files, never build path lists:

1. count candidates per key with a partial (map-side) aggregate;
2. keep keys with two or more rows and semi-join the candidates back;
3. only then gather each group's sorted path list.

Reports that need a group's "extra copies" (waste per owner or directory) work
from per-key counts and the group's kept copy, never from a per-group window,
so a group holding a third of all rows is still combined inside each task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.functions.columns import (
    base_name,
    directory_of,
    legacy_name_key,
    parse_path_list,
    render_path_list,
    rounded_units,
)
from fsledger.operators.filters import (
    DEFAULT_EXCLUDED_NAMES,
    DUPLICATE_MIN_BYTES,
    exclude_directories,
    larger_than,
)
from fsledger.operators.lookup import attach_name, ranked_top
from fsledger.schema import DUPLICATE_COLUMNS

KEY = ["filename", "modified", "bytesize"]
NAME_KEYS = {"basename": base_name, "legacy": legacy_name_key}


def duplicate_candidates(
    inv: DataFrame,
    min_bytes: int = DUPLICATE_MIN_BYTES,
    exclude: Iterable[str] = DEFAULT_EXCLUDED_NAMES,
    name_key: str = "basename",
) -> DataFrame:
    """Rows that may be copies, keyed by ``filename, modified, bytesize``.

    Entries strictly larger than ``min_bytes`` outside the excluded directory
    names; files and directories alike.  ``name_key="legacy"`` keys on the
    truncated name of older reports instead of the base name.
    """
    key_fn = NAME_KEYS[name_key]
    rows = larger_than(exclude_directories(inv, exclude), min_bytes)
    extra = [c for c in ("uid", "gid") if c in inv.columns]
    return rows.select(
        key_fn("path").alias("filename"),
        F.col("st_mtime").alias("modified"),
        F.col("st_size").alias("bytesize"),
        "path",
        *extra,
    )


def duplicate_counts(candidates: DataFrame) -> DataFrame:
    """Keys with two or more candidate rows and their count ``no``."""
    return (
        candidates.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("no"))
        .where(F.col("no") > 1)
    )


def _group_paths(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    members = candidates.join(counts, KEY, "inner")
    return members.groupBy(*KEY).agg(
        F.first("no").alias("no"),
        F.sort_array(F.collect_list("path")).alias("duplicates"),
    )


def find_duplicates(
    inv: DataFrame,
    min_bytes: int = DUPLICATE_MIN_BYTES,
    exclude: Iterable[str] = DEFAULT_EXCLUDED_NAMES,
    name_key: str = "basename",
) -> DataFrame:
    """Groups of likely duplicates: ``filename, modified, bytesize, no, duplicates``.

    ``no`` counts the group's rows and ``duplicates`` lists all their paths,
    repeats included, sorted in binary order.
    """
    candidates = duplicate_candidates(inv, min_bytes, exclude, name_key)
    return _group_paths(candidates, duplicate_counts(candidates)).select(*DUPLICATE_COLUMNS)


def reclaimable_bytes(dups: DataFrame) -> DataFrame:
    """Space freed by keeping one copy per group: ``total_bytes, total_gib``.

    Works on any table with ``bytesize`` and ``no`` columns; 0 when empty.
    """
    total = F.coalesce(F.sum(F.col("bytesize") * (F.col("no") - 1)), F.lit(0)).cast("bigint")
    return dups.agg(total.alias("total_bytes")).select(
        "total_bytes", rounded_units("total_bytes", "GiB").alias("total_gib")
    )


def duplicate_reclaimable_bytes(
    inv: DataFrame,
    min_bytes: int = DUPLICATE_MIN_BYTES,
    exclude: Iterable[str] = DEFAULT_EXCLUDED_NAMES,
) -> DataFrame:
    """Reclaimable total straight from an inventory; needs no path lists."""
    return reclaimable_bytes(duplicate_counts(duplicate_candidates(inv, min_bytes, exclude)))


def most_duplicated(
    inv: DataFrame,
    limit: int = 100,
    min_bytes: int = DUPLICATE_MIN_BYTES,
    exclude: Iterable[str] = DEFAULT_EXCLUDED_NAMES,
) -> DataFrame:
    """The ``limit`` groups with the most copies, ranked; ties by key ascending.

    Ranks are chosen on the per-key counts; path lists are then gathered for
    those ``limit`` keys alone, whose size bound makes the broadcast safe.
    """
    candidates = duplicate_candidates(inv, min_bytes, exclude)
    order = [F.desc("no"), F.asc("filename"), F.asc("modified"), F.asc("bytesize")]
    top = ranked_top(duplicate_counts(candidates), order, limit)
    members = candidates.join(F.broadcast(top), KEY, "inner")
    grouped = members.groupBy(*KEY).agg(
        F.first("no").alias("no"),
        F.first("rank").alias("rank"),
        F.sort_array(F.collect_list("path")).alias("duplicates"),
    )
    return grouped.select(
        F.col("rank").cast("int"), *DUPLICATE_COLUMNS
    ).orderBy("rank")


def _kept_copies(candidates: DataFrame) -> DataFrame:
    """Per group of two or more, the copy that stays: smallest path, then smallest uid."""
    kept = candidates.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("no"), F.min(F.struct("path", "uid")).alias("_kept")
    )
    return kept.where(F.col("no") > 1).select(
        *KEY, "no", F.col("_kept.path").alias("kept_path"), F.col("_kept.uid").alias("kept_uid")
    )


def duplicate_waste_by_owner(
    inv: DataFrame,
    users: DataFrame,
    min_bytes: int = DUPLICATE_MIN_BYTES,
    exclude: Iterable[str] = DEFAULT_EXCLUDED_NAMES,
) -> DataFrame:
    """Reclaimable bytes charged to the owners of the extra copies.

    In each group the copy with the smallest path (then uid) stays; every other
    row is an extra copy.  Output ``uid, user, n_copies, bytes``; the bytes sum
    to the reclaimable total.
    """
    candidates = duplicate_candidates(inv, min_bytes, exclude)
    groups = _kept_copies(candidates)
    per_owner = candidates.groupBy(*KEY, "uid").agg(F.count(F.lit(1)).alias("n"))
    extra = per_owner.join(groups, KEY, "inner").select(
        "uid",
        "bytesize",
        (F.col("n") - F.when(F.col("uid") == F.col("kept_uid"), 1).otherwise(0)).alias("n_extra"),
    )
    totals = (
        extra.where(F.col("n_extra") > 0)
        .groupBy("uid")
        .agg(
            F.sum("n_extra").cast("bigint").alias("n_copies"),
            F.sum(F.col("n_extra") * F.col("bytesize")).cast("bigint").alias("bytes"),
        )
    )
    return attach_name(totals, users, "uid", "user").select("uid", "user", "n_copies", "bytes")


def duplicate_hotspots(
    inv: DataFrame,
    min_bytes: int = DUPLICATE_MIN_BYTES,
    exclude: Iterable[str] = DEFAULT_EXCLUDED_NAMES,
) -> DataFrame:
    """Directories holding extra copies: ``directory, n_copies, bytes``.

    The kept copy is chosen as in :func:`duplicate_waste_by_owner`; a copy's
    directory is its path before the last ``/``.
    """
    candidates = duplicate_candidates(inv, min_bytes, exclude).withColumn(
        "directory", directory_of("path")
    )
    groups = _kept_copies(candidates).withColumn(
        "kept_directory", directory_of("kept_path")
    )
    per_dir = candidates.groupBy(*KEY, "directory").agg(F.count(F.lit(1)).alias("n"))
    extra = per_dir.join(groups, KEY, "inner").select(
        "directory",
        "bytesize",
        (F.col("n") - F.when(F.col("directory") == F.col("kept_directory"), 1).otherwise(0)).alias("n_extra"),
    )
    return (
        extra.where(F.col("n_extra") > 0)
        .groupBy("directory")
        .agg(
            F.sum("n_extra").cast("bigint").alias("n_copies"),
            F.sum(F.col("n_extra") * F.col("bytesize")).cast("bigint").alias("bytes"),
        )
    )


def render_duplicates(dups: DataFrame, style: str = "list") -> DataFrame:
    """The report with its path list rendered as one text cell ``['a', 'b']``."""
    return dups.select(
        "filename", "modified", "bytesize", "no",
        render_path_list("duplicates", style).alias("duplicates"),
    )


def duplicate_report_paths(reports: DataFrame) -> DataFrame:
    """Every path named by saved reports, one row each, with its 1-based position.

    A list value that cannot be read yields no rows; text is kept exactly.
    """
    return reports.select(
        "report_file", "filename", "modified", "bytesize",
        F.posexplode(parse_path_list("duplicates")).alias("pos", "path"),
    ).select(
        "report_file", "filename", "modified", "bytesize",
        (F.col("pos") + 1).cast("int").alias("position"), "path",
    )


def merge_saved_duplicate_reports(reports: DataFrame) -> DataFrame:
    """One row per group across saved reports with the union of their paths.

    ``n_reports`` counts distinct reports holding the group, ``paths`` are the
    distinct paths sorted in binary order, ``no`` their number and
    ``reclaimable_bytes = bytesize * (no - 1)``.
    """
    holders = reports.groupBy(*KEY).agg(F.countDistinct("report_file").alias("n_reports"))
    paths = (
        duplicate_report_paths(reports)
        .select(*KEY, "path")
        .distinct()
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list("path")).alias("paths"))
    )
    merged = holders.join(paths, KEY, "left").withColumn(
        "paths", F.coalesce(F.col("paths"), F.array().cast("array<string>"))
    )
    no = F.size("paths").cast("bigint")
    return merged.select(
        *KEY, "n_reports", no.alias("no"), "paths",
        (F.col("bytesize") * (no - 1)).cast("bigint").alias("reclaimable_bytes"),
    )


def reclaimable_from_reports(reports: DataFrame) -> DataFrame:
    """Reclaimable total over saved reports as stored; groups are not merged."""
    return reclaimable_bytes(reports)


def reclaimable_by_report(reports: DataFrame) -> DataFrame:
    """Per saved report its groups and the space that keeping one copy of each would free.

    Columns ``report_file, n_groups, total_bytes, total_gib``.  Copy counts are
    taken as stored, and groups are never merged.
    """
    return reports.groupBy("report_file").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum(F.col("bytesize") * (F.col("no") - 1)).cast("bigint").alias("total_bytes"),
    ).withColumn("total_gib", rounded_units("total_bytes", "GiB"))
