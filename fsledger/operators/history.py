"""Rescans and stored imports: the current inventory, current folders and their history.

"Latest" choices are aggregates of a ``max(struct(order keys..., payload...))``
per key rather than ranking windows, so a key with many rows is reduced
partially inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fsledger.functions.columns import age_days, null_extension_as_empty, rounded_units
from fsledger.operators.folders import DEFAULT_THRESHOLD_GIB, folder_units
from fsledger.operators.lookup import attach_name
from fsledger.schema import FOLDER_COLUMNS, GIB, SOURCED_COLUMNS

_OLDEST = -(2**63)
ENTRY_KEY = ["st_dev", "inode", "path"]


def _crawl_times(crawl_files: DataFrame) -> DataFrame:
    return crawl_files.select(F.col("file_name").alias("source_file"), "written_at")


def _with_crawl_time(inv: DataFrame, crawl_files: DataFrame) -> DataFrame:
    """Add ``written_at`` (null for unlisted files) and a sortable ``_crawl_time``."""
    timed = inv.join(_crawl_times(crawl_files), "source_file", "left")
    return timed.withColumn(
        "_crawl_time",
        F.coalesce(F.unix_micros(F.col("written_at")), F.lit(_OLDEST).cast("bigint")),
    )


def _latest_rows(inv: DataFrame, crawl_files: DataFrame, *over_all: Column) -> DataFrame:
    """One row per entry from its latest crawl, with ``written_at`` and ``_crawl_time``."""
    rows = _with_crawl_time(
        inv.withColumn("extension", null_extension_as_empty("extension")), crawl_files
    )
    order: list[Column] = [
        F.col("_crawl_time").alias("k0"),
        F.col("source_file").alias("k1"),
        F.col("st_ctime").alias("k2"),
        F.col("st_mtime").alias("k3"),
        F.col("st_size").alias("k4"),
        F.coalesce(F.col("st_atime"), F.lit(_OLDEST).cast("bigint")).alias("k5"),
    ]
    payload = [F.col(c) for c in SOURCED_COLUMNS + ["written_at", "_crawl_time"] if c not in ENTRY_KEY]
    best = rows.groupBy(*ENTRY_KEY).agg(F.max(F.struct(*order, *payload)).alias("_b"), *over_all)
    return best.select(
        *ENTRY_KEY,
        *[F.col(f"_b.{c}").alias(c) for c in SOURCED_COLUMNS + ["written_at", "_crawl_time"] if c not in ENTRY_KEY],
        *[c for c in best.columns if c not in (*ENTRY_KEY, "_b")],
    )


def latest_inventory(inv: DataFrame, crawl_files: DataFrame) -> DataFrame:
    """Each entry ``(st_dev, inode, path)`` once, as its most recent crawl saw it.

    A row's crawl time is its file's ``written_at``; unlisted files count as
    oldest and equal times prefer the larger file name.  Within that crawl the
    row with the largest ``st_ctime``, ``st_mtime``, ``st_size`` and
    ``st_atime`` (null lowest) wins.  Hard links stay separate entries.
    """
    return _latest_rows(inv, crawl_files).select(*SOURCED_COLUMNS)


def write_latest_inventory(latest: DataFrame, dst: str, mode: str = "errorifexists") -> None:
    """Store the current inventory, each file sorted by entry key.

    Choosing the latest rows has dealt them by this key already.
    """
    latest.sortWithinPartitions(*ENTRY_KEY).write.mode(mode).parquet(dst)


def current_folders(inv: DataFrame, crawl_files: DataFrame) -> DataFrame:
    """One row per populated folder path from its latest crawl, largest inode on ties.

    Columns of the folder table plus ``source_file`` and ``written_at`` (null
    when the crawl file is unlisted).
    """
    return folders_from_latest(latest_entries(inv, crawl_files))


def latest_entries(inv: DataFrame, crawl_files: DataFrame, *over_all: Column) -> DataFrame:
    """Latest row per entry with ``written_at`` and the sortable ``crawl_time``.

    ``over_all`` are further columns: aggregates over the entry's rows of all crawls.
    Works on a stream as well: it is one stream-static join and one grouped
    aggregate, so a streaming query can maintain it incrementally.
    """
    return _latest_rows(inv, crawl_files, *over_all).withColumnRenamed("_crawl_time", "crawl_time")


def folders_from_latest(latest: DataFrame) -> DataFrame:
    """Current folders from latest entries (as returned by :func:`latest_entries`)."""
    populated = latest.where(F.col("pw_fcount") > 0)
    payload = ["uid", "gid", "st_atime", "st_mtime", "pw_fcount", "pw_dirsum", "source_file", "written_at"]
    best = populated.groupBy("path").agg(
        F.max(F.struct(
            F.col("crawl_time").alias("k0"), F.col("source_file").alias("k1"),
            F.col("inode").alias("k2"), *[F.col(c) for c in payload],
        )).alias("_b")
    )
    rows = best.select("path", *[F.col(f"_b.{c}").alias(c) for c in payload])
    return folder_units(rows).select(*FOLDER_COLUMNS, "source_file", "written_at")


def previous_folders(history: DataFrame) -> DataFrame:
    """Per path, the stored row of its latest import; the largest ``pw_dirsum`` on ties."""
    payload = [c for c in history.columns if c not in ("path", "imported_at", "pw_dirsum")]
    best = history.groupBy("path").agg(
        F.max(F.struct("imported_at", "pw_dirsum", *payload)).alias("_b")
    )
    return best.select("path", *[F.col(f"_b.{c}").alias(c) for c in history.columns if c != "path"])


def folder_history_upsert(history: DataFrame, current: DataFrame) -> DataFrame:
    """Merge current folders into the stored history, keyed by path.

    Crawled paths take the current values with ``imported_at = written_at``
    and ``origin = 'crawl'``; other paths keep their latest stored row with
    ``origin = 'stored'``.  Unit columns are recomputed from the byte counts.
    """
    base = ["uid", "gid", "st_atime", "st_mtime", "pw_fcount", "pw_dirsum"]
    crawled = current.select(
        "path", F.struct(*base, F.col("written_at").alias("imported_at"), F.lit("crawl").alias("origin")).alias("_crawled")
    )
    stored = previous_folders(history).select(
        "path", F.struct(*base, "imported_at", F.lit("stored").alias("origin")).alias("_stored")
    )
    merged = stored.join(crawled, "path", "full_outer").select("path", F.coalesce("_crawled", "_stored").alias("_row"))
    return folder_units(merged.select("path", "_row.*")).select(*FOLDER_COLUMNS, "imported_at", "origin")


def folder_growth(history: DataFrame, current: DataFrame) -> DataFrame:
    """Each folder's bytes now against its last stored import, with a status.

    ``status`` is ``new`` (never stored), ``deleted`` (not crawled now),
    ``changed`` or ``same``.
    """
    prev = previous_folders(history).select(
        "path", F.col("pw_dirsum").alias("prev_bytes"), F.col("imported_at").alias("prev_imported_at")
    )
    curr = current.select("path", F.col("pw_dirsum").alias("curr_bytes"))
    joined = prev.join(curr, "path", "full_outer")
    status = (
        F.when(F.col("prev_imported_at").isNull(), F.lit("new"))
        .when(F.col("curr_bytes").isNull(), F.lit("deleted"))
        .when(F.col("curr_bytes") != F.col("prev_bytes"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    delta = F.coalesce(F.col("curr_bytes"), F.lit(0)) - F.coalesce(F.col("prev_bytes"), F.lit(0))
    return joined.select(
        "path", "prev_bytes", "prev_imported_at", "curr_bytes",
        delta.cast("bigint").alias("delta_bytes"), status.alias("status"),
    )


def latest_import(history: DataFrame) -> DataFrame:
    """Rows of the most recent import (the largest ``imported_at``), repeats kept."""
    newest = history.select(F.max("imported_at")).scalar()
    return history.where(F.col("imported_at") == newest)


def deleted_folders(history: DataFrame, inv: DataFrame) -> DataFrame:
    """Folders of the most recent import that no crawl shows as populated any more."""
    recent = latest_import(history).distinct()
    live = inv.where(F.col("pw_fcount") > 0).select("path").distinct()
    return recent.join(live, "path", "left_anti").select(
        "path", "uid", "gid", "pw_fcount", "pw_dirsum", "imported_at"
    )


def hotspot_trend(
    history: DataFrame, current: DataFrame, threshold_gib: int = DEFAULT_THRESHOLD_GIB
) -> DataFrame:
    """Hotspot count and bytes per stored import and for the current crawls."""
    hot = F.col("pw_dirsum") >= F.lit(int(threshold_gib) * GIB)
    counts = [
        F.count(F.when(hot, 1)).alias("n_hotspots"),
        F.coalesce(F.sum(F.when(hot, F.col("pw_dirsum"))), F.lit(0)).cast("bigint").alias("total_bytes"),
    ]
    stored = history.groupBy(F.col("imported_at").alias("snapshot_at")).agg(*counts).select(
        F.lit("import").alias("snapshot"), "snapshot_at", "n_hotspots", "total_bytes"
    )
    now = current.agg(F.max("written_at").alias("snapshot_at"), *counts).select(
        F.lit("current").alias("snapshot"), "snapshot_at", "n_hotspots", "total_bytes"
    )
    return stored.unionByName(now).withColumn("total_tib", rounded_units("total_bytes", "TiB"))


def stored_hotspot_report(
    history: DataFrame,
    users: DataFrame,
    groups: DataFrame,
    as_of: int,
    threshold_gib: int = DEFAULT_THRESHOLD_GIB,
) -> DataFrame:
    """Hotspot report from the most recent stored import, using its stored units."""
    rows = latest_import(history).where(F.col("GiB") >= F.lit(int(threshold_gib)))
    named = attach_name(attach_name(rows, users, "uid", "user"), groups, "gid", "group")
    return named.select(
        F.col("path").alias("folder"), "user", "group",
        age_days("st_atime", as_of).alias("days_acc"),
        age_days("st_mtime", as_of).alias("days_mod"),
        "pw_fcount", "pw_dirsum", "TiB", "GiB", "MiBAvg",
    )


def files_from_latest(latest: DataFrame) -> DataFrame:
    """Current files, one for each path, from latest entries (as returned by :func:`latest_entries`).

    Of several files with one path, that of the latest crawl counts, then the
    one with the largest inode and device.
    """
    payload = ["st_size", "st_atime", "st_mtime", "st_ctime", "uid", "extension"]
    order = ["crawl_time", "source_file", "inode", "st_dev"]
    best = latest.where(F.col("pw_fcount") == -1).groupBy("path").agg(F.max(F.struct(*order, *payload)).alias("_b"))
    return best.select("path", *[F.col(f"_b.{c}").alias(c) for c in [*order[1:], *payload]])
