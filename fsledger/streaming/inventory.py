"""Streaming versions of the inventory reports, fed by arriving crawl files.

Crawl files land in a drop folder in any order.  Each report is a Structured
Streaming query whose state lives in its checkpoint, and whose output goes to
an upsert log (see :mod:`fsledger.streaming.upserts`) with exactly-once
epochs.  A stop and restart from the checkpoint neither loses nor repeats
rows.  No watermark is set: late crawl files must still update their groups,
and the state is bounded by the number of groups (extensions, duplicate keys,
folders, crawl files), not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fsledger.functions.columns import null_extension_as_empty
from fsledger.operators.crawls import is_inventory_file
from fsledger.operators.duplicates import KEY as DUPLICATE_KEY
from fsledger.operators.duplicates import duplicate_candidates
from fsledger.operators.filters import nonempty_entries
from fsledger.operators.history import ENTRY_KEY, latest_entries
from fsledger.schema import GIB, SOURCED_INVENTORY


def inventory_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Typed inventory rows (with ``source_file``) from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(SOURCED_INVENTORY)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)


def usage_by_extension_updates(rows: DataFrame) -> DataFrame:
    """Bytes and row count per extension, maintained as rows arrive."""
    return (
        nonempty_entries(rows)
        .groupBy(null_extension_as_empty("extension").alias("extension"))
        .agg(
            F.sum("st_size").cast("bigint").alias("bytes"),
            F.count(F.lit(1)).alias("n_entries"),
        )
    )


def duplicate_count_updates(rows: DataFrame) -> DataFrame:
    """Copies per duplicate key, maintained as rows arrive; a key appears once it has two.

    The state holds one number a key, however many copies there are.
    """
    counts = duplicate_candidates(rows).groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("no"))
    return counts.where(F.col("no") > 1)


def duplicate_groups(counts: DataFrame, arrived: DataFrame) -> DataFrame:
    """The groups counted so far, with their sorted paths gathered from the ``arrived`` rows."""
    paths = (
        duplicate_candidates(arrived).join(counts.select(*DUPLICATE_KEY), DUPLICATE_KEY, "left_semi")
        .groupBy(*DUPLICATE_KEY).agg(F.sort_array(F.collect_list("path")).alias("duplicates"))
    )
    return counts.join(paths, DUPLICATE_KEY).select(*DUPLICATE_KEY, "no", "duplicates")


def hotspot_alert_updates(
    rows: DataFrame, crawl_files: DataFrame, threshold_gib: int = 10
) -> DataFrame:
    """First sighting of each folder holding at least ``threshold_gib`` GiB directly.

    A row's time is its crawl file's ``written_at``; rows of unlisted files are
    ignored.  ``first_seen`` is the earliest time among the folder's hits, with
    the smallest file name on ties and that file's largest ``pw_dirsum``.  A
    file arriving late with an earlier time corrects the alert.
    """
    listing = crawl_files.select(F.col("file_name").alias("source_file"), "written_at")
    hits = rows.where(
        (F.col("pw_fcount") > 0) & (F.col("pw_dirsum") >= F.lit(int(threshold_gib) * GIB))
    ).join(listing, "source_file", "inner")
    first = hits.groupBy("path").agg(
        F.min(F.struct("written_at", "source_file", (-F.col("pw_dirsum")).alias("neg"))).alias("_f")
    )
    return first.select(
        "path",
        F.col("_f.written_at").alias("first_seen"),
        F.col("_f.source_file").alias("source_file"),
        (-F.col("_f.neg")).alias("pw_dirsum"),
    )


def latest_entry_updates(rows: DataFrame, crawl_files: DataFrame) -> DataFrame:
    """Latest row per entry (device, inode, path) as crawl files arrive.

    An older crawl arriving late never replaces a newer row, because the
    choice is a maximum over crawl time, not arrival order.  ``once_populated``
    says whether any crawl so far shows the entry as a populated folder.
    """
    return latest_entries(rows, crawl_files, F.bool_or(F.col("pw_fcount") > 0).alias("once_populated"))


def folder_entry_updates(latest: DataFrame) -> DataFrame:
    """Of the latest entries, those that the folder table needs: all that are or once were populated folders.

    A folder that is empty now stays among them, as its row must replace the
    earlier one in the upsert log.  Files never get there.
    """
    return latest.where("once_populated").drop("once_populated")


LATEST_ENTRY_KEY = ENTRY_KEY


def listing_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of the drop-folder listing arriving as Parquet files in ``folder``."""
    return spark.readStream.schema(schema).parquet(folder)


def daily_ingest_updates(listing: DataFrame) -> DataFrame:
    """Chosen crawl files and bytes per UTC day, root and write time, as files arrive.

    Grouping by event day uses a one-day tumbling window on ``written_at``.
    Keeping the root and time in the key lets :func:`daily_ingest_volume`
    tell first crawls from rescans exactly, even when a root's first crawl
    arrives after its rescans.
    """
    chosen = listing.where(is_inventory_file(F.col("file_name")))
    return chosen.groupBy(
        F.window("written_at", "1 day").alias("day_window"), "root_path", "written_at"
    ).agg(F.count(F.lit(1)).alias("n_files"), F.sum("bytes").cast("bigint").alias("bytes"))


DAILY_INGEST_KEY = ["day_window", "root_path", "written_at"]


def daily_ingest_volume(updates: DataFrame) -> DataFrame:
    """Per UTC day: files, bytes and rescans (files of a root seen at an earlier time)."""
    first_crawl = updates.where(F.col("root_path").isNotNull()).groupBy("root_path").agg(
        F.min("written_at").alias("_first")
    )
    marked = updates.join(first_crawl, "root_path", "left").withColumn(
        "_rescans",
        F.when(F.col("written_at") > F.col("_first"), F.col("n_files")).otherwise(F.lit(0)),
    )
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds(F.col("day_window.start")) / F.lit(86400)).cast("int")
    )
    return marked.groupBy(utc_day.alias("day")).agg(
        F.sum("n_files").cast("bigint").alias("n_files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.sum("_rescans").cast("bigint").alias("n_rescans"),
    )
