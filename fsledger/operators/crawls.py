"""The crawl drop folder: which files a folder scan reads, and the import log.

A drop folder holds the crawler's CSV exports next to partial files, lock
files and notes.  The listing of the folder is a table with one row per file
(``file_name``, ``root_path``, ``written_at``, ``bytes``...).  Its rows are
bounded by the number of files, not by their contents, which is what makes
the single ordered window of the import log safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fsledger.functions.columns import null_extension_as_empty, rounded_units
from fsledger.schema import SOURCED_COLUMNS
from fsledger.sources.crawl_text import as_sourced_inventory, parse_crawl_text

LISTING_COLUMNS = ["file_name", "root_path", "st_dev", "written_at", "bytes", "delivered_as"]


def is_inventory_file(name: F.Column) -> F.Column:
    """The folder-scan rule: ends in lower-case ``.csv`` and starts with neither ``_`` nor ``.``."""
    return name.endswith(".csv") & ~name.startswith("_") & ~name.startswith(".")


def select_crawl_files(listing: DataFrame) -> DataFrame:
    """Files of the drop folder that a folder scan reads as inventories.

    Upper-case ``.CSV``, lock files, partial files and notes are left out;
    header-only crawls are kept.
    """
    return listing.where(is_inventory_file(F.col("file_name"))).select(*LISTING_COLUMNS)


def ingest_manifest(listing: DataFrame) -> DataFrame:
    """Import progress log: each chosen non-empty file with the running total.

    Files are taken in binary order of their names; ``cumulative_bytes``
    includes the file itself, and ``cumulative_gib`` is rounded half to even
    to three decimals.
    """
    files = select_crawl_files(listing).where(F.col("bytes") > 0)
    running = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return files.select(
        F.col("file_name").alias("file"),
        "bytes",
        F.sum("bytes").over(running).cast("bigint").alias("cumulative_bytes"),
    ).withColumn("cumulative_gib", rounded_units("cumulative_bytes", "GiB"))


def drop_folder_inventory(
    listing: DataFrame, typed_rows: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """What a scan of the drop folder reads, as one sourced inventory.

    Typed rows of chosen files plus the valid records of chosen files that
    arrived as text lines; rows of files the scan skips never count, while
    repeats, hard links and rescans all do.  A null extension becomes ``""``.
    """
    chosen = select_crawl_files(listing).select(F.col("file_name").alias("source_file"))
    typed = typed_rows.join(chosen, "source_file", "left_semi").select(*SOURCED_COLUMNS)
    text_lines = raw_lines.join(
        chosen.withColumnRenamed("source_file", "file_name"), "file_name", "left_semi"
    )
    parsed = as_sourced_inventory(parse_crawl_text(text_lines))
    return typed.withColumn("extension", null_extension_as_empty("extension")).unionByName(parsed)


def count_chosen_files(listing: DataFrame) -> DataFrame:
    """Number of files a folder scan reads, header-only files included."""
    return select_crawl_files(listing).agg(F.count(F.lit(1)).alias("n_files"))
