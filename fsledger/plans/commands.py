"""The inventory commands: total, file types, duplicates and the folder import.

Each command works on a drop-folder inventory (a sourced inventory DataFrame)
and the folder's listing.  :func:`scan_drop_folder` and
:func:`drop_folder_listing` build both from a real folder of crawl CSV files;
:func:`fsledger.operators.crawls.drop_folder_inventory` builds them from
stored tables.  Outputs are written from the executors; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fsledger.operators import duplicates, filters, folders, usage
from fsledger.operators.crawls import count_chosen_files, ingest_manifest, is_inventory_file
from fsledger.schema import SOURCED_COLUMNS
from fsledger.sources.crawl_files import scan_crawl_files
from fsledger.sources.writers import write_csv_report, write_table


def drop_folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the files directly in ``folder``: ``file_name, bytes, written_at``.

    Uses the ``binaryFile`` source with only metadata columns selected, so
    file contents are never read.  A missing folder raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", False)
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.select(
        name.alias("file_name"),
        F.lit(None).cast("string").alias("root_path"),
        F.lit(None).cast("bigint").alias("st_dev"),
        F.col("modificationTime").alias("written_at"),
        F.col("length").alias("bytes"),
        F.when(is_inventory_file(name), F.lit("typed")).otherwise(F.lit("none")).alias("delivered_as"),
    )


def scan_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The valid records of every ``*.csv`` of ``folder``, with ``source_file``.

    Names starting with ``_`` or ``.`` are skipped.  Files are split among
    tasks, records with line breaks included; a missing folder is an error.
    """
    return scan_crawl_files(spark, folder).select(*SOURCED_COLUMNS)


def total_command(inventory: DataFrame, listing: DataFrame) -> DataFrame:
    """``total_bytes``, ``total_gib`` and ``n_files`` (chosen files, header-only ones included)."""
    total = usage.total_usage(inventory)
    n_files = count_chosen_files(listing).select("n_files").scalar()
    return total.select("total_bytes", "total_gib", n_files.alias("n_files"))


def filetypes_command(inventory: DataFrame, usage_dst: str) -> tuple[DataFrame, DataFrame]:
    """(bytes and share per extension, largest first; type count and total).

    The bytes of each extension are summed once and stored in ``usage_dst``.
    """
    usage.usage_by_extension(inventory).write.parquet(usage_dst)
    sums = inventory.sparkSession.read.parquet(usage_dst)
    report = usage.shares(sums).select("extension", "bytes", "share")
    return report, usage.summary_of(sums)


def duplicates_command(
    inventory: DataFrame, groups_dst: str, report_dst: str | None = None, single_file: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(duplicate groups, reclaimable total); writes the CSV report when ``report_dst`` is given.

    The groups are found once and stored in ``groups_dst``; all else reads them there.
    The report lists groups by copy count, largest first, with each path list
    rendered in one cell.
    """
    duplicates.find_duplicates(inventory).write.parquet(groups_dst)
    groups = inventory.sparkSession.read.parquet(groups_dst)
    if report_dst is not None:
        write_duplicates_csv(groups, report_dst, single_file=single_file)
    return groups, duplicates.reclaimable_bytes(groups)


def write_duplicates_csv(
    groups: DataFrame, dst: str, single_file: bool = False, mode: str = "errorifexists"
) -> None:
    """Spreadsheet CSV (CRLF line ends) with the header ``filename,modified,bytesize,no,duplicates``."""
    write_csv_report(
        duplicates.render_duplicates(groups),
        dst,
        [("no", False), ("filename", True), ("modified", True), ("bytesize", True)],
        line_end="\r\n",
        single_file=single_file,
        mode=mode,
    )


def import_command(
    inventory: DataFrame,
    listing: DataFrame,
    staging_dst: str,
    table_dst: str,
) -> tuple[DataFrame, DataFrame]:
    """Import a drop folder: (progress log, stored folder table).

    The progress log lists each chosen file with the running GiB read.  The
    populated folders go to a staging table, from which the folder table is
    built and stored largest first; an existing folder table is an error and
    is checked before anything is written.
    """
    table_path = inventory.sparkSession._jvm.org.apache.hadoop.fs.Path(table_dst)
    fs = table_path.getFileSystem(inventory.sparkSession._jsc.hadoopConfiguration())
    if fs.exists(table_path):
        raise FileExistsError(f"folder table already exists: {table_dst}")
    manifest = ingest_manifest(listing)
    write_table(filters.populated_folders(inventory), staging_dst, mode="append")
    staged = inventory.sparkSession.read.parquet(staging_dst)
    folders.write_folder_table(folders.folder_table(staged), table_dst)
    return manifest, inventory.sparkSession.read.parquet(table_dst)
