"""Jobs that store what they compute: tables, CSV reports and resumable imports.

Each job reads a tables folder, writes its outputs to fresh folders under the
session's shared checkpoint directory (see :mod:`fsledger.workspace`) and
returns the stored result, read back, as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fsledger.operators import audit, duplicates, folders, history, sketches
from fsledger.operators.crawls import drop_folder_inventory
from fsledger.plans.commands import (
    duplicates_command,
    filetypes_command,
    import_command,
    total_command,
    write_duplicates_csv,
)
from fsledger.plans.imports import import_inventory as _import_inventory
from fsledger.plans.imports import resumable_import as _resumable_import
from fsledger.plans.tables import REPORT_AS_OF, InventoryTables
from fsledger.schema import SOURCED_COLUMNS
from fsledger.sources.crawl_text import crawl_records, read_parsed, store_parsed, typed_rows
from fsledger.sources.writers import write_csv_report, write_table
from fsledger.workspace import scratch_path


def _t(spark: SparkSession, tables_dir: str) -> InventoryTables:
    return InventoryTables(spark, tables_dir)


def find_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups; also writes the CSV report with one path list per cell."""
    groups = _stored_groups(spark, tables_dir)
    write_duplicates_csv(groups, scratch_path(spark, "duplicates-csv"))
    return groups


def render_duplicates_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups with rendered path lists, written as spreadsheet CSV."""
    groups = _stored_groups(spark, tables_dir)
    write_duplicates_csv(groups, scratch_path(spark, "duplicates-csv"))
    return duplicates.render_duplicates(groups)


def _stored_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups computed once and stored, so the CSV report and the
    returned table read the stored groups instead of grouping the inventory twice."""
    dst = scratch_path(spark, "duplicate-groups")
    duplicates.find_duplicates(_t(spark, tables_dir).entries()).write.parquet(dst)
    return spark.read.parquet(dst)


def folder_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, store and reopen the folder table (largest first)."""
    dst = scratch_path(spark, "folder-table")
    folders.write_folder_table(folders.folder_table(_t(spark, tables_dir).entries()), dst)
    return spark.read.parquet(dst)


def hotspot_report(spark: SparkSession, tables_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Hotspot report with names and ages; also written as CSV, largest first."""
    t = _t(spark, tables_dir)
    report = folders.hotspot_report(folders.folder_table(t.entries()), t.users(), t.groups(), as_of)
    return _with_csv(report, "hotspots")


def stored_hotspot_report(spark: SparkSession, tables_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Hotspot report from the latest stored import; also written as CSV."""
    t = _t(spark, tables_dir)
    report = history.stored_hotspot_report(t.folder_history(), t.users(), t.groups(), as_of)
    return _with_csv(report, "stored-hotspots")


def _with_csv(report: DataFrame, name: str) -> DataFrame:
    """A hotspot report stored once; its CSV is written from what was stored."""
    dst = scratch_path(report.sparkSession, name)
    write_table(report, dst)
    stored = report.sparkSession.read.parquet(dst)
    folders.write_hotspots_csv(stored, scratch_path(report.sparkSession, f"{name}-csv"))
    return stored


def import_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append populated folders to a staging table; returns this run's rows."""
    staging = scratch_path(spark, "staging")
    return _import_inventory(_t(spark, tables_dir).entries(), staging)


def latest_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and reopen the current inventory, one row per entry."""
    t = _t(spark, tables_dir)
    dst = scratch_path(spark, "latest-inventory")
    history.write_latest_inventory(history.latest_inventory(t.entries(), t.crawl_files()), dst)
    return spark.read.parquet(dst).select(*SOURCED_COLUMNS)


def folder_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge current folders into the stored history and store the result."""
    t = _t(spark, tables_dir)
    merged = history.folder_history_upsert(
        t.folder_history(), history.current_folders(t.entries(), t.crawl_files())
    )
    dst = scratch_path(spark, "folder-history")
    write_table(merged, dst)
    return spark.read.parquet(dst)


def parse_crawl_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse text crawl files; store typed rows and the quarantine; return typed rows."""
    dst = scratch_path(spark, "crawl-records")
    store_parsed(crawl_records(_t(spark, tables_dir).raw_lines()), dst)
    return typed_rows(read_parsed(spark, dst))


def validate_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations per row; good rows and bad rows are stored apart, in one pass."""
    dst = scratch_path(spark, "checked-rows")
    audit.with_broken_rules(_t(spark, tables_dir).entries()).write.partitionBy("valid").parquet(dst)
    return audit.violations(spark.read.parquet(dst).where("not valid"))


def resumable_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import typed crawl files with per-file commits, stopping once and restarting.

    The first run stops after committing one file; the second run skips it and
    finishes the rest, so the result shows a restart gives the one-run table.
    """
    t = _t(spark, tables_dir)
    dst = scratch_path(spark, "resumable-import")
    _resumable_import(t.entries(), t.crawl_files(), dst, max_files=1)
    return _resumable_import(t.entries(), t.crawl_files(), dst)


def _drop_folder(t: InventoryTables) -> DataFrame:
    return drop_folder_inventory(t.crawl_files(), t.entries(), t.raw_lines())


def info_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total command over the drop folder: bytes, GiB and number of files read."""
    t = _t(spark, tables_dir)
    return total_command(_drop_folder(t), t.crawl_files())


def info_filetypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-types command over the drop folder; the summary is stored beside it."""
    t = _t(spark, tables_dir)
    report, summary = filetypes_command(_drop_folder(t), scratch_path(spark, "filetypes"))
    write_table(summary, scratch_path(spark, "filetypes-summary"))
    return report


def info_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicates command over the drop folder: CSV report and reclaimable total."""
    t = _t(spark, tables_dir)
    groups, reclaimable = duplicates_command(
        _drop_folder(t), scratch_path(spark, "duplicate-groups"), scratch_path(spark, "duplicates-csv")
    )
    write_table(reclaimable, scratch_path(spark, "reclaimable"))
    return groups


def import_crawl_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole import of the drop folder; returns the stored folder table."""
    t = _t(spark, tables_dir)
    inventory = _drop_folder(t).withColumn("path", F.regexp_replace("path", "�", ""))
    manifest, table = import_command(
        inventory, t.crawl_files(),
        scratch_path(spark, "import-staging"), scratch_path(spark, "folder-table"),
    )
    write_csv_report(manifest, scratch_path(spark, "import-log"), [("file", True)])
    return table


def crawl_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores a sketch of each crawl; returns what the sketches say of every tree's crawls together.

    The row without a ``root_path`` stands for all crawls.
    """
    t = _t(spark, tables_dir)
    dst = scratch_path(spark, "crawl-sketches")
    sketches.crawl_sketches(t.entries()).write.parquet(dst)
    roots = t.crawl_files().select(F.col("file_name").alias("source_file"), F.coalesce("root_path", F.lit("")).alias("root_path"))
    found = spark.read.parquet(dst).join(roots, "source_file", "left")
    of_roots = sketches.estimates(found.where("root_path is not null"), [F.col("root_path")])
    return of_roots.union(sketches.estimates(found, [F.lit(None).cast("string").alias("root_path")]))
