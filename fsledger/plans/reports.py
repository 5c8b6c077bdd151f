"""Report jobs: each reads a tables folder and returns one report DataFrame.

Every job takes ``(spark, tables_dir)`` and works on the whole tables; nothing
is collected to the driver.  Thresholds keep the inventory tools' defaults and
ages are measured at :data:`~fsledger.plans.tables.REPORT_AS_OF` unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fsledger.functions.columns import base_name, legacy_name_key
from fsledger.operators import archiving, audit, batches, changes, cold_files, duplicates, filters, folders, growth, history, overlap, owners, profiles, tree, trees, usage
from fsledger.operators.crawls import ingest_manifest as _ingest_manifest
from fsledger.operators.crawls import select_crawl_files as _select_crawl_files
from fsledger.plans.tables import REPORT_AS_OF, InventoryTables
from fsledger.schema import INVENTORY_COLUMNS, SOURCED_COLUMNS
from fsledger.sources.crawl_text import as_sourced_inventory
from fsledger.sources.crawl_text import parse_crawl_text as _parse_crawl_text
from fsledger.sources.crawl_text import quarantine_crawl_lines as _quarantine
from fsledger.sources.crawl_text import scan_by_header as _scan_by_header
from fsledger.sources.inventory import conform_inventory as _conform
from fsledger.sources.inventory import scan_lenient as _scan_lenient


def _t(spark: SparkSession, tables_dir: str) -> InventoryTables:
    return InventoryTables(spark, tables_dir)


# --- filters and derived columns -------------------------------------------

def sized_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows counting towards usage (``pw_dirsum = 0``)."""
    rows = filters.sized_entries(_t(spark, tables_dir).entries_conformed())
    return rows.select("path", "extension", "st_size", "pw_fcount", "source_file")


def nonempty_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sized rows holding at least one byte."""
    rows = filters.nonempty_entries(_t(spark, tables_dir).entries_conformed())
    return rows.select("path", "extension", "st_size", "pw_fcount", "source_file")


def populated_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories with at least one entry, all columns."""
    return filters.populated_folders(_t(spark, tables_dir).entries_conformed()).select(*SOURCED_COLUMNS)


def exclude_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows outside ``/miniconda3/`` and ``/miniconda2/`` trees."""
    return filters.exclude_directories(_t(spark, tables_dir).entries()).select("path", "st_size", "st_mtime")


def larger_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows strictly larger than 1 MiB."""
    return filters.larger_than(_t(spark, tables_dir).entries()).select("path", "st_size", "st_mtime")


def base_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's path and file name."""
    return _t(spark, tables_dir).entries().select("path", base_name("path").alias("base_name"))


def legacy_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's path and the truncated duplicate key of older reports."""
    return _t(spark, tables_dir).entries().select("path", legacy_name_key("path").alias("key"))


def folder_ages(spark: SparkSession, tables_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Days since each populated folder was accessed and modified."""
    return folders.folder_ages(_t(spark, tables_dir).entries(), as_of)


def conform_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 typed inventory columns with empty extensions normalised."""
    return _conform(_t(spark, tables_dir).entries()).select(*INVENTORY_COLUMNS)


# --- usage ---------------------------------------------------------------

def total_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total apparent bytes and GiB."""
    return usage.total_usage(_t(spark, tables_dir).entries())


def usage_by_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per extension."""
    return usage.usage_by_extension(_t(spark, tables_dir).entries())


def extension_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-type report: share of bytes per extension, largest first."""
    return usage.extension_share(_t(spark, tables_dir).entries())


def extension_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of file types and their total size."""
    return usage.extension_summary(_t(spark, tables_dir).entries())


def largest_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten extensions holding the most bytes."""
    return usage.largest_extensions(_t(spark, tables_dir).entries(), 10)


def usage_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per owner with names."""
    t = _t(spark, tables_dir)
    return owners.usage_by_owner(t.entries(), t.users())


def usage_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per group with names."""
    t = _t(spark, tables_dir)
    return owners.usage_by_group(t.entries(), t.groups())


def usage_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and files per device."""
    return usage.usage_by_device(_t(spark, tables_dir).entries())


def usage_by_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and bytes per typed crawl file."""
    t = _t(spark, tables_dir)
    return audit.usage_by_crawl(t.entries(), t.crawl_files())


def unknown_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids without names and the space they hold."""
    t = _t(spark, tables_dir)
    return owners.unknown_owners(t.entries(), t.users(), t.groups())


def size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per power-of-two size class."""
    return usage.size_histogram(_t(spark, tables_dir).entries())


def file_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate file-size quantiles per extension."""
    return usage.file_size_quantiles(_t(spark, tables_dir).entries())


def approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct file names per device."""
    return usage.approx_distinct_names(_t(spark, tables_dir).entries())


def stale_bytes_by_extension(spark: SparkSession, tables_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Bytes per extension not accessed for over a year."""
    return usage.stale_bytes_by_extension(_t(spark, tables_dir).entries(), as_of, 365)


def access_age_quantiles(spark: SparkSession, tables_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Approximate access-age quantiles per owner."""
    t = _t(spark, tables_dir)
    return owners.access_age_quantiles(t.entries(), t.users(), as_of)


def unique_inode_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apparent against per-inode and allocated bytes per device."""
    return usage.unique_inode_usage(_t(spark, tables_dir).entries())


def excluded_tree_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space beneath the directory names excluded from duplicate search."""
    return usage.excluded_tree_usage(_t(spark, tables_dir).entries())


def largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 largest files."""
    return audit.largest_files(_t(spark, tables_dir).entries(), 100)


# --- duplicates ------------------------------------------------------------

def find_duplicates_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups keyed by the truncated name of older reports."""
    return duplicates.find_duplicates(_t(spark, tables_dir).entries(), name_key="legacy")


def reclaimable_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space freed by keeping one copy of each duplicate group."""
    return duplicates.duplicate_reclaimable_bytes(_t(spark, tables_dir).entries())


def reclaimable_from_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reclaimable total over saved duplicate reports."""
    return duplicates.reclaimable_from_reports(_t(spark, tables_dir).dup_reports())


def most_duplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 groups with the most copies."""
    return duplicates.most_duplicated(_t(spark, tables_dir).entries(), 100)


def duplicate_report_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path named in saved duplicate reports."""
    return duplicates.duplicate_report_paths(_t(spark, tables_dir).dup_reports())


def merge_saved_duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups merged across saved duplicate reports."""
    return duplicates.merge_saved_duplicate_reports(_t(spark, tables_dir).dup_reports())


def duplicate_waste_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reclaimable bytes charged to the owners of extra copies."""
    t = _t(spark, tables_dir)
    return duplicates.duplicate_waste_by_owner(t.entries(), t.users())


def duplicate_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories holding extra copies."""
    return duplicates.duplicate_hotspots(_t(spark, tables_dir).entries())


# --- folders and hotspots -----------------------------------------------------

def _folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folders.folder_table(_t(spark, tables_dir).entries())


def hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders holding at least 10 GiB directly."""
    return folders.hotspots(_folders(spark, tables_dir))


def hotspot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and bytes of hotspots."""
    return folders.hotspot_summary(folders.hotspots(_folders(spark, tables_dir)))


def folder_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes in all populated folders."""
    return folders.folder_total(_folders(spark, tables_dir))


def age_histogram(spark: SparkSession, tables_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Hotspot bytes unaccessed for longer than each age threshold."""
    return folders.age_histogram(_folders(spark, tables_dir), as_of)


def largest_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 largest populated folders."""
    return folders.largest_folders(_folders(spark, tables_dir), 100)


def resolve_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder rows with owner names."""
    t = _t(spark, tables_dir)
    return owners.folder_owners(t.entries(), t.users())


def resolve_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder rows with group names."""
    t = _t(spark, tables_dir)
    return owners.folder_groups(t.entries(), t.groups())


def hotspots_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspot count and bytes per owner."""
    t = _t(spark, tables_dir)
    return folders.hotspots_by_owner(folders.folder_table(t.entries()), t.users())


def cold_data_by_owner(spark: SparkSession, tables_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Hotspot bytes per owner unaccessed for over a year."""
    t = _t(spark, tables_dir)
    return folders.cold_data_by_owner(folders.folder_table(t.entries()), t.users(), as_of, 365)


# --- audits -------------------------------------------------------------------

def inode_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inodes occurring more than once on a device."""
    return audit.inode_conflicts(_t(spark, tables_dir).entries(), ("st_dev", "inode"))


def repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows occurring more than once with all columns equal."""
    return audit.repeated_rows(_t(spark, tables_dir).entries())


def orphan_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose parent directory is missing from their crawl file."""
    return audit.orphan_entries(_t(spark, tables_dir).entries())


def verify_directory_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories whose stated count or bytes differ from their children."""
    return audit.verify_directory_sums(_t(spark, tables_dir).entries())


def future_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times after the crawl was written, and zero modification times."""
    t = _t(spark, tables_dir)
    return audit.future_timestamps(t.entries(), t.crawl_files())


def rebuild_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded paths checked against the chain of parent directories."""
    return tree.rebuild_paths(_t(spark, tables_dir).entries())


def subtree_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and folders beneath every directory."""
    return tree.subtree_usage(_t(spark, tables_dir).entries())


# --- crawl files and text ---------------------------------------------------

def select_crawl_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-folder files a folder scan reads."""
    return _select_crawl_files(_t(spark, tables_dir).crawl_files())


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import progress log with running GiB."""
    return _ingest_manifest(_t(spark, tables_dir).crawl_files())


def quarantine_crawl_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of text crawl files that cannot be parsed."""
    return _quarantine(_t(spark, tables_dir).raw_lines())


def scan_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text crawl records bound by their header names."""
    return _scan_by_header(_t(spark, tables_dir).raw_lines())


def combine_inventories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All crawls, typed and text-delivered, as one bag."""
    t = _t(spark, tables_dir)
    typed = t.entries_conformed().select(*SOURCED_COLUMNS)
    text = as_sourced_inventory(_parse_crawl_text(t.raw_lines()))
    return usage.combine_inventories(typed, text)


def scan_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All crawls with undecodable-byte marks removed from text columns."""
    return _scan_lenient(combine_inventories(spark, tables_dir))


# --- rescans and history ------------------------------------------------------

def current_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per folder from its latest crawl."""
    t = _t(spark, tables_dir)
    return history.current_folders(t.entries(), t.crawl_files())


def folder_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current folder bytes against the last stored import."""
    t = _t(spark, tables_dir)
    return history.folder_growth(t.folder_history(), history.current_folders(t.entries(), t.crawl_files()))


def deleted_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders of the latest import no longer populated."""
    t = _t(spark, tables_dir)
    return history.deleted_folders(t.folder_history(), t.entries())


def hotspot_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspots per stored import and now."""
    t = _t(spark, tables_dir)
    return history.hotspot_trend(t.folder_history(), history.current_folders(t.entries(), t.crawl_files()))


def crawl_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that appeared, vanished or changed between the last two crawls of each tree."""
    t = _t(spark, tables_dir)
    return changes.crawl_changes(t.entries(), t.crawl_files())


def archive_trees(spark: SparkSession, tables_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Topmost directory trees in which no file was accessed for over a year."""
    t = _t(spark, tables_dir)
    latest = history.latest_entries(t.entries(), t.crawl_files())
    return trees.archive_trees(latest, history.folders_from_latest(latest), t.users(), as_of)


def exposed_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner, the files that every account can read or overwrite."""
    t = _t(spark, tables_dir)
    return trees.exposed_data(history.latest_inventory(t.entries(), t.crawl_files()), t.users())


def growth_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current folder's direct bytes ninety days ahead."""
    t = _t(spark, tables_dir)
    return growth.growth_forecast(t.folder_history(), history.current_folders(t.entries(), t.crawl_files()))


def anomalous_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders that grew or shrank unusually for their owner and file types."""
    t = _t(spark, tables_dir)
    latest = history.latest_entries(t.entries(), t.crawl_files())
    return growth.anomalous_growth(t.folder_history(), history.folders_from_latest(latest), latest)


# --- copies, moves and versions ------------------------------------------------

def _current_files(t: InventoryTables) -> DataFrame:
    return history.files_from_latest(history.latest_entries(t.entries(), t.crawl_files()))


def folder_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders that share files with others, each with the one it shares most with."""
    return overlap.folder_overlap(_t(spark, tables_dir).entries())


def copied_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole directory trees that exist more than once."""
    t = _t(spark, tables_dir)
    # Files and folders must filter paths alike: then Spark finds the latest entries once for both.
    latest = history.latest_entries(t.entries(), t.crawl_files()).where("path IS NOT NULL")
    return overlap.copied_trees(latest.where("pw_fcount = -1"), history.folders_from_latest(latest))


def moved_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories renamed or moved between the last two crawls of each tree."""
    t = _t(spark, tables_dir)
    return changes.moved_trees(t.entries(), t.crawl_files())


def name_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that are numbered or dated versions of each other."""
    return archiving.name_families(_current_files(_t(spark, tables_dir)))


def archive_plan(spark: SparkSession, tables_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """The fewest folders that hold nine tenths of the bytes unaccessed for over a year."""
    return archiving.archive_plan(_current_files(_t(spark, tables_dir)), as_of)


def copy_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All current files in batches of at most 10 TiB and 100000 files, for copying them in parallel."""
    return batches.copy_batches(_current_files(_t(spark, tables_dir)))


# --- learned from usage ----------------------------------------------------------

def cold_file_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current file with how likely it is to stay unaccessed for half a year, to pick archive candidates."""
    t = _t(spark, tables_dir)
    model = cold_files.learn(cold_files.watched(t.entries(), t.crawl_files(), t.access_watch()))
    return model.scored(cold_files.described(_current_files(t), t.crawl_files())).select("path", "st_dev", "inode", "st_size", "score")


def cold_classifier_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the scores of held-out files compare with whether they stayed unaccessed."""
    t = _t(spark, tables_dir)
    examples = cold_files.watched(t.entries(), t.crawl_files(), t.access_watch())
    return cold_files.quality(cold_files.learn(examples).scored(examples))


def owner_usage_clusters(spark: SparkSession, tables_dir: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Owners grouped by the types, sizes and ages of their current files."""
    t = _t(spark, tables_dir)
    return profiles.owner_usage_clusters(_current_files(t), t.users(), as_of)
