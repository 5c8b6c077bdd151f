"""Access to a folder of inventory tables stored as Parquet.

A tables folder holds ``fs_entries`` (typed crawl rows with their
``source_file``), ``crawl_files`` (the drop-folder listing), ``raw_lines``
(crawl files delivered as numbered text lines), ``dup_reports`` (saved
duplicate reports), ``folder_history`` (stored folder tables of earlier
imports), ``access_watch`` (how often some files were read after their crawl)
and the ``posix_users`` / ``posix_groups`` id directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fsledger.sources.inventory import read_table

# Reports are computed as of this instant (2026-07-01 00:00:00 UTC), after the
# last crawl of the current snapshot, so ages do not drift with the clock.
REPORT_AS_OF = 1782864000


class InventoryTables:
    """Lazy readers for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def entries(self) -> DataFrame:
        """Typed crawl rows with ``source_file``; a null extension stays null here."""
        return self._read("fs_entries")

    def entries_conformed(self) -> DataFrame:
        """Typed crawl rows with a null extension normalised to ``""``."""
        e = self.entries()
        return e.withColumn("extension", F.coalesce(F.col("extension"), F.lit("")))

    def crawl_files(self) -> DataFrame:
        return self._read("crawl_files")

    def raw_lines(self) -> DataFrame:
        return self._read("raw_lines")

    def dup_reports(self) -> DataFrame:
        return self._read("dup_reports")

    def folder_history(self) -> DataFrame:
        return self._read("folder_history")

    def access_watch(self) -> DataFrame:
        """Files whose reads were logged after their crawl."""
        return self._read("access_watch")

    def users(self) -> DataFrame:
        return self._read("posix_users")

    def groups(self) -> DataFrame:
        return self._read("posix_groups")
