"""Imports into stored tables: appends and restartable per-file imports.

A restartable import writes each crawl file's rows into the table partition
of that file, overwriting only the partitions it writes, and records the file
in a commit log afterwards.  A rerun skips committed files and rewrites any
partition left by a run that stopped before its commit, so every file's rows
are present exactly once however often the job is stopped and rerun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fsledger.operators.filters import populated_folders
from fsledger.operators.folders import folder_units
from fsledger.schema import FOLDER_COLUMNS, SOURCED_COLUMNS


def _exists(spark, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def import_inventory(inv: DataFrame, dst: str, folders_only: bool = True) -> DataFrame:
    """Append this run's rows to the staging table at ``dst``; return them.

    Populated folders only by default.  Earlier rows are kept; repeated inodes
    and repeated rows are stored as they come.  Each run lands in its own
    ``import_id`` partition, which also identifies the rows it returns.
    """
    rows = populated_folders(inv) if folders_only else inv
    rows = rows.withColumn("extension", F.coalesce(F.col("extension"), F.lit("")))
    run_id = uuid.uuid4().hex
    (
        rows.select(*SOURCED_COLUMNS)
        .withColumn("import_id", F.lit(run_id))
        .write.mode("append")
        .partitionBy("import_id")
        .parquet(dst)
    )
    stored = inv.sparkSession.read.parquet(dst)
    return stored.where(F.col("import_id") == run_id).select(*SOURCED_COLUMNS)


def resumable_import(
    inv: DataFrame,
    crawl_files: DataFrame,
    dst: str,
    max_files: int | None = None,
    files_per_commit: int = 100,
) -> DataFrame:
    """Import the typed crawl files into a folder table that survives restarts.

    Files are taken in ``written_at`` order and committed ``files_per_commit``
    at a time, so a run that stops keeps all but its last few files; committed
    files are skipped.  ``max_files`` bounds how many files this run commits.
    The run's file list is written first, so a listing that changes meanwhile
    does no harm.  Returns the committed rows: the folder-table columns plus
    ``source_file``.
    """
    spark = inv.sparkSession
    log_dst = f"{dst}/commits"
    batch_dst = f"{dst}/batches/{uuid.uuid4().hex}"
    pending = crawl_files.where(F.col("delivered_as") == "typed").select("file_name", "written_at")
    if _exists(spark, log_dst):
        committed = spark.read.parquet(log_dst).select("file_name")
        pending = pending.join(committed, "file_name", "left_anti")
    place = F.row_number().over(Window.orderBy(F.col("written_at").asc_nulls_first(), "file_name")) - 1
    numbered = pending.withColumn("place", place)
    if max_files is not None:
        numbered = numbered.where(F.col("place") < int(max_files))
    numbered.write.parquet(batch_dst)
    listed = spark.read.parquet(batch_dst)
    for start in range(0, listed.count(), files_per_commit):
        batch = listed.where(F.col("place").between(start, start + files_per_commit - 1)).drop("place")
        # At most files_per_commit names; as a plain filter they reach the scan.
        names = [r.file_name for r in batch.select("file_name").collect()]
        rows = populated_folders(inv).where(F.col("source_file").isin(names))
        (
            folder_units(rows.select(*FOLDER_COLUMNS[:7], "source_file"))
            .select(*FOLDER_COLUMNS, "source_file")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file")
            .parquet(f"{dst}/rows")
        )
        batch.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(log_dst)
    return committed_rows(spark, dst)


def committed_rows(spark, dst: str) -> DataFrame:
    """Rows of the committed files of a restartable import."""
    rows_dst = f"{dst}/rows"
    log_dst = f"{dst}/commits"
    if not _exists(spark, log_dst):
        return spark.createDataFrame([], _empty_schema())
    committed = spark.read.parquet(log_dst).select(F.col("file_name").alias("source_file")).distinct()
    rows = spark.read.schema(_empty_schema()).parquet(rows_dst).join(committed, "source_file", "left_semi")
    return rows.select(*FOLDER_COLUMNS, "source_file")


def _empty_schema() -> str:
    return (
        "path string, uid bigint, gid bigint, st_atime bigint, st_mtime bigint, "
        "pw_fcount bigint, pw_dirsum bigint, TiB bigint, GiB bigint, MiBAvg bigint, "
        "source_file string"
    )
