"""Data-quality checks on inventories: repeats, inode clashes, orphans, sums, times, rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.operators.filters import files_only
from fsledger.operators.lookup import ranked_top
from fsledger.schema import SOURCED_COLUMNS


def inode_conflicts(inv: DataFrame, keys: Sequence[str] = ("st_dev", "inode")) -> DataFrame:
    """Keys held by two or more rows: ``n`` rows, distinct paths and crawl files.

    Keys are counted first, so the many that occur once never gather paths.
    """
    keys = list(keys)
    repeated = inv.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    held = inv.join(repeated.select(*keys), keys, "left_semi")
    return (
        held.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_set("path")).alias("paths"),
            F.size(F.collect_set("source_file")).cast("bigint").alias("n_files"),
        )
        .select(*keys, "n", F.size("paths").cast("bigint").alias("n_paths"), "n_files", "paths")
    )


def repeated_rows(inv: DataFrame, columns: Sequence[str] = tuple(SOURCED_COLUMNS)) -> DataFrame:
    """Rows occurring more than once with every column equal, with their count ``n``.

    Grouping treats two nulls as equal and keeps a null extension apart from
    an empty one.
    """
    cols = list(columns)
    return (
        inv.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*cols, "n")
    )


def _directories(inv: DataFrame) -> DataFrame:
    return inv.where(F.col("pw_fcount") >= 0)


def orphan_entries(inv: DataFrame) -> DataFrame:
    """Rows whose parent directory is missing from their own crawl file.

    Crawl roots (``parent_inode = 0``) are never orphans.
    """
    parents = (
        _directories(inv)
        .select("source_file", "st_dev", F.col("inode").alias("parent_inode"))
        .distinct()
    )
    rows = inv.where(F.col("parent_inode") != 0)
    orphans = rows.join(parents, ["source_file", "st_dev", "parent_inode"], "left_anti")
    return orphans.select(
        "source_file", "path", "inode", "parent_inode", "st_dev",
        (F.col("pw_fcount") >= 0).alias("is_dir"),
    )


def verify_directory_sums(inv: DataFrame) -> DataFrame:
    """Directories whose stated entry count or byte sum differs from their children.

    A directory's children are the distinct ``(inode, path)`` rows of the same
    crawl file and device whose parent is its inode; ``child_file_bytes`` sums
    the sizes of children that are files.
    """
    dirs = (
        _directories(inv)
        .groupBy("source_file", "st_dev", "inode", "path")
        .agg(F.max(F.struct("pw_fcount", "pw_dirsum")).alias("_s"))
        .select("source_file", "st_dev", "inode", "path",
                F.col("_s.pw_fcount").alias("pw_fcount"), F.col("_s.pw_dirsum").alias("pw_dirsum"))
    )
    children = (
        inv.groupBy("source_file", "st_dev", "parent_inode", "inode", "path")
        .agg(
            F.max(F.when(F.col("pw_fcount") == -1, F.col("st_size"))).alias("file_bytes"),
        )
        .groupBy("source_file", "st_dev", "parent_inode")
        .agg(
            F.count(F.lit(1)).alias("child_entries"),
            F.coalesce(F.sum("file_bytes"), F.lit(0)).cast("bigint").alias("child_file_bytes"),
        )
        .withColumnRenamed("parent_inode", "inode")
    )
    checked = dirs.join(children, ["source_file", "st_dev", "inode"], "left").select(
        "source_file", "st_dev", "inode", "path",
        "pw_fcount",
        F.coalesce(F.col("child_entries"), F.lit(0)).cast("bigint").alias("child_entries"),
        "pw_dirsum",
        F.coalesce(F.col("child_file_bytes"), F.lit(0)).cast("bigint").alias("child_file_bytes"),
    )
    return checked.where(
        (F.col("child_entries") != F.col("pw_fcount"))
        | (F.col("child_file_bytes") != F.col("pw_dirsum"))
    )


def future_timestamps(inv: DataFrame, crawl_files: DataFrame) -> DataFrame:
    """Times later than their crawl file's write time, and zero modification times.

    One row per flagged ``(row, field)`` with ``seconds_ahead`` (null for
    ``st_mtime_zero``).  Rows of unlisted crawl files and null times are not
    flagged.
    """
    written = crawl_files.select(
        F.col("file_name").alias("source_file"), F.unix_seconds(F.col("written_at")).alias("_written")
    )
    rows = inv.join(written, "source_file", "inner")
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col(name).alias("value"),
                (F.col(name) - F.col("_written")).alias("seconds_ahead"),
                (F.col(name) > F.col("_written")).alias("flag"),
            )
            for name in ("st_atime", "st_mtime", "st_ctime")
        ]
        + [
            F.struct(
                F.lit("st_mtime_zero").alias("field"),
                F.col("st_mtime").alias("value"),
                F.lit(None).cast("bigint").alias("seconds_ahead"),
                (F.col("st_mtime") == 0).alias("flag"),
            )
        ]
    )
    flagged = rows.select(
        "source_file", "path", "inode",
        F.explode(F.filter(checks, lambda c: F.coalesce(c["flag"], F.lit(False)))).alias("c"),
    )
    return flagged.select(
        "source_file", "path", "inode",
        F.col("c.field").alias("field"), F.col("c.value").alias("value"),
        F.col("c.seconds_ahead").alias("seconds_ahead"),
    )


# Inventory rules: name, and the condition under which a row breaks it.
def _rules() -> list[tuple[str, F.Column]]:
    mode = F.col("st_mode")
    is_dir_mode = mode.startswith("004")
    return [
        ("bad_mode", ~mode.rlike(r"^0[0-7]{6}\z")),
        ("kind_mismatch", (is_dir_mode & (F.col("pw_fcount") == -1)) | (~is_dir_mode & (F.col("pw_fcount") >= 0))),
        ("bad_counts", (F.col("pw_fcount") < -1) | ((F.col("pw_fcount") == -1) & (F.col("pw_dirsum") != 0))),
        ("negative_size", (F.col("st_size") < 0) | (F.col("st_blocks") < 0) | (F.col("pw_dirsum") < 0)),
        ("bad_root", (F.col("depth") == -1) != (F.col("parent_inode") == 0)),
        ("zero_mtime", F.col("st_mtime") == 0),
    ]


def _broken_rules() -> F.Column:
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _rules()]),
        lambda r: r.isNotNull(),
    )


def validate_inventory(inv: DataFrame) -> DataFrame:
    """One row per broken rule of each bad row: ``source_file, inode, path, depth, rule``.

    Rules: ``bad_mode`` (mode not ``0`` and six octal digits), ``kind_mismatch``
    (directory mode with ``pw_fcount = -1`` or another mode with a count),
    ``bad_counts``, ``negative_size``, ``bad_root`` (depth -1 without parent 0
    or the reverse) and ``zero_mtime``.
    """
    return violations(with_broken_rules(inv))


def with_broken_rules(inv: DataFrame) -> DataFrame:
    """``inv`` with the ``rules`` that each row breaks, and whether it is ``valid``."""
    return inv.withColumn("rules", _broken_rules()).withColumn("valid", F.size("rules") == 0)


def violations(checked: DataFrame) -> DataFrame:
    """One row for each broken rule, from ``with_broken_rules``."""
    return checked.select("source_file", "inode", "path", "depth", F.explode("rules").alias("rule"))


def largest_files(inv: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` largest files, ranked; ties by path, crawl file and inode."""
    order = [
        F.desc("st_size"), F.asc("path"), F.asc("source_file"), F.asc("inode"),
        F.asc("uid"), F.asc("st_mtime"),
    ]
    ranked = ranked_top(files_only(inv), order, limit)
    return ranked.select(
        F.col("rank").cast("int"), "path", "st_size", "uid", "st_mtime", "source_file"
    )


def usage_by_crawl(inv: DataFrame, crawl_files: DataFrame) -> DataFrame:
    """Rows, directories and sized bytes contributed by each typed crawl file.

    Every typed file of the listing appears, including files without rows.
    """
    per_file = inv.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("pw_fcount") >= 0, 1)).alias("n_dirs"),
        F.coalesce(F.sum(F.when(F.col("pw_dirsum") == 0, F.col("st_size"))), F.lit(0)).cast("bigint").alias("bytes"),
    )
    listed = crawl_files.where(F.col("delivered_as") == "typed").select(
        "file_name", "root_path", "written_at"
    )
    return listed.join(per_file, "file_name", "left").select(
        "file_name", "root_path", "written_at",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_dirs"), F.lit(0)).cast("bigint").alias("n_dirs"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
