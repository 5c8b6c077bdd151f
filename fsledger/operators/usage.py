"""Space-usage reports: totals, file types, devices, size classes and quantiles.

Every report is one grouped aggregation with a partial (map-side) step, so a
hot group is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.functions.columns import (
    age_days,
    base_name,
    null_extension_as_empty,
    rounded_units,
    size_class,
)
from fsledger.operators.filters import (
    DEFAULT_EXCLUDED_NAMES,
    files_only,
    nonempty_entries,
    sized_entries,
)
from fsledger.operators.lookup import ranked_top

# percentile_approx accuracy: relative rank error 1 / accuracy (here 0.01%).
QUANTILE_ACCURACY = 10000
# approx_count_distinct relative standard deviation.
DISTINCT_RSD = 0.01


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def total_usage(inv: DataFrame) -> DataFrame:
    """Total apparent size of the sized entries: ``total_bytes, total_gib``.

    Repeats and rescans count every time; an empty input gives 0.
    """
    return sized_entries(inv).agg(_sum0("st_size").alias("total_bytes")).select(
        "total_bytes", rounded_units("total_bytes", "GiB").alias("total_gib")
    )


def usage_by_extension(inv: DataFrame) -> DataFrame:
    """Bytes per extension over non-empty sized entries.

    Case matters and text is compared exactly; null and ``""`` form one group
    ``""``.  The extension comes from the column, never from the path.
    """
    return (
        nonempty_entries(inv)
        .groupBy(null_extension_as_empty("extension").alias("extension"))
        .agg(F.sum("st_size").cast("bigint").alias("bytes"))
    )


def extension_share(inv: DataFrame, digits: int | None = 2) -> DataFrame:
    """Each extension's fraction of all bytes, largest first: ``extension, share, bytes``.

    ``share`` is a 0-1 fraction rounded half to even to ``digits`` decimals
    (unrounded with ``digits=None``).  The total is a scalar subquery, so the
    per-extension rows are never gathered into one partition.
    """
    return shares(usage_by_extension(inv), digits)


def shares(usage: DataFrame, digits: int | None = 2) -> DataFrame:
    """:func:`extension_share` of given bytes per extension."""
    total = usage.select(F.sum("bytes")).scalar()
    share = F.col("bytes").cast("double") / total.cast("double")
    if digits is not None:
        share = F.bround(share, digits)
    return usage.select("extension", share.alias("share"), "bytes").orderBy(
        F.desc("bytes"), F.asc("extension")
    )


def extension_summary(inv: DataFrame) -> DataFrame:
    """Number of extension groups (the empty one included) and their total size."""
    return summary_of(usage_by_extension(inv))


def summary_of(usage: DataFrame) -> DataFrame:
    """:func:`extension_summary` of given bytes per extension."""
    return usage.agg(
        F.count(F.lit(1)).alias("n_types"), _sum0("bytes").alias("total_bytes")
    ).select(
        "n_types", "total_bytes", rounded_units("total_bytes", "GiB").alias("total_gib")
    )


def largest_extensions(inv: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` extensions holding most bytes: ``rank, extension, bytes``."""
    ranked = ranked_top(
        usage_by_extension(inv), [F.desc("bytes"), F.asc("extension")], limit
    )
    return ranked.select(F.col("rank").cast("int"), "extension", "bytes")


def usage_by_device(inv: DataFrame) -> DataFrame:
    """Per ``st_dev`` over sized entries: files, bytes, allocated bytes and GiB."""
    return (
        sized_entries(inv)
        .groupBy("st_dev")
        .agg(
            F.count(F.when(F.col("pw_fcount") == -1, 1)).alias("n_files"),
            _sum0("st_size").alias("bytes"),
            F.coalesce(F.sum(F.col("st_blocks") * 512), F.lit(0)).cast("bigint").alias("allocated_bytes"),
        )
        .withColumn("gib", rounded_units("bytes", "GiB"))
    )


def size_histogram(inv: DataFrame) -> DataFrame:
    """Files by power-of-two size class: ``size_class, lower_bytes, n_files, bytes``.

    Class ``k`` holds sizes in ``[2^k, 2^(k+1))``; class -1 holds empty files.
    """
    return (
        files_only(inv)
        .groupBy(size_class("st_size").alias("size_class"))
        .agg(F.count(F.lit(1)).alias("n_files"), _sum0("st_size").alias("bytes"))
        .select(
            "size_class",
            F.when(F.col("size_class") < 0, F.lit(0))
            .otherwise(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("size_class")))
            .alias("lower_bytes"),
            "n_files",
            "bytes",
        )
    )


def file_size_quantiles(
    inv: DataFrame, quantiles: Iterable[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate size quantiles of files per extension.

    ``n_files`` is exact; ``p50``, ``p90``, ``p99`` are sizes from the group
    whose rank is within ``1 / QUANTILE_ACCURACY`` of the requested one.  The
    sketches merge map-side, so a huge extension group never meets whole.
    """
    qs = list(quantiles)
    names = [f"p{int(round(q * 100))}" for q in qs]
    approx = F.percentile_approx("st_size", qs, QUANTILE_ACCURACY)
    grouped = (
        files_only(inv)
        .groupBy(null_extension_as_empty("extension").alias("extension"))
        .agg(F.count(F.lit(1)).alias("n_files"), approx.alias("_q"))
    )
    return grouped.select(
        "extension", "n_files", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_names(inv: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per device: exact file count and a HyperLogLog estimate of distinct file names."""
    return (
        files_only(inv)
        .groupBy("st_dev")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.approx_count_distinct(base_name("path"), rsd).cast("double").alias("distinct_names_est"),
        )
    )


def stale_bytes_by_extension(inv: DataFrame, as_of: int, min_days: int = 365) -> DataFrame:
    """Bytes per extension, and the part not accessed for more than ``min_days``.

    Over non-empty files; a null access time is never stale.
    """
    stale = age_days("st_atime", as_of) > F.lit(int(min_days))
    return (
        files_only(inv)
        .where(F.col("st_size") > 0)
        .groupBy(null_extension_as_empty("extension").alias("extension"))
        .agg(
            _sum0("st_size").alias("bytes"),
            F.coalesce(F.sum(F.when(stale, F.col("st_size"))), F.lit(0)).cast("bigint").alias("stale_bytes"),
            F.count(F.when(stale, 1)).alias("stale_files"),
        )
    )


def unique_inode_usage(inv: DataFrame) -> DataFrame:
    """Apparent bytes against bytes counting each inode once, per device.

    ``unique_bytes`` and ``allocated_bytes`` take each inode's largest size and
    block count, so hard links and rescans count once.
    """
    files = files_only(inv)
    per_inode = files.groupBy("st_dev", "inode").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("st_size").alias("apparent"),
        F.max("st_size").alias("size"),
        F.max("st_blocks").alias("blocks"),
    )
    return per_inode.groupBy("st_dev").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        _sum0("apparent").alias("apparent_bytes"),
        F.count(F.lit(1)).alias("n_inodes"),
        _sum0("size").alias("unique_bytes"),
        F.coalesce(F.sum(F.col("blocks") * 512), F.lit(0)).cast("bigint").alias("allocated_bytes"),
    )


def excluded_tree_usage(
    inv: DataFrame, names: Iterable[str] = DEFAULT_EXCLUDED_NAMES
) -> DataFrame:
    """Sized rows and bytes beneath each excluded directory name; one row per name."""
    names = list(names)
    aggs = []
    for i, name in enumerate(names):
        under = F.col("path").contains(f"/{name}/")
        aggs.append(F.count(F.when(under, 1)).alias(f"n{i}"))
        aggs.append(F.coalesce(F.sum(F.when(under, F.col("st_size"))), F.lit(0)).cast("bigint").alias(f"b{i}"))
    totals = sized_entries(inv).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(f"n{i}").alias("n_entries"), F.col(f"b{i}").alias("bytes"))
        for i, name in enumerate(names)
    ])
    return totals.select(F.inline(rows))


def combine_inventories(*invs: DataFrame) -> DataFrame:
    """Bag union by column name: overlapping crawls and repeats all stay."""
    if not invs:
        raise ValueError("combine_inventories needs at least one inventory")
    out = invs[0]
    for other in invs[1:]:
        out = out.unionByName(other)
    return out
