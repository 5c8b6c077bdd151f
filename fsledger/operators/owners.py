"""Owner and group reports: name resolution, usage per owner, unknown ids.

Names come from caller-supplied ``(id, name)`` directories.  Reports aggregate
per id first and join names afterwards, so the join only meets one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.functions.columns import age_days, rounded_units
from fsledger.operators.filters import files_only, populated_folders, sized_entries
from fsledger.operators.lookup import attach_name
from fsledger.operators.usage import QUANTILE_ACCURACY


def resolve_users(df: DataFrame, users: DataFrame, out_col: str = "user") -> DataFrame:
    """Add the owner's name as ``user``; the uid as text when it has none.

    An id with several names takes the smallest in binary order, so the row
    count never changes.
    """
    return attach_name(df, users, "uid", out_col)


def resolve_groups(df: DataFrame, groups: DataFrame, out_col: str = "group") -> DataFrame:
    """Add the group's name as ``group``; the gid as text when it has none."""
    return attach_name(df, groups, "gid", out_col)


def folder_owners(inv: DataFrame, users: DataFrame) -> DataFrame:
    """Populated folders with their owner's name: ``path, uid, pw_dirsum, user``."""
    rows = populated_folders(inv).select("path", "uid", "pw_dirsum")
    return resolve_users(rows, users)


def folder_groups(inv: DataFrame, groups: DataFrame) -> DataFrame:
    """Populated folders with their group's name: ``path, gid, pw_dirsum, group``."""
    rows = populated_folders(inv).select("path", "gid", "pw_dirsum")
    return resolve_groups(rows, groups)


def _usage_by(inv: DataFrame, id_col: str) -> DataFrame:
    return (
        sized_entries(inv)
        .groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.coalesce(F.sum("st_size"), F.lit(0)).cast("bigint").alias("bytes"),
        )
        .withColumn("gib", rounded_units("bytes", "GiB"))
    )


def usage_by_owner(inv: DataFrame, users: DataFrame) -> DataFrame:
    """Sized rows and bytes per uid with the owner's name."""
    out = resolve_users(_usage_by(inv, "uid"), users)
    return out.select("uid", "user", "n_entries", "bytes", "gib")


def usage_by_group(inv: DataFrame, groups: DataFrame) -> DataFrame:
    """Sized rows and bytes per gid with the group's name."""
    out = resolve_groups(_usage_by(inv, "gid"), groups)
    return out.select("gid", "group", "n_entries", "bytes", "gib")


def unknown_owners(inv: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """Ids with no name in the directories: ``kind, id, n_entries, bytes``.

    ``n_entries`` counts every row with the id; ``bytes`` sums ``st_size`` over
    its sized rows.
    """
    sized_bytes = F.coalesce(
        F.sum(F.when(F.col("pw_dirsum") == 0, F.col("st_size"))), F.lit(0)
    ).cast("bigint")

    def per_id(id_col: str, directory: DataFrame, kind: str) -> DataFrame:
        counts = inv.groupBy(F.col(id_col).alias("id")).agg(
            F.count(F.lit(1)).alias("n_entries"), sized_bytes.alias("bytes")
        )
        known = directory.select("id").distinct()
        return counts.join(known, "id", "left_anti").select(
            F.lit(kind).alias("kind"), "id", "n_entries", "bytes"
        )

    return per_id("uid", users, "user").unionByName(per_id("gid", groups, "group"))


def access_age_quantiles(inv: DataFrame, users: DataFrame, as_of: int) -> DataFrame:
    """Approximate median and 90th percentile of days since last access, per owner.

    Over files with an access time; ``n_files`` is exact.
    """
    days = age_days("st_atime", as_of)
    per_uid = (
        files_only(inv)
        .where(F.col("st_atime").isNotNull())
        .groupBy("uid")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.percentile_approx(days, [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
        )
    )
    out = resolve_users(per_uid, users)
    return out.select(
        "uid", "user", "n_files",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
    )
