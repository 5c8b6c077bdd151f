"""Growth of folders over their stored imports and the current crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.functions.columns import directory_of, null_extension_as_empty
from fsledger.operators.history import previous_folders


def growth_forecast(history: DataFrame, current: DataFrame, days_ahead: int = 90) -> DataFrame:
    """Each current folder's direct bytes ``days_ahead`` days after its crawl.

    A straight line is fitted by least squares to the folder's bytes at its
    imports and its crawl, and the line's slope carries on from the crawl, not
    below zero.  A folder seen once is expected to stay as it is.  Columns
    ``path, uid, n_seen, bytes, bytes_per_day, forecast_bytes``.
    """
    imports = history.groupBy("path", F.col("imported_at").alias("seen_at")).agg(F.max("pw_dirsum").alias("bytes"))
    crawled = current.select("path", F.col("written_at").alias("seen_at"), F.col("pw_dirsum").alias("bytes"))
    day = F.unix_seconds(F.col("seen_at").cast("timestamp")) / F.lit(86400.0)
    slopes = imports.unionByName(crawled).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_seen"), F.coalesce(F.regr_slope("bytes", day), F.lit(0.0)).alias("bytes_per_day")
    )
    ahead = F.round(F.col("pw_dirsum") + days_ahead * F.col("bytes_per_day")).cast("bigint")
    return current.join(slopes, "path").select(
        "path", "uid", "n_seen", F.col("pw_dirsum").alias("bytes"), "bytes_per_day",
        F.greatest(ahead, F.lit(0).cast("bigint")).alias("forecast_bytes"),
    )


def main_extensions(files: DataFrame) -> DataFrame:
    """``path, extension``: the file type that holds most bytes directly in each folder."""
    sums = files.where(F.col("pw_fcount") == -1).groupBy(
        directory_of("path").alias("path"), null_extension_as_empty("extension").alias("extension")
    ).agg(F.sum("st_size").alias("bytes"))
    return sums.groupBy("path").agg(F.max(F.struct("bytes", "extension"))["extension"].alias("extension"))


def _with_score(growth: DataFrame, peers: str) -> DataFrame:
    """Add ``{peers}_score``: how far ``growth`` is from its peers' median, in robust deviations.

    The scale is the median absolute deviation, or the mean one where over half
    the peers are alike; it is null where all are.
    """
    medians = growth.groupBy(peers).agg(F.percentile_approx("growth", 0.5, 10000).alias("_median"))
    far = growth.join(medians, peers).withColumn("_far", F.abs(F.col("growth") - F.col("_median")))
    scales = far.groupBy(peers).agg(
        F.percentile_approx("_far", 0.5, 10000).alias("_mid"), F.avg("_far").alias("_mean")
    )
    scale = F.when(F.col("_mid") > 0, 1.4826 * F.col("_mid")).otherwise(F.nullif(1.2533 * F.col("_mean"), F.lit(0.0)))
    return far.join(scales, peers).withColumn(
        f"{peers}_score", (F.col("growth") - F.col("_median")) / scale
    ).drop("_median", "_far", "_mid", "_mean")


def anomalous_growth(history: DataFrame, current: DataFrame, files: DataFrame, limit: float = 3.5) -> DataFrame:
    """Folders whose growth since their last import is unusual for their owner and for their main file type.

    Growth is the change of the logarithm of the bytes per thirty days.  A folder
    is listed when it lies over ``limit`` robust deviations from the median of
    its owner's folders and, to the same side, of the folders of its file type.
    """
    before = previous_folders(history).select("path", F.col("pw_dirsum").alias("old_bytes"), "imported_at")
    seconds = F.unix_seconds("written_at") - F.unix_seconds(F.col("imported_at").cast("timestamp"))
    months = F.greatest(seconds / F.lit(30 * 86400.0), F.lit(1 / 30))
    growth = (
        current.select("path", "uid", F.col("pw_dirsum").alias("new_bytes"), "written_at").join(before, "path")
        .join(main_extensions(files), "path", "left")
        .select(
            "path", "uid", F.coalesce("extension", F.lit("")).alias("extension"), "old_bytes", "new_bytes",
            ((F.log1p("new_bytes") - F.log1p("old_bytes")) / months).alias("growth"),
        )
        .where(F.col("growth").isNotNull())
    )
    scored = _with_score(_with_score(growth, "uid"), "extension")
    low, high = F.least("uid_score", "extension_score"), F.greatest("uid_score", "extension_score")
    both = F.col("uid_score").isNotNull() & F.col("extension_score").isNotNull()
    return scored.where(both & ((low > limit) | (high < -limit))).select(
        "path", "uid", "extension", "old_bytes", "new_bytes", "growth", "uid_score", "extension_score"
    )
