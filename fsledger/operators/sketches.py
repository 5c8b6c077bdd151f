"""Estimates over any set of crawls from one small stored sketch of each.

A crawl is read once, when it arrives.  Distinct counts and quantiles of any
crawls together then come from their sketches, without the inventories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fsledger.functions.columns import base_name

#: Larger values make estimates closer and sketches larger: names within about 1%, ranks of quantiles within about 0.7%.
NAMES_LOG2 = 14
SIZES_K = 400


def crawl_sketches(inv: DataFrame) -> DataFrame:
    """By ``source_file``: ``n_files``, ``bytes``, and sketches of file ``names`` and ``sizes``."""
    return inv.where(F.col("pw_fcount") == -1).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("st_size").cast("bigint").alias("bytes"),
        F.hll_sketch_agg(base_name("path"), NAMES_LOG2).alias("names"), F.kll_sketch_agg_bigint("st_size", SIZES_K).alias("sizes"),
    )


def estimates(sketches: DataFrame, by: list[Column], shares: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per group of ``by``: crawls, files, bytes, ``distinct_names_est`` and ``size_pNN`` for each share."""
    merged = sketches.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_crawls"), F.sum("n_files").alias("n_files"), F.sum("bytes").cast("bigint").alias("bytes"),
        F.hll_sketch_estimate(F.hll_union_agg("names")).alias("distinct_names_est"), F.kll_merge_agg_bigint("sizes", SIZES_K).alias("_sizes"),
    )
    sizes = {f"size_p{round(100 * s)}": F.kll_sketch_get_quantile_bigint("_sizes", F.lit(s)) for s in shares}
    return merged.withColumns(sizes).drop("_sizes")
