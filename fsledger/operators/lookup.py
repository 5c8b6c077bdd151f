"""Join helpers: id-to-name lookups and ranked tops.

Lookups carry no broadcast hint: Spark broadcasts a side by its size in bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def names_by_id(directory: DataFrame) -> DataFrame:
    """One name per id: the smallest in binary order, used verbatim."""
    return directory.groupBy("id").agg(F.min("name").alias("name"))


def attach_name(
    df: DataFrame, directory: DataFrame, id_col: str, out_col: str
) -> DataFrame:
    """Left-join the id's name as ``out_col``, falling back to the id as text.

    The directory is first reduced to one name per id, so rows never multiply.
    """
    names = names_by_id(directory).select(F.col("id").alias("_lookup_id"), F.col("name").alias("_lookup_name"))
    joined = df.join(names, F.col(id_col) == F.col("_lookup_id"), "left")
    return joined.withColumn(
        out_col, F.coalesce(F.col("_lookup_name"), F.col(id_col).cast("string"))
    ).drop("_lookup_id", "_lookup_name")


def ranked_top(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a merge of n
    rows per partition, so only the kept rows ever meet in one task; the rank
    is numbered over those ``limit`` rows alone.
    """
    top = df.orderBy(*order).limit(int(limit))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
