"""Ranks and running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fsledger.workspace import scratch_path


def with_running_totals(rows: DataFrame, order: list[Column], value: str) -> DataFrame:
    """``rows`` with ``rank`` (from 1) and ``total``, the sum of ``value`` up to and including the row.

    Rows are dealt to tasks by ranges of ``order``, which must tell all rows
    apart; each range then only needs the sums of those before it.
    """
    path = scratch_path(rows.sparkSession, "ranges")
    rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = rows.sparkSession.read.parquet(path)
    sums = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = sums.select("_range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_sum")))
    within = Window.partitionBy("_range").orderBy(*order)
    up_to = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.withColumns({"_rank": F.row_number().over(within), "_total": F.sum(value).over(up_to)}).join(starts, "_range").select(
        *rows.columns, (F.col("_n_before") + F.col("_rank")).alias("rank"), (F.col("_sum_before") + F.col("_total")).cast("bigint").alias("total")
    )
