"""Alerts for trees whose next crawl is overdue, while the listing of crawl files arrives.

A tree is due again some time after each crawl.  The latest crawl of all tells
what time it is.  So a row can raise alerts for other trees, give an alert its
next crawl, or show that there was no cause for one, as rows arrive in any order.

Each micro-batch adds its crawls to a log, then compares the alerts that follow
from all crawls so far with those announced, and announces the difference.  Both
are written to the batch's own folder.  A batch repeated after a failure finds
what its first run found and writes the same again, so nothing is announced twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fsledger.operators.crawls import is_inventory_file
from fsledger.schema import SECONDS_PER_DAY

KEY = ["root_path", "last_crawl"]
CRAWLS = "root_path string, written_at timestamp, epoch bigint"
ALERTS = "root_path string, last_crawl timestamp, due_at timestamp, next_crawl timestamp, status string, epoch bigint"


def crawls_of(listing: DataFrame) -> DataFrame:
    """``root_path`` and ``written_at`` of every crawl in a listing, once each."""
    return listing.where(is_inventory_file(F.col("file_name")) & F.col("root_path").isNotNull()).select("root_path", "written_at").distinct()


def overdue(crawls: DataFrame, due_days: int = 30) -> DataFrame:
    """Crawls that no other of their tree followed in time, by the latest of all ``crawls``.

    ``due_at`` is when the next one was due; ``next_crawl`` is null while there is none.
    """
    due = F.timestamp_seconds(F.unix_micros("written_at") / 1_000_000 + due_days * SECONDS_PER_DAY)
    following = F.lead("written_at").over(Window.partitionBy("root_path").orderBy("written_at"))
    timed = crawls.select("root_path", F.col("written_at").alias("last_crawl"), due.alias("due_at"), following.alias("next_crawl"))
    present = crawls.agg(F.max("written_at").alias("present"))
    late = F.col("next_crawl").isNull() | (F.col("next_crawl") > F.col("due_at"))
    return timed.join(F.broadcast(present), (F.col("due_at") < F.col("present")) & late).drop("present")  # a single row


def start_late_crawl_alerts(listing: DataFrame, store: str, checkpoint: str, due_days: int = 30, trigger: dict | None = None) -> StreamingQuery:
    """Keep the alerts in ``store`` up to date with the stream ``listing``."""

    def announce(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        crawls_of(batch).write.mode("overwrite").parquet(f"{store}/crawls/epoch={epoch}")
        crawls = spark.read.schema(CRAWLS).parquet(f"{store}/crawls").where(F.col("epoch") <= epoch).select("root_path", "written_at").distinct()
        now = overdue(crawls, due_days).select(*KEY, F.struct("due_at", "next_crawl").alias("now"))
        if epoch == 0:
            before = now.where("false").withColumnRenamed("now", "before")
        else:
            announced = _announced(spark.read.schema(ALERTS).parquet(f"{store}/alerts").where(F.col("epoch") < epoch))
            before = announced.where("status <> 'withdrawn'").select(*KEY, F.struct("due_at", "next_crawl").alias("before"))
        status = F.when(F.col("before").isNull(), "raised").when(F.col("now").isNull(), "withdrawn").otherwise("answered")
        changed = now.join(before, KEY, "full_outer").where(~F.col("now").eqNullSafe(F.col("before")))
        found = changed.select(*KEY, F.coalesce("now", "before").alias("x"), status.alias("status")).select(*KEY, "x.*", "status")
        found.write.mode("overwrite").parquet(f"{store}/alerts/epoch={epoch}")

    writer = listing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(announce)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def announcements(spark: SparkSession, store: str) -> DataFrame:
    """Every alert ``raised``, ``answered`` by a (nearer) next crawl or ``withdrawn``, with the ``epoch`` that announced it."""
    return spark.read.schema(ALERTS).parquet(f"{store}/alerts")


def _announced(log: DataFrame) -> DataFrame:
    last = log.groupBy(*KEY).agg(F.max(F.struct("epoch", "due_at", "next_crawl", "status")).alias("last"))
    return last.select(*KEY, "last.due_at", "last.next_crawl", "last.status")


def current_alerts(spark: SparkSession, store: str) -> DataFrame:
    """``root_path, last_crawl, due_at, next_crawl`` of the alerts that stand."""
    return _announced(announcements(spark, store)).where("status <> 'withdrawn'").drop("status")
