"""Scores files by how likely they are to stay unaccessed, learned from files whose reads were logged.

What a crawl shows of a file (times, size, type, owner) becomes a few numbers.
Types and owners count by how often their watched files stayed unaccessed, drawn
towards the average where few were watched.  A logistic regression weighs the numbers.
"""

from __future__ import annotations

from math import log

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fsledger.schema import SECONDS_PER_DAY
from fsledger.workspace import scratch_path

NUMBERS = ["since_access", "since_change", "since_modified", "size", "type_odds", "owner_odds"]
GROUPS = {"type": "type_odds", "owner": "owner_odds"}
#: A type or owner is judged as if so many average files had been watched besides its own.
STEADY_FILES = 20
WATCH_DAYS = 180
#: A watch begins with a crawl, whose file is written this much later at most.
CRAWL_SECONDS = SECONDS_PER_DAY


def described(files: DataFrame, crawl_files: DataFrame) -> DataFrame:
    """``files`` with ``crawled_at`` and what their crawl says about them.

    Ages are logarithms of days before the crawl was written; a file without an
    access time counts as accessed when modified, and rows of unlisted crawl
    files as crawled at their latest time.
    """
    written = crawl_files.groupBy(F.col("file_name").alias("source_file")).agg(F.unix_timestamp(F.max("written_at")).alias("written"))
    latest = F.greatest("st_atime", "st_mtime", "st_ctime")
    with_crawl = files.join(written, "source_file", "left").withColumn("crawled_at", F.coalesce("written", latest)).drop("written")
    age = lambda time: F.log1p(F.greatest((F.col("crawled_at") - time) / SECONDS_PER_DAY, F.lit(0)))
    return with_crawl.withColumns({
        "since_access": age(F.coalesce("st_atime", "st_mtime")), "since_change": age(F.col("st_ctime")), "since_modified": age(F.col("st_mtime")),
        "size": F.log1p(F.greatest(F.col("st_size"), F.lit(0)).cast("double")), "type": F.lower(F.coalesce("extension", F.lit(""))), "owner": F.col("uid").cast("string"),
    })


def watched(entries: DataFrame, crawl_files: DataFrame, access_watch: DataFrame) -> DataFrame:
    """Watched files as the crawl that began their watch saw them, with ``cold`` (1 if never read) and ``held_out``.

    A later crawl would give away reads by its access times.  Files whose log is
    lost, and those in no such crawl, are left out.
    """
    known = access_watch.where(F.col("n_reads").isNotNull()).select(
        "st_dev", "inode", "held_out", (F.col("n_reads") == 0).cast("double").alias("cold"),
        (F.unix_timestamp("watched_until") - WATCH_DAYS * SECONDS_PER_DAY).alias("watched_from"),
    )
    seen = described(entries.where("pw_fcount = -1"), crawl_files).join(known, ["st_dev", "inode"]).where(F.col("crawled_at") <= F.col("watched_from") + CRAWL_SECONDS)
    columns = ["cold", "held_out", "since_access", "since_change", "since_modified", "size", "type", "owner"]
    last = seen.groupBy("st_dev", "inode").agg(F.max(F.struct("crawled_at", "source_file", "path", *columns)).alias("last"))
    return last.select("st_dev", "inode", *(f"last.{c}" for c in columns))


class ColdFileModel:
    """Log odds by type and owner, and their weights; where all watched files fared alike, every score is their share."""

    def __init__(self, odds: dict[str, DataFrame], share: float, weights: LogisticRegressionModel | None):
        self.odds, self.share, self.weights = odds, share, weights

    def with_odds(self, files: DataFrame) -> DataFrame:
        for group, name in GROUPS.items():
            files = files.join(self.odds[group], group, "left").withColumn(name, F.coalesce(name, F.lit(log(self.share / (1 - self.share)))))
        return files

    def scored(self, files: DataFrame) -> DataFrame:
        """``described`` or ``watched`` files with ``score``, from 0 to 1."""
        if self.weights is None:
            return files.withColumn("score", F.lit(self.share))
        found = self.weights.transform(_assembled(self.with_odds(files)))
        return found.withColumn("score", vector_to_array("probability")[1]).select(*files.columns, "score")


def _assembled(files: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=NUMBERS, outputCol="features").transform(files)


def _log_odds(cold: Column, many: Column, share: float) -> Column:
    likely = (cold + STEADY_FILES * share) / (many + STEADY_FILES)
    return F.ln(likely / (1 - likely))


def learn(examples: DataFrame) -> ColdFileModel:
    """A model from ``watched`` files that aren't held out."""
    spark = examples.sparkSession
    path = scratch_path(spark, "watched-files")
    examples.where(~F.col("held_out")).write.parquet(path)
    rows = spark.read.parquet(path)
    many, cold = rows.agg(F.count(F.lit(1)), F.sum("cold")).first()
    share = ((cold or 0) + 1) / (many + 2)
    odds = {}
    for group, name in GROUPS.items():
        to = scratch_path(spark, name)
        rows.groupBy(group).agg(_log_odds(F.sum("cold"), F.count(F.lit(1)), share).alias(name)).write.parquet(to)
        odds[group] = spark.read.parquet(to)  # of known size, so that Spark can tell whether to broadcast it
    model = ColdFileModel(odds, share, None)
    if cold and cold < many:
        model.weights = LogisticRegression(labelCol="cold").fit(_assembled(model.with_odds(rows)))
    return model


def quality(scored: DataFrame) -> DataFrame:
    """How scores of held-out files compare with what happened, by tenths of the score.

    ``ranked_right`` is the same in all rows: of two files, one of which stayed
    unaccessed, how often that one has the higher score (equal ones count half).
    """
    # Ranks by a histogram of scores: 10,000 steps, however many files there are.
    steps = scored.where("held_out").groupBy(F.least(F.floor(F.col("score") * 10_000), F.lit(9999)).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cold").alias("cold"), F.sum("score").alias("expected")
    ).withColumn("read", F.col("n") - F.col("cold"))
    lower = F.coalesce(F.sum("read").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    by_tenth = steps.withColumn("won", F.col("cold") * (lower + F.col("read") / 2)).groupBy(F.floor(F.col("step") / 1000).cast("int").alias("tenth")).agg(
        *(F.sum(c).alias(c) for c in ("n", "cold", "expected", "read", "won"))
    )
    whole = lambda c: F.sum(c).over(Window.partitionBy(F.lit(0)))  # ten rows
    return by_tenth.select(
        "tenth", F.col("n").alias("n_files"), (F.col("expected") / F.col("n")).alias("mean_score"), (F.col("cold") / F.col("n")).alias("unaccessed"),
        F.try_divide(whole("won"), whole("cold") * whole("read")).alias("ranked_right"),
    )
