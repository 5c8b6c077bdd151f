"""Groups owners by what they use storage for: the mix of types, sizes and ages of their files."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fsledger.functions.columns import age_days
from fsledger.operators.lookup import attach_name
from fsledger.schema import GIB, MIB
from fsledger.workspace import scratch_path

#: Owners of few files are described as if they had so many average ones besides.
STEADY_FILES = 20
SIZES = {"tiny files": 64 * 1024, "small files": MIB, "medium files": 100 * MIB, "large files": GIB}
AGES = {"used within a month": 30, "used within a year": 365, "used within three years": 3 * 365}


def common_types(files: DataFrame, most: int = 12) -> list[str]:
    """The types that most files have; all others are described as one."""
    kinds = files.groupBy(_type().alias("type")).agg(F.count(F.lit(1)).alias("n"))
    return sorted(r["type"] for r in kinds.orderBy(F.desc("n"), "type").limit(most).collect())


def _type() -> Column:
    return F.lower(F.coalesce("extension", F.lit("")))


def _bands(value: Column, limits: dict[str, int], beyond: str) -> dict[str, Column]:
    """Which band a value lies in: below each limit in turn, or beyond all."""
    band, out = F.lit(beyond), {}
    for name, limit in reversed(limits.items()):
        band = F.when(value < limit, name).otherwise(band)
    for name in [*limits, beyond]:
        out[name] = band == name
    return out


def owner_mixes(files: DataFrame, types: list[str], as_of: int) -> tuple[DataFrame, list[str]]:
    """``uid, n_files, bytes, mix`` of every owner, and what each number of ``mix`` stands for.

    The numbers are square roots of shares of files, so that a difference counts
    alike whether a share is small or large.
    """
    age = F.coalesce(age_days("st_atime", as_of), age_days("st_mtime", as_of))
    kinds = {f"{t or 'no'} type": _type() == t for t in types} | {"other types": ~_type().isin(types)}
    marks = kinds | _bands(F.col("st_size"), SIZES, "huge files") | _bands(age, AGES, "unused for over three years")
    counts = [F.count_if(F.coalesce(m, F.lit(False))).alias(f"m{i}") for i, m in enumerate(marks.values())]
    owners = files.groupBy("uid").agg(F.count(F.lit(1)).alias("n_files"), F.sum("st_size").cast("bigint").alias("bytes"), *counts)
    everyone = Window.partitionBy(F.lit(0))  # one row for each account
    usual = lambda i: F.sum(f"m{i}").over(everyone) / F.sum("n_files").over(everyone)
    mix = F.array(*(F.sqrt((F.col(f"m{i}") + STEADY_FILES * usual(i)) / (F.col("n_files") + STEADY_FILES)) for i in range(len(marks))))
    return owners.select("uid", "n_files", "bytes", mix.alias("mix")), list(marks)


def owner_usage_clusters(files: DataFrame, users: DataFrame, as_of: int, most_groups: int = 8, seed: int = 1) -> DataFrame:
    """``uid, user, profile, n_owners, n_files, bytes, stands_out, silhouette`` for every owner of ``files``.

    ``files`` are the current files.  Owners are grouped by k-means for every
    number of groups up to ``most_groups``; the number with the best mean
    ``silhouette`` stays.  ``profile`` counts from 1, the one with most owners
    first.  ``stands_out`` is what its owners have more of than others.  Fewer
    than three owners, or owners who are all alike, are one profile without a
    silhouette.  Equal input gives equal groups.
    """
    spark = files.sparkSession
    mixes, names = owner_mixes(files, common_types(files), as_of)
    path = scratch_path(spark, "owners")
    # One row for each account fits a single file, whose fixed order keeps the groups the same in every run.
    mixes.repartition(1).sortWithinPartitions("uid").write.parquet(path)
    owners = spark.read.parquet(path).withColumn("features", array_to_vector("mix"))
    different = owners.select("mix").distinct().count()
    best: tuple[float, KMeansModel] | None = None
    for k in range(2, min(most_groups, different - 1) + 1):
        model = KMeans(k=k, seed=seed, maxIter=50).fit(owners)
        if len(model.clusterCenters()) > 1:
            found = ClusteringEvaluator().evaluate(model.transform(owners))
            if best is None or found > best[0] + 1e-9:
                best = found, model
    grouped = best[1].transform(owners) if best else owners.withColumn("prediction", F.lit(0))
    group, everyone = Window.partitionBy("prediction"), Window.partitionBy(F.lit(0))
    more = lambda i: F.avg(F.col("mix")[i]).over(group) - F.avg(F.col("mix")[i]).over(everyone)
    excess = F.array_max(F.array(*(F.struct(more(i).alias("more"), F.lit(n).alias("name")) for i, n in enumerate(names))))
    sized = grouped.withColumns({"n_owners": F.count(F.lit(1)).over(group), "first": F.min("uid").over(group), "excess": excess})
    by_size = Window.partitionBy(F.lit(0)).orderBy(F.desc("n_owners"), "first")
    numbered = sized.withColumn("profile", F.dense_rank().over(by_size))
    return attach_name(numbered, users, "uid", "user").select(
        "uid", "user", "profile", "n_owners", "n_files", "bytes",
        F.when(F.lit(best is not None), F.col("excess.name")).alias("stands_out"), F.lit(best[0] if best else None).cast("double").alias("silhouette"),
    )
