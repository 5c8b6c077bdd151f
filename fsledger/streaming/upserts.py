"""An append-only upsert log as the exactly-once sink of streaming aggregates.

Each micro-batch's changed rows are written to ``{log}/epoch=N`` with an
overwrite of that one folder.  A batch that is replayed after a failure
carries the same epoch id and the same rows, so rewriting its folder is
idempotent; together with the query's checkpoint this gives exactly-once
output.  The current table is the row of the latest epoch for every key,
resolved with one grouped aggregate, so readers never see partial upserts.

A long log can be compacted while the stream goes on: the current rows of all
finished epochs are written beside it as a base, and reading starts from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def epoch_writer(log_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own epoch folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/epoch={int(epoch_id)}")

    return write


def start_upserts(
    stream: DataFrame,
    log_path: str,
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start writing ``stream``'s changed rows to the upsert log at ``log_path``."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(log_path))
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_upserts(spark: SparkSession, log_path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current table of an upsert log: per key, the row of its latest epoch."""
    return _current(_epochs(spark, log_path, schema), keys).drop("epoch")


def compact_upserts(spark: SparkSession, log_path: str, keys: Sequence[str], schema: str | None = None) -> int | None:
    """Writes a new base of the log and returns the last epoch in it; none if there is nothing new.

    The latest epoch stays out, as it may still be written or repeated after a
    failure.  Readers find the base once it is complete.  Nothing is removed: the
    folders of epochs up to the returned one are no longer read, and can go when
    no reader that started before is left.
    """
    rows = _epochs(spark, log_path, schema)
    done = _last_base(spark, log_path)
    last = rows.agg(F.max("epoch")).first()[0]
    if last is None:
        return None
    finished = rows.where(F.col("epoch") < last)
    through = finished.agg(F.max("epoch")).first()[0]
    if through is None or (done and through <= done["through"]):
        return None
    path = f"{log_path.rstrip('/')}-base-{uuid.uuid4().hex}"
    _current(finished, keys).write.parquet(path)
    spark.createDataFrame([(int(through), path)], BASES).coalesce(1).write.mode("append").parquet(_bases_path(log_path))
    return int(through)


BASES = "through bigint, path string"


def _bases_path(log_path: str) -> str:
    return f"{log_path.rstrip('/')}-bases"


def _last_base(spark: SparkSession, log_path: str) -> Row | None:
    try:
        return spark.read.schema(BASES).parquet(_bases_path(log_path)).orderBy(F.desc("through")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _epochs(spark: SparkSession, log_path: str, schema: str | None) -> DataFrame:
    """The rows of the last base and of all later epochs, with their ``epoch``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", epoch bigint")
    log = reader.parquet(log_path)
    base = _last_base(spark, log_path)
    return log.where(F.col("epoch") > base["through"]).unionByName(spark.read.parquet(base["path"])) if base else log


def _current(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "epoch")]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("epoch", *values)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [*values, "epoch"]])
