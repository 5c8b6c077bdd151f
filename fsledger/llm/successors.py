"""Pairs every document with the next one by id, without a global sort in one task.

Ids are cut into ranges of about equal row counts.  A range's documents stand
together and in order; its last one needs the first of the range that follows,
which is therefore sent to both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a range, and ranges in a task, about.
RANGE_ROWS = 2000
TASK_RANGES = 5
MOST_RANGES = 100_000


def with_ranges(documents: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``doc_id``, ``text``, the row's ``range`` and whether it is there as the one ``ahead``.

    Ranges descend with the ids, null last; the highest id follows the lowest.
    """
    rows = documents.select("doc_id", "text")
    ranges = min(MOST_RANGES, 1 + rows.count() // range_rows)
    borders = rows.agg(F.percentile_approx(F.col("doc_id").cast("double"), [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    splits = [-float("inf"), *sorted(set(borders) or {0.0}), float("inf")]
    place = Bucketizer(splits=splits, inputCol="place", outputCol="bucket")
    placed = place.transform(rows.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf")))))
    ranged = placed.select("doc_id", "text", (-F.col("bucket")).cast("int").alias("range"))
    # One row for each range: its first id, and the range before it.
    firsts = ranged.groupBy("range").agg(F.max("doc_id").alias("first_id"))
    everywhere = Window.orderBy("range")
    before = firsts.select(
        F.col("range").alias("of_range"), "first_id",
        F.coalesce(F.lag("range").over(everywhere), F.max("range").over(everywhere.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"),
    )
    joined = ranged.join(F.broadcast(before), F.col("range") == F.col("of_range"))  # at most MOST_RANGES rows
    own, ahead = F.struct("range", F.lit(False).alias("ahead")), F.struct(F.col("before").alias("range"), F.lit(True).alias("ahead"))
    twice = F.when(F.col("doc_id").eqNullSafe(F.col("first_id")), F.array(own, ahead)).otherwise(F.array(own))
    return joined.select("doc_id", "text", F.explode(twice).alias("at")).select("at.range", "at.ahead", "doc_id", "text")


def map_with_next(
    documents: DataFrame, prepare: Callable[[str], object], combine: Callable[[str, object, str, object], tuple], schema: str, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """``doc_id`` and ``combine(text, prepared, next text, next prepared)`` for every row.

    ``prepare`` runs once for each text.  Null texts count as empty.  A table of
    one row is its own successor; rows with one id follow each other by their
    texts' hash.  ``schema`` names what ``combine`` returns.
    """
    tasks = 1 + documents.count() // (range_rows * TASK_RANGES)
    ordered = with_ranges(documents, range_rows).repartition(tasks, "range").sortWithinPartitions("range", "ahead", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    id_type = dict(documents.select("doc_id").dtypes)["doc_id"]
    whole = f"doc_id {id_type}, {schema}"
    arrow_schema = _arrow_schema(documents, whole)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None  # range, id, text, prepared
        for batch in batches:
            out = []
            for of, ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if ahead and last is None:  # only the first of those ahead is needed
                    continue
                text = text or ""
                prepared = prepare(text)
                if last is not None:
                    out.append((last[1], *combine(*last[2:], text, prepared)))
                last = None if ahead else (of, doc_id, text, prepared)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], f.type) for i, f in enumerate(arrow_schema)], schema=arrow_schema)

    return ordered.mapInArrow(pair, whole)


def _arrow_schema(documents: DataFrame, schema: str) -> pa.Schema:
    return documents.sparkSession.createDataFrame([], schema).toArrow().schema
