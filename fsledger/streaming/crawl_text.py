"""Streaming parse of crawl CSV lines that arrive in micro-batches.

Lines of one file arrive in line order, files interleaved, and a record may
span lines of different batches.  Each micro-batch is parsed by the batch
parser, together with the records that the batch before it left open, and is
stored whole in its own ``epoch=N`` folder: valid records, invalid ones, and
those still open.  So nothing but the open records is carried over, for as long
as their files take to go on, and after any batch the stored rows equal those
of a batch parse of all lines so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fsledger.sources.crawl_text import (
    RECORD_COLUMNS,
    form_records,
    physical_lines,
    read_parsed,
    rejected_records,
    store_parsed,
    typed_rows,
)


def start_crawl_text_ingest(
    lines: DataFrame, dst: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start parsing a stream of ``file_name, line_no, text`` lines into ``dst``.

    A batch replayed after a failure finds the same open records and rewrites
    its own folder, so a restart from the checkpoint neither loses nor repeats
    a record.
    """
    dst = dst.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        arrived = physical_lines(batch)
        if epoch_id > 0:
            before = read_parsed(batch.sparkSession, f"{dst}/epoch={epoch_id - 1}")
            arrived = arrived.unionByName(before.where(F.col("outcome") == "open").select(*RECORD_COLUMNS))
        store_parsed(form_records(arrived), f"{dst}/epoch={epoch_id}", mode="overwrite")

    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ingested_rows(spark: SparkSession, src: str) -> DataFrame:
    """The typed inventory rows that an ingest has stored in ``src``."""
    return typed_rows(read_parsed(spark, src, ", epoch bigint"))


def ingest_quarantine(spark: SparkSession, src: str) -> DataFrame:
    """The records that an ingest could not parse, with their text and reason.

    A record whose quotes are still open after the last batch is among them,
    until later lines of its file complete it.
    """
    stored = read_parsed(spark, src, ", epoch bigint")
    # A batch that follows open records always stores rows, so the last epoch with rows is current.
    last = stored.select(F.max("epoch")).scalar()
    return rejected_records(stored.where((F.col("outcome") != "open") | (F.col("epoch") == last)))
