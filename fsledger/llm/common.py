"""Helpers shared by the corpus operators: tables, stored steps, text columns."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fsledger.workspace import scratch_path

#: What separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SPACES_PATTERN = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    Later steps then read a file of known size instead of repeating the work,
    also after executors were lost.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def mounted_path(uri: str) -> str:
    """The path of a shared folder that every machine has mounted.

    Python code on the executors opens files there by itself, so a store
    without a mount (``hdfs:``, ``s3a:``) is refused.
    """
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{uri} isn't a mounted folder; set spark.checkpoint.dir to one that all machines mount")
    return unquote(parts.path) if parts.scheme else uri


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES_PATTERN))


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id's text modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor
