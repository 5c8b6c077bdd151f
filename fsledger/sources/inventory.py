"""Readers for stored inventory tables and saved duplicates reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fsledger.functions.columns import null_extension_as_empty, strip_replacement_chars
from fsledger.schema import (
    DUPLICATES_REPORT,
    HEADER_ALIASES,
    INVENTORY_FIELDS,
)
from fsledger.sources.crawl_files import bare_name, read_crawl_lines
from fsledger.sources.crawl_text import crawl_records


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def conform_inventory(df: DataFrame, keep_source: bool = False) -> DataFrame:
    """Coerce a table to the 17 typed inventory columns.

    Columns are found by any accepted header spelling (case-insensitive), cast
    to the inventory types, and absent ones become null.  A null extension
    becomes ``""``.  With ``keep_source`` the ``source_file`` column is kept
    (null when the input has none).
    """
    by_alias: dict[str, str] = {}
    for c in df.columns:
        target = HEADER_ALIASES.get(c.strip().strip('"').lower())
        if target is not None and target not in by_alias:
            by_alias[target] = c
    cols = []
    for name, dtype in INVENTORY_FIELDS:
        src = by_alias.get(name)
        value = F.col(f"`{src}`").cast(dtype) if src is not None else F.lit(None).cast(dtype)
        if name == "extension":
            value = null_extension_as_empty(value)
        cols.append(value.alias(name))
    if keep_source:
        src = F.col("source_file") if "source_file" in df.columns else F.lit(None).cast("string")
        cols.append(src.alias("source_file"))
    return df.select(*cols)


def scan_lenient(inv: DataFrame) -> DataFrame:
    """Drop the U+FFFD marks of undecodable bytes from path, extension and mode.

    Every row is kept, repeats included; nothing else changes, so accents,
    case, white space and decomposed characters stay as they are.
    """
    out = inv
    for c in ("path", "extension", "st_mode"):
        out = out.withColumn(c, strip_replacement_chars(c))
    return out.withColumn("extension", null_extension_as_empty("extension"))


def write_inventory_csv(inv: DataFrame, dst: str, mode: str = "errorifexists") -> None:
    """Write inventory rows as UTF-8 CSV with a header and RFC 4180 quoting."""
    (
        inv.select(*[c for c, _ in INVENTORY_FIELDS])
        .write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(dst)
    )


def scan_duplicates_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved duplicates report ``*.csv``, or those of a folder.

    Columns ``filename, modified, bytesize, no, duplicates``; the path list
    stays text (see :func:`fsledger.functions.parse_path_list`).  Adds
    ``report_file``, the name of each row's file.  Several tasks share a large
    report.  A malformed record is an error.
    """
    records = crawl_records(read_crawl_lines(spark, path)).where("line_no > 1 and text not in ('', '\\r')")
    # An empty field in quotes is an empty text, and only one without quotes is null.
    options = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST", "nullValue": "\0"}
    report = F.from_csv(F.regexp_replace("text", r"\r\z", ""), DUPLICATES_REPORT.simpleString(), options)
    return records.select(report.alias("report"), bare_name(F.col("file_name")).alias("report_file")).select("report.*", "report_file")
