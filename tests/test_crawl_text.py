"""Crawl text in hand-written cases: odd records, files split among tasks, and lines that arrive in parts.

All records here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from fsledger.plans.commands import drop_folder_listing, scan_drop_folder
from fsledger.schema import CRAWLER_HEADER
from fsledger.streaming.crawl_text import ingested_rows, start_crawl_text_ingest

LINES = "file_name string, line_no bigint, text string"


def record(path: str, inode: object = 1, atime: object = 7) -> str:
    escaped = path.replace('"', '""')
    return f'{inode},0,1,"{escaped}","",10,10,5,1,8,1,"0100644",{atime},7,7,-1,0'


def numbered(text: str, name: str = "a.csv") -> list[tuple]:
    return [(name, i, line) for i, line in enumerate(text.split("\n"), 1)]


def reasons(df) -> dict:
    return {r.line_no: r.reason for r in df.collect()}


def test_folder_is_read_in_parts_with_names_as_they_are(spark, tmp_path):
    paths = [f"/dir {i}\nline, \"{i}\"\\ " for i in range(200)]
    body = "\n".join([CRAWLER_HEADER, *(record(p) for p in paths)]) + "\n"
    for name in ("a+b.csv", "p%20q.csv", "_partial.csv", "upper.CSV", "notes.txt"):
        (tmp_path / name).write_text(body, encoding="utf-8")
    (tmp_path / "empty.csv").write_text(CRAWLER_HEADER + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    try:
        rows = scan_drop_folder(spark, str(tmp_path)).select("source_file", "path").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, rows)) == sorted((n, p) for n in ("a+b.csv", "p%20q.csv") for p in paths)
    read = drop_folder_listing(spark, str(tmp_path)).where("delivered_as = 'typed'")
    assert {r.file_name for r in read.collect()} == {"a+b.csv", "p%20q.csv", "empty.csv"}
    with pytest.raises(AnalysisException):
        scan_drop_folder(spark, str(tmp_path / "missing"))
