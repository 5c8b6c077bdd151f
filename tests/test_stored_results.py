"""What the jobs leave in storage: imports that stop, tables that exist, and CSV reports."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fsledger.operators.folders import folder_table, write_folder_table, write_hotspots_csv
from fsledger.plans.commands import write_duplicates_csv
from fsledger.plans.imports import import_inventory, resumable_import
from fsledger.schema import SOURCED_INVENTORY


def inventory(spark, rows):
    """Directories of 5 GiB each, as (path, source file)."""
    return spark.createDataFrame(
        [(i, 0, 1, path, None, 1, 1, 0, 1, 8, 1, "0040755", 7, 7, 7, 2, 5 << 30, name) for i, (path, name) in enumerate(rows)],
        SOURCED_INVENTORY,
    )


def test_stopped_import_goes_on_where_it_was(spark, tmp_path):
    files = spark.createDataFrame(
        [(f"{n}.csv", dt.datetime(2026, 1, n), "typed") for n in (1, 2, 3)],
        "file_name string, written_at timestamp, delivered_as string")
    inv = inventory(spark, [("/a", "1.csv"), ("/a", "1.csv"), ("/b", "2.csv"), ("/c", "3.csv")])
    stops = inv.withColumn("path", F.when(F.col("source_file") == "2.csv", F.raise_error(F.lit("stop"))).otherwise(F.col("path")))
    dst = str(tmp_path / "table")
    with pytest.raises(PySparkException):
        resumable_import(stops, files, dst, files_per_commit=1).collect()
    assert [r.file_name for r in spark.read.parquet(f"{dst}/commits").collect()] == ["1.csv"]
    # The committed file isn't read again: its rows are missing from the second run's input.
    rows = resumable_import(inv.where("source_file <> '1.csv'"), files, dst, files_per_commit=1).collect()
    assert sorted((r.path, r.source_file) for r in rows) == [("/a", "1.csv"), ("/a", "1.csv"), ("/b", "2.csv"), ("/c", "3.csv")]


def test_imports_keep_earlier_rows(spark, tmp_path):
    dst = str(tmp_path / "staging")
    import_inventory(inventory(spark, [("/a", "1.csv")]), dst)
    later = import_inventory(inventory(spark, [("/b", "2.csv")]), dst)
    assert [r.path for r in later.collect()] == ["/b"]
    assert {r.path for r in spark.read.parquet(dst).collect()} == {"/a", "/b"}


def test_folder_table_is_not_overwritten(spark, tmp_path):
    dst = str(tmp_path / "folders")
    table = folder_table(inventory(spark, [("/a", "1.csv")]))
    write_folder_table(table, dst)
    with pytest.raises(PySparkException):
        write_folder_table(table, dst)


def read_parts(folder):
    text = "".join(p.read_bytes().decode() for p in sorted(folder.glob("part-*")))
    return list(csv.reader(text.splitlines(keepends=True)))


def test_duplicates_csv_reads_back(spark, tmp_path):
    odd = '/x "1",\n\\'
    groups = spark.createDataFrame(
        [("b", 1, 9, 3, ["/p", "/q", "/r"]), ("a\n,", 1, 9, 4, [odd, "/b", "/c", "/d"])],
        "filename string, modified bigint, bytesize bigint, no bigint, duplicates array<string>")
    write_duplicates_csv(groups, str(tmp_path / "report"))
    rows = read_parts(tmp_path / "report")
    assert rows[0] == ["filename", "modified", "bytesize", "no", "duplicates"]
    assert [r[:4] for r in rows[1:]] == [["a\n,", "1", "9", "4"], ["b", "1", "9", "3"]]


def test_hotspots_csv_lists_the_largest_first(spark, tmp_path):
    report = spark.createDataFrame(
        [("/s", "u", "g", 1, 1, 2, 10, 0, 0, 0), ("/l, x", "u", "g", 1, 1, 2, 99, 0, 0, 0)],
        "folder string, user string, group string, days_acc bigint, days_mod bigint, pw_fcount bigint, "
        "pw_dirsum bigint, TiB bigint, GiB bigint, MiBAvg bigint")
    write_hotspots_csv(report, str(tmp_path / "report"))
    rows = read_parts(tmp_path / "report")
    assert rows[0][0].lower() == "folder" and [r[0] for r in rows[1:]] == ["/l, x", "/s"]
