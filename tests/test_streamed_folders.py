"""The current folders kept by a stream, with crawls that arrive in any order and entries that change."""

from __future__ import annotations

import datetime as dt

from fsledger.operators.history import current_folders, folders_from_latest
from fsledger.schema import SOURCED_INVENTORY
from fsledger.streaming import inventory as streams
from fsledger.streaming.upserts import compact_upserts, read_upserts, start_upserts


def test_log_holds_folders_only(spark, tmp_path):
    """Each entry's number of entries (-1 for a file) in the first to third crawl and an unlisted one; None where it isn't found."""
    entries = {"/kept": (2, 3, 4, 1), "/emptied": (2, 0, 0, None), "/filled": (0, 0, 5, None), "/file": (-1, -1, -1, -1),
               "/now-file": (3, -1, -1, 2), "/now-folder": (-1, -1, 1, None), "/empty": (0, 0, 0, 0), None: (1, None, 2, None)}
    names = ["1.csv", "2.csv", "3.csv", "unlisted.csv"]
    rows = {name: [(i, 0, 1, path, None, 1, 1, 0, 1, 8, 1, None, None, 7, 7, counts[k], 5, name)
                   for i, (path, counts) in enumerate(entries.items()) if counts[k] is not None] for k, name in enumerate(names)}
    listing = spark.createDataFrame([(f"{n}.csv", dt.datetime(2026, 1, n)) for n in (1, 2, 3)], "file_name string, written_at timestamp")
    drop, log, key = f"{tmp_path}/drop", f"{tmp_path}/log", streams.LATEST_ENTRY_KEY
    for name in ["2.csv", "1.csv", "unlisted.csv", "3.csv"]:
        spark.createDataFrame(rows[name] * 2, SOURCED_INVENTORY).write.mode("append").parquet(drop)
        updates = streams.latest_entry_updates(streams.inventory_stream(spark, drop), listing)
        start_upserts(streams.folder_entry_updates(updates), log, f"{tmp_path}/checkpoint").awaitTermination()
        latest = read_upserts(spark, log, key)
        expected = current_folders(spark.read.schema(SOURCED_INVENTORY).parquet(drop), listing)
        assert sorted(folders_from_latest(latest).collect(), key=str) == sorted(expected.collect(), key=str)
        compact_upserts(spark, log, key)
    assert {r.path for r in latest.collect()} == {"/kept", "/emptied", "/filled", "/now-file", "/now-folder", None}
