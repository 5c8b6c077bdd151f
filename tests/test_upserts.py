"""Reading an upsert log before, between and after compactions."""

from __future__ import annotations

from fsledger.streaming.upserts import compact_upserts, epoch_writer, read_upserts


def test_compaction_between_epochs(spark, tmp_path):
    log = f"{tmp_path}/log"
    write = epoch_writer(log)
    batches = [[("a", 1), ("b", 1)], [("b", 2), ("c", None)], [("a", 3)], [("d", 4), ("b", 4)], [("c", 5)]]
    expected, compacted = {}, []
    for epoch, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "k string, v int")
        write(batch, epoch)
        if epoch == 3:
            write(batch, epoch)  # repeated after a failure
        expected |= dict(rows)
        assert {r.k: r.v for r in read_upserts(spark, log, ["k"]).collect()} == expected
        if epoch != 1:
            compacted.append(compact_upserts(spark, log, ["k"]))
            assert {tuple(r) for r in read_upserts(spark, log, ["k"]).collect()} == set(expected.items())
    assert compacted == [None, 1, 2, 3]
    assert compact_upserts(spark, log, ["k"]) is None
