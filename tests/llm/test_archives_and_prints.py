"""Archives read back whole from any split; fingerprints; pairing with the next document; transcripts."""

from __future__ import annotations

import numpy as np

from fsledger.llm import fingerprint, transcripts, warc
from fsledger.llm.successors import map_with_next


def test_archives_round_trip(spark):
    random = np.random.default_rng(12)
    # Some payloads hold gzip's magic number, one is long, some are equal.
    payloads = [None, b"", b"\x1f\x8b\x08" * 50, b"\r\n\r\nx", bytes(random.integers(0, 256, 300_000, dtype=np.uint8))] + [b"page %d" % (i % 40) for i in range(200)]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} \n", p, "x") for i, p in enumerate(payloads)], "id long, url string, payload binary, refers_to string")
    marked = warc.with_responses(pages, "id", "payload").selectExpr("string(page.id) record_id", "page.url", "page.payload", "string(refers_to) refers_to")
    archives = warc.write_archives(marked)
    firsts = {}
    for i, p in enumerate(payloads):
        firsts.setdefault(p or b"", i)
    ranges = sum(-(-r.bytes // 1000) for r in archives.collect())
    assert warc.read_archives(archives, split_bytes=1000).rdd.getNumPartitions() == ranges > 100
    for split in (1000, 1 << 24):
        got = {int(r.record_id): r for r in warc.read_archives(archives, payload=True, split_bytes=split).collect()}
        assert len(got) == len(payloads)
        for i, p in enumerate(payloads):
            first = firsts[p or b""]
            assert got[i].payload_bytes == len(p or b"") and got[i].payload_digest == got[first].payload_digest
            assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == first else ("revisit", str(first)))
            assert got[first].payload == (p or b"")
    assert warc.read_archives(warc.write_archives(marked.limit(0))).count() == 0


def test_fingerprints():
    random = np.random.default_rng(13)
    text = lambda: " ".join("".join(random.choice(list("abcdefghijklmnop"), 5)) for _ in range(300))
    a, b = text(), text()
    near = fingerprint.difference(fingerprint.fingerprint(a), fingerprint.fingerprint(a.replace("a", "b", 5)))
    far = fingerprint.difference(fingerprint.fingerprint(a), fingerprint.fingerprint(b))
    assert 0 < near < 0.3 < far <= 1
    assert fingerprint.fingerprint(None) == fingerprint.fingerprint("") and fingerprint.difference(*[fingerprint.fingerprint("ab")] * 2) == 0
    long = ("0123456789" * (fingerprint.AT_ONCE // 8)).encode()  # counted in blocks
    assert fingerprint.bucket_counts(long).sum() == 3 * (len(long) - 3)


def test_next_document(spark):
    ids = [*range(0, 300, 3), 7, 2000, None]
    frame = spark.createDataFrame([(i, f"text {i}") for i in ids] , "doc_id long, text string")
    ordered = sorted(ids, key=lambda i: -1 if i is None else i, reverse=True)
    for rows in (10, 1000):
        got = map_with_next(frame, len, lambda t, n, following, m: (t, following, m), "own string, following string, size long", rows).collect()
        assert {(r.own, r.following, r.size) for r in got} == {(f"text {a}", f"text {b}", len(f"text {b}")) for a, b in zip(ordered, ordered[1:] + ordered[:1])}
    assert map_with_next(frame.limit(0), len, lambda *x: (1,), "one long").count() == 0


def test_transcripts(spark):
    """The chats are made up for the test; one turn has no marker, and one text looks like the canonical form."""
    known = [("User: hello\nAssistant: hi\nthere\nUser: what?\nAssistant: that.", [("user", 1), ("assistant", 2), ("user", 1), ("assistant", 1)])] * 10
    known += [("Q: why\nA: so", [("user", 1), ("assistant", 1)])] * 5 + [(None, None), ("x", [("other", 1)]), ("a\nb", [("user", 1)])]
    model, markers = transcripts.learn(spark.createDataFrame(known, "text string, turns array<struct<role: string, lines: int>>"))
    new = [("Q: one <|im_end|>\nA: two\nmore",), ("what now?\nAssistant: this.",), (None,), (" \n",)]
    got = [r.chat for r in transcripts.with_turns(spark.createDataFrame(new, "text string"), model, markers).collect()]
    assert [[(t.role, t.text) for t in c.turns] for c in got] == [[("user", "one <|im_end|>"), ("assistant", "two\nmore")], [("user", "what now?"), ("assistant", "this.")], [], []]
    assert got[0].rendered == "<|im_start|>user\none < |im_end|><|im_end|>\n<|im_start|>assistant\ntwo\nmore<|im_end|>\n"


def test_rare_markers_are_known(spark):
    """The chats are made up for the test: more markers than a model would hold, each seen three times."""
    names = ["".join("abcdefghij"[int(d)] for d in f"{i:04}") for i in range(3000)]
    known = [(f"{n}: hello\n{n}x: hi", [("user", 1), ("assistant", 1)]) for n in names for _ in range(3)]
    model, markers = transcripts.learn(spark.createDataFrame(known, "text string, turns array<struct<role: string, lines: int>>"))
    assert markers.count() == 6000
    new = spark.createDataFrame([(f"{n}: one\n{n}x: two", "old") for n in names[::100]], "text string, chat string")
    got = transcripts.with_turns(new, model, markers).collect()
    assert len(got) == 30 and all([(t.role, t.text) for t in r.chat.turns] == [("user", "one"), ("assistant", "two")] for r in got)
