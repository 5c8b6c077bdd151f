"""An interpolated modified Kneser-Ney model of word pairs, for scoring whole corpora.

Spark counts the pairs and, from the distinct pairs, what each word follows and
leads to.  The counts lie in files of sorted hashes in the shared folder, one
file for each range of hashes.  Workers map the files they ask into memory, so
a model may be far larger than a worker.

Pairs are dealt by their first word's hash, which keeps what is known of a word
together.  Frequent words are the exception: their pairs are dealt one by one.
Which words count as frequent is a matter of balance only, not of results.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fsledger.llm.common import mounted_path, stored, words
from fsledger.workspace import scratch_path

SEED = 5
BEGIN, END = (np.uint64(xxh64_intdigest(b" " + name, SEED)) for name in (b"begin", b"end"))
RANGE_BITS = 24  # the top bits of a hash, which decide where it is kept
LOW = np.uint64((1 << (64 - RANGE_BITS)) - 1)
#: Tokens that a task counts before it hands on what it has.
TOKENS_AT_ONCE = 1_500_000
#: Characters of text that are scored at once.
CHARACTERS_AT_ONCE = 2_000_000
#: Bytes of text for each range of hashes, about.
RANGE_BYTES = 1 << 24
FREQUENT_SHARE = 0.001

#: What is known of a word: how often it occurs and after how many different
#: words; then, of the pairs it begins: all, and different ones seen once, twice, more often.
WORD_FIELDS = ("count", "before", "pairs", "once", "twice", "more")
PART_SCHEMA = "range int, rows long, data binary, path string, numbers array<long>"


def hashed_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words, small in ASCII, between those of its begin and end."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    out = np.empty(len(found) + 2, np.uint64)
    out[0], out[-1] = BEGIN, END
    out[1:-1] = np.fromiter(map(xxh64_intdigest, found, repeat(SEED)), np.uint64, len(found))
    return out


def pair_hash(first: np.ndarray, second: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """A pair's hash; its top bits are those of the first word, unless that is frequent."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.where(np.isin(first, frequent), mixed, (first & ~LOW) | (mixed & LOW))


def range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(64 - RANGE_BITS)) * np.uint64(ranges) >> np.uint64(RANGE_BITS)).astype(np.int64)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, a place of each in ``keys``, and the rows of ``values`` added up by key."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    sums = np.add.reduceat(values[:, order], starts, axis=1) if len(starts) else values[:, :0]
    return ordered[starts], order[starts], sums


def squeezed(columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed byte by byte: most of their upper bytes are alike."""
    return pa.compress(np.ascontiguousarray(columns.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def unsqueezed(parts: pa.Table, columns: int) -> np.ndarray:
    """The columns of all rows' ``data``, one part after the other."""
    out = [np.zeros((columns, 0), np.uint64)]
    for rows, data in zip(parts["rows"].to_pylist(), parts["data"].to_pylist()):
        raw = np.frombuffer(pa.decompress(data, 8 * columns * rows, "zstd"), np.uint8)
        out.append(np.ascontiguousarray(raw.reshape(8, -1).T).view(np.uint64).reshape(columns, rows))
    return np.concatenate(out, axis=1)


def dealt(hashes: np.ndarray, columns: np.ndarray, ranges: int) -> Iterator[dict]:
    """The columns in parts by the range of their hashes, which are sorted."""
    places = range_of(hashes, ranges)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    for at, end in zip(starts, [*starts[1:], len(places)]):
        yield {"range": int(places[at]), "rows": int(end - at), "data": squeezed(np.ascontiguousarray(columns[:, at:end]))}


def kept(folder: str, of_range: int, hashes: np.ndarray, columns: np.ndarray, counts: list[int]) -> dict:
    """Writes sorted hashes and their columns to a new file, each column in the smallest type that holds it."""
    small = [c.astype(np.min_scalar_type(int(c.max(initial=0)))) for c in columns]
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, uuid.uuid4().hex)
    with open(path, "wb") as file:
        for column in (hashes, *small):
            file.write(column.tobytes())
    return {"range": -1, "rows": len(hashes), "path": path, "numbers": [of_range, *(c.dtype.itemsize for c in small), *counts]}


def count_of_counts(counts: np.ndarray) -> list[int]:
    """How many are 1, 2, 3, 4, and 3 or more."""
    return [*(int((counts == k).sum()) for k in (1, 2, 3, 4)), int((counts > 2).sum())]


def counted_pairs(documents: DataFrame, text: str, ranges: int, frequent: np.ndarray) -> DataFrame:
    """Pairs of words with their counts, in parts by range, added up within tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            within = np.flatnonzero(tokens[:-1] != END)
            first, second = tokens[within], tokens[within + 1]
            hashes, places, counts = summed(pair_hash(first, second, frequent), np.ones((1, len(first)), np.uint64))
            held.clear()
            return pa.RecordBatch.from_pylist(list(dealt(hashes, np.stack([first[places], second[places], counts[0]]), ranges)), PARTS)

        for batch in batches:
            for value in batch.column(0):
                held.append(hashed_words(value.as_py()))
                size += len(held[-1])
                if size >= TOKENS_AT_ONCE:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    return documents.select(F.col(text).cast("string")).mapInArrow(count, PART_SCHEMA)


PARTS = pa.schema([("range", pa.int32()), ("rows", pa.int64()), ("data", pa.binary()), ("path", pa.string()), ("numbers", pa.list_(pa.int64()))])


def store_pairs(folder: str, ranges: int, frequent: np.ndarray):
    """For one range: writes its pairs, and hands on what they say of each word."""

    def store(parts: pa.Table) -> pa.Table:
        first, second, count = unsqueezed(parts, 3)
        hashes, places, (counts,) = summed(pair_hash(first, second, frequent), count[None])
        # Pairs are many and words few: each side is summed by word before the two are joined.
        after_words, _, after = summed(second[places], np.stack([counts, np.ones_like(counts)]))
        begun_words, _, begun = summed(first[places], np.stack([counts, *(few.astype(np.uint64) for few in (counts == 1, counts == 2, counts > 2))]))
        both = np.zeros((len(WORD_FIELDS), len(after_words) + len(begun_words)), np.uint64)
        both[:2, : len(after_words)], both[2:, len(after_words) :] = after, begun
        words_, _, known = summed(np.concatenate([after_words, begun_words]), both)
        rows = [kept(folder, parts["range"][0].as_py(), hashes, counts[None], count_of_counts(counts))]
        return pa.Table.from_pylist(rows + list(dealt(words_, np.concatenate([words_[None], known]), ranges)), PARTS)

    return store


def store_words(folder: str):
    """For one range: writes what is known of its words; range -1 holds the files written before."""

    def store(parts: pa.Table) -> pa.Table:
        if parts["range"][0].as_py() < 0:
            return parts.cast(PARTS)
        known = unsqueezed(parts, 1 + len(WORD_FIELDS))
        words_, _, sums = summed(known[0], known[1:])
        count, before = sums[:2]
        counts = [int(count.sum()), int((count > 0).sum()), int(before.sum()), *count_of_counts(before)]
        return pa.Table.from_pylist([kept(folder, parts["range"][0].as_py(), words_, sums, counts)], PARTS)

    return store


class HashFile(NamedTuple):
    path: str
    rows: int
    widths: tuple[int, ...]


@dataclass
class HashTable:
    """Values by hash, in one file for each range."""

    ranges: int
    columns: int
    files: dict[int, HashFile] = field(default_factory=dict)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The columns' values for sorted hashes; 0 where a hash isn't there."""
        out = np.zeros((self.columns, len(hashes)))
        places = range_of(hashes, self.ranges)
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        for at, end in zip(starts, [*starts[1:], len(places)]):
            if file := self.files.get(int(places[at])):
                keys, values = mapped(file)
                found = np.minimum(np.searchsorted(keys, hashes[at:end]), len(keys) - 1)
                there = np.flatnonzero(keys[found] == hashes[at:end])
                for i, column in enumerate(values):
                    out[i, at + there] = column[found[there]]
        return out


@lru_cache(maxsize=4096)
def mapped(file: HashFile) -> tuple[np.ndarray, list[np.ndarray]]:
    raw, at, columns = np.memmap(file.path, np.uint8, "r"), 0, []
    for width in (8, *file.widths):
        columns.append(raw[at : at + width * file.rows].view(f"<u{width}"))
        at += width * file.rows
    return columns[0], columns[1:]


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more; half of each where the corpus is too small to tell."""
    if 0 in (n1, n2, n3, n4):
        return np.array([0, 0.5, 1.0, 1.5])
    share = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], 0.1, [0.9, 1.9, 2.9])])


@dataclass
class PairModel:
    """Everything for scoring but the counts themselves, which stay in their files."""

    pairs: HashTable
    words: HashTable
    frequent: np.ndarray
    tokens: int = 0
    distinct: int = 0
    pair_counts: np.ndarray = field(default_factory=lambda: np.zeros(5, np.int64))
    word_counts: np.ndarray = field(default_factory=lambda: np.zeros(5, np.int64))
    kinds: int = 0

    def score(self, texts: list[str | None]) -> np.ndarray:
        """By text: tokens, known tokens, base score, and the model's log10 probability."""
        tokens = [hashed_words(t) for t in texts]
        joined = np.concatenate(tokens)
        size = np.fromiter(map(len, tokens), np.int64, len(tokens)) - 1
        within = np.flatnonzero(joined[:-1] != END)
        distinct, places = np.unique(joined, return_inverse=True)
        known = self.words.find(distinct)
        hashes, pair = np.unique(pair_hash(joined[within], joined[within + 1], self.frequent), return_inverse=True)
        seen = self.pairs.find(hashes)[0][pair]
        first, second = places[within], places[within + 1]
        count, before = known[0][second], known[1][second]

        off = discounts(*self.word_counts[:4])
        left = off[1:] @ self.word_counts[[0, 1, 4]]
        alone = 1 / (self.distinct + 1)
        if self.kinds:
            alone = (np.maximum(before - off[np.minimum(before, 3).astype(int)], 0) + left * alone) / self.kinds
        off = discounts(*self.pair_counts[:4])
        begun, left = known[2], off[1:] @ known[3:]
        total = np.maximum(begun, 1)[first]
        after = (np.maximum(seen - off[np.minimum(seen, 3).astype(int)], 0) + left[first] * alone) / total
        chance = np.where(begun[first] > 0, after, alone)
        base = (count + 1) / (self.tokens + self.distinct + 1)
        starts = np.cumsum(size) - size
        return np.stack([size, np.add.reduceat(count > 0, starts, dtype=np.int64), *(np.add.reduceat(np.log10(p), starts) for p in (base, chance))])


def frequent_words(documents: DataFrame, text: str, share: float = FREQUENT_SHARE, sample: int = 2000) -> np.ndarray:
    """Hashes of at most 1 / ``share`` words that make up that share of a sample of about so many texts."""
    part = min(1.0, sample / max(1, documents.count()))
    chosen = documents.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < int(part * (1 << 30)))
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = stored(chosen.select(F.explode(words(small)).alias("word")).groupBy("word").agg(F.count("*").alias("many")), "frequent")
    least = share * (counts.agg(F.sum("many")).first()[0] or 0)
    return np.unique(np.array([BEGIN, *(np.uint64(xxh64_intdigest(r["word"].encode(), SEED)) for r in counts.where(F.col("many") > least).collect())]))


def learn(documents: DataFrame, text: str = "text", range_bytes: int = RANGE_BYTES) -> PairModel:
    """Counts all of ``documents``; null texts count as empty ones."""
    spark = documents.sparkSession
    frequent = frequent_words(documents, text)
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = min(1 << RANGE_BITS, 1 + size // range_bytes)
    folder = mounted_path(scratch_path(spark, "word-pairs"))
    by_pair = counted_pairs(documents, text, ranges, frequent).groupBy("range").applyInArrow(store_pairs(folder, ranges, frequent), PART_SCHEMA)
    files = stored(by_pair.groupBy("range").applyInArrow(store_words(folder), PART_SCHEMA), "files")
    model = PairModel(HashTable(ranges, 1), HashTable(ranges, len(WORD_FIELDS)), frequent)
    for row in files.select("rows", "path", "numbers").collect():  # one for each range and kind
        of_range, *numbers = row["numbers"]
        of_words = len(numbers) > 6
        table = model.words if of_words else model.pairs
        widths, counts = numbers[: table.columns], np.array(numbers[table.columns :])
        table.files[of_range] = HashFile(row["path"], row["rows"], tuple(widths))
        if of_words:
            model.tokens, model.distinct, model.kinds = model.tokens + int(counts[0]), model.distinct + int(counts[1]), model.kinds + int(counts[2])
            model.word_counts += counts[3:]
        else:
            model.pair_counts += counts
    return model


def scored(documents: DataFrame, model: PairModel, text: str = "text") -> DataFrame:
    """``documents`` with a struct ``scores``: ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    A column of that name is replaced.  Null texts count as empty ones; repeated
    rows get equal scores, and an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, texts, size = [], [], 0
            for value in batch.to_pylist():
                texts.append(value)
                size += len(value or "")
                if size > CHARACTERS_AT_ONCE:
                    found.append(shared.value.score(texts))
                    texts, size = [], 0
            found += [shared.value.score(texts)] if texts else []
            columns = np.concatenate([np.zeros((4, 0)), *found], axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(c.astype(np.int64) if i < 2 else c) for i, c in enumerate(columns)], ["n_tokens", "n_known", "base_score", "score"]
            )

    return documents.withColumn("scores", F.arrow_udf(score, "n_tokens long, n_known long, base_score double, score double")(F.col(text)))
