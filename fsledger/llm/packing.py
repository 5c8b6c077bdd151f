"""Packing documents into sequences of fixed length with little padding.

How many pieces of each length fit together is a configuration linear program:
its variables are patterns (lengths that fill one sequence), its rows the
lengths, with the number of pieces of each as demand.  It is solved over the
length histogram alone, which has at most ``capacity`` rows however large the
corpus, by multiplicative weights: each round prices the lengths, finds the most
valuable patterns by a knapsack dynamic programme, and lowers the price of
lengths that are covered ahead of the others.  The fractional solution is
rounded down, and what is left is packed best fit, longest first.

Spark then numbers the pieces of each length, and a piece's number tells its
sequence and place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fsledger.llm.common import stored
from fsledger.llm.tokens import chunk_ids

END_ID = 0
#: Pieces of one length are numbered in groups of about so many.
GROUP = 256

Pattern = tuple[tuple[int, int], ...]  # (length, copies), longest first


def pieces(documents: DataFrame, vocabulary: str, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every document's ids and the end id, cut into pieces where over ``capacity``.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids``.  A null or empty text is one piece with the end id alone.
    """
    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_ids(vocabulary)
        for batch in batches:
            row, piece, length, crc, ids = [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                all_ids = chunks.of(value.as_py()) + end
                for nth, at in enumerate(range(0, len(all_ids), 4 * capacity)):
                    part = all_ids[at : at + 4 * capacity]
                    row.append(i)
                    piece.append(nth)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if keep_ids:
                        ids.append(part)
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array([capacity * x for x in piece], pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {dict(chosen.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long"
    return chosen.mapInArrow(cut, schema + ", ids array<int>" if keep_ids else schema)


def knapsack(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The best value at each capacity, and the length that comes first there (0: none)."""
    by_length = np.full(capacity + 1, -np.inf)
    by_length[lengths] = prices
    value, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for c in range(int(lengths[0]), capacity + 1):
        sums = value[c - 1 :: -1][:c] + by_length[1 : c + 1]
        best = int(sums.argmax())
        if sums[best] > value[c - 1]:
            value[c], first[c] = sums[best], best + 1
        else:
            value[c], first[c] = value[c - 1], -1  # one token stays free
    return value, first


def fractional(counts: np.ndarray, rounds: int = 24, rate: float = 4.0) -> dict[Pattern, float]:
    """A near-optimal fractional solution for ``counts[length]`` pieces.

    Each round has one step for every length: the best pattern that holds it.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    demand = counts[lengths].astype(float)
    position = np.zeros(capacity + 1, np.int64)
    position[lengths] = np.arange(len(lengths))
    covered, solution = np.zeros(len(lengths)), Counter()
    for nth in range(1, rounds + 1):
        ahead = covered - (nth - 1) / rounds
        prices = lengths / capacity * np.exp(-rate * ahead)
        _, first = knapsack(prices, lengths, capacity)
        for i in np.argsort(ahead - lengths / capacity * 1e-3):  # those most behind first
            step = nth / rounds - covered[i]
            if step <= 0:
                continue
            pattern, left = Counter({int(lengths[i]): 1}), capacity - int(lengths[i])
            while left > 0 and first[left]:
                if first[left] > 0:
                    pattern[int(first[left])] += 1
                left -= abs(int(first[left]))
            own = pattern[int(lengths[i])]
            amount = step * demand[i] / own
            solution[tuple(sorted(pattern.items(), reverse=True))] += amount
            for length, copies in pattern.items():
                covered[position[length]] += amount * copies / demand[position[length]]
    return solution


def best_fit(counts: np.ndarray) -> Counter:
    """Patterns for ``counts[length]`` pieces, longest first into the fullest sequence that has room."""
    capacity = len(counts) - 1
    room: list[Counter] = [Counter() for _ in range(capacity + 1)]  # by free tokens: patterns and how many
    open_ = np.zeros(capacity + 1, bool)

    def put(pattern: Pattern, free: int, many: int) -> None:
        room[free][pattern] += many
        open_[free] = True

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            free = length + int(open_[length:].argmax())
            if not open_[free]:
                free, pattern, many = capacity, (), left
            else:
                pattern, many = room[free].popitem()
                open_[free] = bool(room[free])
            each = min(free // length, left)
            used = min(many, left // each)
            put((*pattern, (length, each)), free - each * length, used)
            left -= used * each
            if pattern and many > used:
                put(pattern, free, many - used)
    return sum((r for r in room), Counter())


def configurations(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Patterns and how often to use each, so that every piece is in one."""
    left, chosen = counts.astype(np.int64), Counter()
    if left.any():
        for pattern, amount in sorted(fractional(left).items(), key=lambda x: (sum(a * b for a, b in x[0]), x[1]), reverse=True):
            times = min(int(amount), *(int(left[length]) // copies for length, copies in pattern))
            if times > 0:
                chosen[pattern] += times
                for length, copies in pattern:
                    left[length] -= times * copies
    return list((chosen + best_fit(left)).items())


@dataclass
class Places:
    """Where the n-th piece of a length goes; rows sorted by length and first number."""

    key: np.ndarray  # length << 40 | first number
    copies: np.ndarray  # of the length in each sequence
    sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, patterns: list[tuple[Pattern, int]]) -> Places:
        rows, used, sequence = [], Counter(), 0
        for pattern, times in patterns:
            offset = 0
            for length, copies in pattern:
                rows.append((length << 40 | used[length], copies, sequence, offset))
                used[length] += copies * times
                offset += copies * length
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        return cls(*(np.ascontiguousarray(c) for c in table.T))

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, length << 40 | number, side="right") - 1
        inside = (length << 40 | number) - self.key[at]
        return self.sequence[at] + inside // self.copies[at], self.offset[at] + inside % self.copies[at] * length


def pack(cut: DataFrame, capacity: int = 2048) -> DataFrame:
    """``cut`` (see ``pieces``) with ``sequence_id`` and ``offset``, gapless from 0.

    Repeated documents are packed as often as they are there; an empty table
    gives an empty result.
    """
    cut = stored(cut, "pieces")
    histogram = cut.groupBy("length").agg(F.count("*").alias("many"))  # at most one row per length
    counts = np.zeros(capacity + 1, np.int64)
    for row in histogram.collect():
        counts[row["length"]] = row["many"]
    places = cut.sparkSession.sparkContext.broadcast(Places.of(configurations(counts)))

    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(np.int64), number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    groups = F.ceil(F.element_at(F.lit(np.maximum(counts, 1).tolist()), F.col("length").cast("int") + 1) / GROUP)
    dealt = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), groups))
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("many"))
    before = sizes.select("length", "part", (F.sum("many").over(Window.partitionBy("length").orderBy("part")) - F.col("many")).alias("before"))
    numbered = dealt.withColumn("nth", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")))
    located = numbered.join(before, ["length", "part"]).withColumn(
        "at", F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("before") + F.col("nth") - 1)
    )
    return located.select(*cut.columns, "at.sequence_id", "at.offset")
