"""Whitens embeddings: turns and scales them so that their covariance is the identity.

The covariance comes from squares alone.  The variance of a sum is the sum of
the variances plus twice the covariance, so the variances of all dimensions and
of all sums of two dimensions give every covariance (polarisation).  Entries are
whole numbers on a fixed grid, and are squared less the nearest whole number to
their mean: tasks add up small exact numbers, in any order, and what the
rounding of the mean leaves is taken off exactly at the end.

What the driver gathers has one row for each pair of dimensions, however many
vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fsledger.llm.common import stored

#: Entries further from zero, in steps of the grid, are moved to here.
FURTHEST = 2.0**40
#: Numbers up to this can be doubled, squared and added up for 2**18 rows without overflow.
SMALL = 1 << 21


def on_grid(vectors: DataFrame, keep: list[str], vector: str, steps: int) -> DataFrame:
    """``row`` (a struct of the columns ``keep``) and ``x``: each entry times ``steps``, rounded down.

    Rows whose vector is null or holds a null, infinite or undefined entry are
    left out.  Entries beyond ``FURTHEST`` become that number.
    """
    value = F.col(vector).cast("array<double>")
    bad = F.exists(value, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(value, lambda c: F.floor(F.greatest(F.least(c * steps, F.lit(FURTHEST)), F.lit(-FURTHEST))).cast("long"))
    return vectors.where(F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(False))).select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), whole.alias("x"))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """One row for each list; what a shorter one lacks is 0."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def centred(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """``x`` less ``centre``; as Python's unbounded numbers where large ones occur."""
    if not len(x) or max(-int(x.min()), int(x.max()), int(abs(centre).max())) < SMALL // 2:
        return x - centre.astype(np.int64)
    return x.astype(object) - centre


def totals(vectors: DataFrame, dimensions: int, of: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The sums over all rows' ``x`` of what ``of`` adds up for some rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(of(matrix(batch.column(0), dimensions)).astype(object) for batch in batches if len(batch))
        if isinstance(found, np.ndarray):
            values = pa.array([Decimal(int(v)) for v in found], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), values], ["at", "total"])

    rows = vectors.select("x").mapInArrow(add, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    return [int(r["total"]) for r in rows]


def squares(y: np.ndarray) -> np.ndarray:
    """Sums of squares: of every dimension, then of the sums of every two dimensions."""
    columns = np.ascontiguousarray(y.T)
    sums = [(columns * columns).sum(axis=1)]
    for i in range(len(columns) - 1):
        both = columns[i] + columns[i + 1 :]
        sums.append((both * both).sum(axis=1))
    return np.concatenate(sums)


@dataclass
class Whitening:
    """Fitted to ``n`` vectors with the sums ``sums``: unit vectors ``axes`` (as columns) by falling ``variances``."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, n: int, sums: list[int], centre: list[int], squared: list[int]) -> Whitening:
        """From ``squares`` of all vectors less ``centre``."""
        size = len(sums)
        rest = np.array([s - n * c for s, c in zip(sums, centre)], object)
        above = np.triu_indices(size, 1)
        # n * n times the variances of the dimensions and of the sums of two.
        single = n * np.array(squared[:size], object) - rest * rest
        double = n * np.array(squared[size:], object) - (rest[above[0]] + rest[above[1]]) ** 2
        covariance = np.zeros((size, size))
        covariance[above] = [int(v) / (2 * n * n) for v in double - single[above[0]] - single[above[1]]]
        covariance += covariance.T
        covariance[np.diag_indices(size)] = [int(v) / (n * n) for v in single]
        variances, axes = np.linalg.eigh(covariance)
        return cls(n, sums, covariance, variances[::-1], axes[:, ::-1])

    def useful(self) -> int:
        """How many components have a variance beyond rounding errors."""
        return int((self.variances > len(self.sums) * np.finfo(float).eps * max(self.variances, default=0)).sum())


def fit(vectors: DataFrame) -> Whitening | None:
    """From every distinct ``x`` once; none if there is no vector or none has an entry."""
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    n, dimensions = distinct.agg(F.count("*"), F.max(F.size("x"))).first()
    if not dimensions:
        return None
    # Halves are added up apart, so that sums stay exact for entries of any size.
    halves = totals(distinct, dimensions, lambda x: np.concatenate([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]))
    sums = [(high << 32) + low for high, low in zip(halves, halves[dimensions:])]
    centre = [(2 * s + n) // (2 * n) for s in sums]
    return Whitening.of(n, sums, centre, totals(distinct, dimensions, lambda x: squares(centred(x, np.array(centre, object)))))


def whitened(vectors: DataFrame, model: Whitening, components: int) -> DataFrame:
    """``vectors`` (from ``on_grid``) with ``deviation`` and the array ``whitened``."""
    n, sums = model.n, np.array(model.sums, object)
    useful, size = min(components, model.useful()), len(sums)
    scaled = model.axes[:, :useful] / np.sqrt(model.variances[:useful])
    centre = (2 * sums + n) // (2 * n)
    rest = sums - n * centre  # at most half of n
    offset = np.array([int(r) / n for r in rest])
    kind = pa.struct([("deviation", pa.decimal128(38, 0)), ("whitened", pa.list_(pa.float64()))])

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            y = centred(matrix(batch, size), centre)
            largest = (int(abs(y).max()) + 1) * n if len(y) else 0
            exact = y if size * largest**2 < 1 << 63 else y.astype(object)
            deviation = ((n * exact - rest.astype(exact.dtype)) ** 2).sum(axis=1)
            found = (y.astype(float) - offset) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * useful, pa.int32()), pa.array(found.ravel()))
            yield pa.StructArray.from_arrays([pa.array([Decimal(int(d)) for d in deviation], kind[0].type), lists], fields=list(kind))

    udf = F.arrow_udf(project, "deviation decimal(38,0), whitened array<double>").asNondeterministic()
    return vectors.withColumn("found", udf("x")).select(*vectors.columns, "found.*")


def identity_error(vectors: DataFrame, model: Whitening, components: int) -> float | None:
    """The largest difference between the covariance of the distinct vectors, once whitened, and the identity."""
    useful = min(components, model.useful())
    w = F.col("whitened")
    found = whitened(vectors.select("x").distinct(), model, useful)
    errors = [F.abs(F.covar_pop(w[i], w[j]) - float(i == j)) for i in range(useful) for j in range(i + 1)]
    return max(found.agg(*errors).first()) if errors else None


def by_component(vectors: DataFrame, keep: list[str], vector: str = "embedding", steps: int = 256, components: int = 4) -> DataFrame:
    """For every vector and each of the first ``components``: ``row`` (a struct of the columns ``keep``),
    ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``n`` counts the distinct vectors that the model is fitted to.  ``deviation``
    is the squared distance from their mean, times n squared.  ``explained`` is
    the component's share of all variance.  Rows without a sound vector are left
    out (see ``on_grid``).  Repeated vectors count once in the model and all come
    back.  Shorter vectors are filled up with zeros.  A component without
    variance has no ``whitened`` value, and nothing is ``explained`` where all
    vectors are equal.  An empty table gives an empty result.
    """
    rows = stored(on_grid(vectors, keep, vector, steps), "vectors")
    model = fit(rows)
    columns = ["row", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if model is None:
        empty = {"component": "int", "n": "long", "deviation": "decimal(38,0)", "whitened": "double", "explained": "double", "identity_error": "double"}
        return rows.where("false").select("row", *(F.lit(None).cast(t).alias(c) for c, t in empty.items()))
    whole = float(np.trace(model.covariance))
    shares = [float(v) / whole if whole > 0 else None for v in model.variances[:components]]
    each = F.posexplode(F.array(*(F.lit(s).cast("double") for s in shares))).alias("at", "explained")
    return (
        whitened(rows, model, components).select("row", "deviation", F.col("whitened").alias("all"), each)
        .withColumns({
            "component": F.col("at") + 1, "n": F.lit(model.n).cast("long"), "whitened": F.get("all", F.col("at")),
            "identity_error": F.lit(identity_error(rows, model, components)).cast("double"),
        }).select(columns)
    )
