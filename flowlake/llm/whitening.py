"""Whiten integer vectors: uncorrelated components of variance one, the strongest first.

Statistics are over the distinct vectors, so copies have no weight. Every task
reduces its centred rows to a small triangle by blockwise QR, triangles are
merged in groups, and the last one, a square of the vectors' length, is
decomposed on its own. The covariance matrix itself is never formed.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.llm.bidiagonal import EPS, right_singular
from flowlake.llm.ordering import stored

FAN_IN = 32  # partial results that one task merges


@dataclass
class Whitening:
    """What whitening needs to know of the distinct vectors."""

    n: int
    sums: np.ndarray  # of each dimension, exact
    directions: np.ndarray  # a column for each component
    explained: np.ndarray  # each component's share of the whole variance

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less their mean."""
        whole, rest = np.divmod(self.sums, self.n)
        return (vectors - whole) - rest / self.n

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """The exact sum over the dimensions of (n x - S)^2."""
        whole, rest = np.divmod(self.sums, self.n)
        near = vectors - whole
        squares, cross = (near * near).sum(1), near @ rest
        fixed = sum(int(r) ** 2 for r in rest)
        return [Decimal(self.n**2 * s - 2 * self.n * c + fixed) for s, c in zip(squares.tolist(), cross.tolist())]


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix of integers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _gather(vectors: DataFrame, start: Callable[[np.ndarray], np.ndarray], merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Reduce a column of vectors to one small array: within tasks, then in groups of partial results."""
    def reduced(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if (first := next(parts, None)) is not None:
            np.save(file := io.BytesIO(), reduce(merge, parts, first))
            yield pa.RecordBatch.from_arrays([pa.array([file.getvalue()], pa.binary())], ["part"])

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(start(_matrix(b.column(0))) for b in batches if b.num_rows)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.load(io.BytesIO(part.as_py())) for b in batches for part in b.column(0))

    parts = stored(vectors.mapInArrow(begin, "part binary"), "partial")
    while (count := parts.count()) > FAN_IN:
        parts = stored(parts.repartition(-(-count // FAN_IN)).mapInArrow(again, "part binary"), "partial")
    return reduce(merge, [np.load(io.BytesIO(r.part)) for r in parts.collect()])


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from distinct vectors of integers, a table of one column; None if they don't vary.

    A component without variance beyond rounding is left out, so there can be fewer than asked for.
    """
    n = vectors.count()
    if n < 2:
        return None
    sums = _gather(vectors, lambda rows: rows.sum(0), np.add)
    triangle = lambda rows: np.linalg.qr(rows, mode="r")
    known = Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0))
    r = _gather(vectors, lambda rows: triangle(known.centred(rows)), lambda a, b: triangle(np.vstack([a, b])))
    square = np.zeros((len(sums), len(sums)))
    square[:len(r)] = r
    values, directions = right_singular(square, components)
    real = values[:components] > 16 * len(sums) * EPS * values[0]
    if not real.any():
        return None
    scaled = directions[:, real] / (values[:components][real] / np.sqrt(n))
    return Whitening(n, sums, scaled, (values**2 / (values**2).sum())[:components][real])


def identity_error(vectors: DataFrame, found: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, in its worst entry."""
    def moments(rows: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(rows)), found.centred(rows) @ found.directions])
        return white.T @ white

    total = _gather(vectors, moments, np.add) / found.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(total) - 1)).max())


def whiten(table: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Whiten vectors of integers (array<bigint>): a row for each vector and component.

    Returns vec_id, component (from 1, by falling variance), n (the distinct
    vectors), deviation (the exact sum over dimensions of (n x - S)^2, with S
    the sum of the distinct vectors), whitened, explained (the component's
    share of the variance) and identity_error (see there).

    Rows whose vector is null, empty, holds a null or has not the most common
    length are left out; rows that repeat an id are whitened each. If the
    vectors don't vary, or the table is empty, there are no components and so
    no rows.
    """
    rows = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<bigint>").alias("x"))
    rows = stored(rows.where((F.size("x") > 0) & ~F.exists("x", lambda c: c.isNull())), "vectors")
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("x") == (lengths.length if lengths else 0))
    distinct = stored(rows.select("x").distinct(), "distinct")
    if (found := fit(distinct, components)) is None:
        return table.sparkSession.createDataFrame([], schema)
    error, count = identity_error(distinct, found), found.directions.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, every = _matrix(batch.column(1)), np.repeat(np.arange(batch.num_rows), count)
            numbers = np.tile(np.arange(count, dtype=np.int32), batch.num_rows)
            exact = pa.array(found.deviations(vectors), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(every)), pa.array(numbers + 1), pa.array(np.full(len(every), found.n)), exact.take(pa.array(every)),
                 pa.array((found.centred(vectors) @ found.directions).ravel()), pa.array(found.explained[numbers]),
                 pa.array(np.full(len(every), error))], [c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(project, schema)
