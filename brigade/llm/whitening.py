"""Whitening of embeddings: uncorrelated components of equal variance.

Entries become whole numbers first, so sums over the cluster are exact and do not depend on how
rows are dealt to tasks. The covariance of the distinct vectors is then small enough for the
driver. Its eigenvectors are found in single precision and corrected by matrix products in extended
precision (the refinement of Ogita and Aishima), where each round about squares the error.
Eigenvalues too close for that are solved again among themselves.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.runtime import materialize

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000   # an entry c becomes floor(SCALE * c) + OFFSET
LARGEST = 1 << 40               # entries beyond it, once scaled, count as it
ADDERS = 16                     # tasks that add up what the others found
ROUNDS = 12
SLICE = 20_000                  # vectors of which a task makes rows at once
FLAT = 1e-13                    # components with less than this share of the largest variance have none


def total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], dimensions: int) -> np.ndarray | None:
    """The sum of `measure` over blocks of the vectors in column `x` (binary, 64-bit integers); None without rows.

    Each task adds up its own blocks, and ADDERS tasks add up those sums for the driver.
    """
    def each(batches):
        found = None
        for batch in batches:
            if batch.num_rows:
                own = measure(vectors_of(batch.column("x"), dimensions))
                found = own if found is None else found + own
        if found is not None:
            yield pa.record_batch([pa.array([found.tobytes()], pa.binary()), pa.array([found.dtype.str])], ["sum", "kind"])

    def add(batches):
        found = None
        for batch in batches:
            for data, kind in zip(batch.column("sum").to_pylist(), batch.column("kind").to_pylist()):
                own = np.frombuffer(data, dtype=kind)
                found = own if found is None else found + own
        if found is not None:
            yield pa.record_batch([pa.array([found.tobytes()], pa.binary()), pa.array([found.dtype.str])], ["sum", "kind"])

    schema = "sum binary, kind string"
    parts = rows.mapInArrow(each, schema).repartition(ADDERS).mapInArrow(add, schema).collect()
    return sum(np.frombuffer(p["sum"], dtype=p["kind"]) for p in parts) if parts else None


def vectors_of(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int64).reshape(-1, dimensions)


def close_runs(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Places of the falling `values` in runs whose neighbours are at most `gap` apart, single ones left out."""
    runs = np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > gap) + 1)
    return [run for run in runs if len(run) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors (columns) of a symmetric matrix, to more than double precision.

    `matrix` is in extended precision. Starts from single precision.
    """
    scale = np.abs(matrix).max() or np.longdouble(1)
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(ROUNDS):
        off = one - x.T @ x
        inner = x.T @ a @ x
        values = np.diag(inner) / (1 - np.diag(off))
        order = np.argsort(-values, kind="stable")
        x, off, inner, values = x[:, order], off[np.ix_(order, order)], inner[np.ix_(order, order)], values[order]
        error = 2 * (np.linalg.norm((inner - np.diag(values)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(off.astype(float)))
        apart = values[None, :] - values[:, None]
        near = np.abs(apart) <= error
        change = np.where(near, off / 2, (inner + off * values[None, :]) / np.where(near, 1, apart))
        x = x + x @ change
        for run in close_runs(values, error):
            own = x[:, run].T @ a @ x[:, run]
            own = own - one[:len(run), :len(run)] * np.trace(own) / len(run)  # what tells them apart, in full precision
            own = own / (np.abs(own).max() or 1)
            turn = np.linalg.eigh(((own + own.T) / 2).astype(float))[1][:, ::-1].astype(np.longdouble)
            x[:, run] = x[:, run] @ turn @ (1.5 * np.eye(len(run)) - 0.5 * turn.T @ turn)  # keeps right angles beyond double precision
        if np.abs(change).max() < 1e-17:
            break
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def quantised(vectors: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """`key` and `x`, the whole numbers of each usable vector as bytes, and the number of dimensions.

    Vectors that are null or hold null or non-finite entries are left out, as are empty ones and,
    should lengths differ, all but the most frequent length (of equally frequent ones the longest).
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(key, F.col(vector).cast("array<double>").alias("x"))
    lengths = usable.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    dimensions = lengths["n"] if lengths else 0

    def each(batches):
        for batch in batches:
            entries = np.floor(batch.column("x").flatten().to_numpy() * SCALE)
            whole = np.clip(entries, -LARGEST, LARGEST).astype(np.int64) + OFFSET
            x = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * dimensions), batch.num_rows, [None, pa.py_buffer(whole)])
            yield pa.record_batch([batch.column(key), x.cast(pa.binary())], [key, "x"])

    schema = T.StructType([vectors.schema[key], T.StructField("x", T.BinaryType())])
    return usable.where(F.size("x") == dimensions).mapInArrow(each, schema), dimensions


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each usable vector and component (1 to `components`, by falling variance).

    key, component, n (distinct vectors, over which all statistics are taken), deviation (sum of the squares
    of n * x - S, S the sums of x; null where a long can't hold it), whitened (the component's value,
    of mean 0 and variance 1), explained (its share of the variance) and identity_error (how far
    the covariance of the whitened vectors is from the identity, at most).

    Repeated rows give repeated results but count once in the statistics. Vectors are left out as `quantised`
    tells; components without variance are left out too, so a single distinct vector gives no
    rows, nor does an empty table.
    """
    schema = T.StructType([vectors.schema[key], *(T.StructField(name, kind) for name, kind in (
        ("component", T.IntegerType()), ("n", T.LongType()), ("deviation", T.LongType()), ("whitened", T.DoubleType()),
        ("explained", T.DoubleType()), ("identity_error", T.DoubleType())))])
    rows, dimensions = quantised(vectors, key, vector)
    # equal vectors meet within each task first, so many copies of one make no heavy key
    distinct = materialize(rows.select("x").distinct())
    counted = total(distinct, lambda x: np.concatenate(([len(x)], x.sum(axis=0))), dimensions)
    if counted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums = int(counted[0]), counted[1:]

    centre = (2 * sums + n) // (2 * n)  # the mean to the nearest whole number: products of small whole numbers are exact
    rest = (sums - n * centre).astype(np.longdouble)

    def products(x: np.ndarray) -> np.ndarray:
        own = (x - centre).astype(np.float64)
        return (own.T @ own).ravel()

    crossed = total(distinct, products, dimensions).reshape(dimensions, dimensions).astype(np.longdouble)
    covariance = (crossed - np.outer(rest, rest) / n) / n
    values, basis = eigenvectors(covariance)
    count = int((values[:components] > max(values[0], 0) * FLAT).sum())
    values, basis = values[:count], basis[:, :count]
    project = (basis / np.sqrt(values)).astype(np.float64)
    explained = (values / np.trace(covariance)).astype(np.float64) if count else np.empty(0)

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((n * (x - centre) - (sums - n * centre)) / n) @ project

    def moments(x: np.ndarray) -> np.ndarray:
        own = whitened(x)
        return np.concatenate((own.sum(axis=0), (own.T @ own).ravel()))

    found = total(distinct, moments, dimensions) / n
    spread = found[count:].reshape(count, count) - np.outer(found[:count], found[:count])
    error = float(np.abs(spread - np.eye(count)).max(initial=0))

    def each(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE):
                part = batch.slice(begin, SLICE)
                x = vectors_of(part.column("x"), dimensions)
                apart = n * (x - centre) - (sums - n * centre)
                fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                deviation = pa.array((apart ** 2).sum(axis=1), mask=~fits)
                own = np.repeat(np.arange(len(x)), count)
                yield pa.record_batch([
                    part.column(key).take(pa.array(own)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(own), n)), deviation.take(pa.array(own)), pa.array(whitened(x).ravel()),
                    pa.array(np.tile(explained, len(x))), pa.array(np.full(len(own), error))], schema.names)

    return rows.mapInArrow(each, schema)
