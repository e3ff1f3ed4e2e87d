"""Whitening of embeddings: centred, turned to their principal components, and scaled to unit variance.

The covariance matrix is summed by all tasks and is as small as the vectors are short, so its
components are found in one place. A polar decomposition of the matrix, less a value between its
smallest and largest eigenvalue, tells the directions above that value from those below. These
two invariant subspaces are split again in the same way until each is a single component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRECISION = np.finfo(float).eps


def fixed_point(vector: Column, steps: int = 1024) -> Column:
    """Entries as whole numbers of 1/``steps``, rounded down; null if any is null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def polar_sign(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, which has the signs of its eigenvalues.

    Halley's iteration with weights chosen by the least relative singular value still possible.
    """
    size = len(matrix)
    factor, least = matrix / np.linalg.norm(matrix), _PRECISION
    while True:
        square = least * least
        root = (4 * (1 - square) / square**2) ** (1 / 3)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        following = b / c * factor + (a - b / c) / np.sqrt(c) * both[:size] @ both[size:].T
        following = (following + following.T) / 2
        moved, factor = np.abs(following - factor).max(), following
        least = min(least * (a + b * square) / (1 + c * square), 1.0)
        if 1 - least < 10 * _PRECISION and moved < 1e-5:  # the next step would move its cube
            return factor


def split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the directions with eigenvalues above and below the mean eigenvalue."""
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / size
    start = np.random.default_rng(size).standard_normal((size, size))
    for attempt in range(4 * size):
        # Some eigenvalue lies at least the spread above the mean, and some below it; a shift that hits one in between is moved.
        shift = mean + spread * attempt * (-1) ** attempt / (4 * size)
        sign = polar_sign(matrix - shift * np.eye(size))
        above = round((np.trace(sign) + size) / 2)
        if 0 < above < size and np.abs(sign @ sign - np.eye(size)).max() < 1e-10:
            projector = (sign + np.eye(size)) / 2
            basis, _ = np.linalg.qr(projector @ start[:, :above])
            basis, _ = np.linalg.qr(projector @ basis, mode="complete")
            return basis[:, :above], basis[:, above:]
    raise np.linalg.LinAlgError("no shift separates the eigenvalues")


def components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    smallest = len(matrix) * _PRECISION * np.linalg.norm(matrix)
    values, vectors = [], []
    waiting = [(matrix, np.eye(len(matrix)))]
    while waiting:
        block, basis = waiting.pop()
        if np.linalg.norm(block - np.diag(np.diag(block))) <= smallest:
            values.append(np.diag(block))
            vectors.append(basis)
            continue
        for part in split(block):
            inner = part.T @ block @ part
            waiting.append(((inner + inner.T) / 2, basis @ part))
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What a fit over ``n`` vectors found: their ``sums``, and the ``values`` and ``directions`` of the kept components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    variance: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        return (self.values / self.variance).tolist()


def _rows(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _covariance(vectors: DataFrame, size: int, centre: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of vectors and their covariance, each centred before it is multiplied."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, products, off = 0, np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            rows = _rows(batch, "vector", size) - centre
            count, products, off = count + len(rows), products + rows.T @ rows, off + rows.sum(axis=0)
        table = np.vstack([products, off, np.full(size, float(count))])
        yield pa.RecordBatch.from_pydict({"row": np.arange(len(table)), "entries": list(table)})

    parts = vectors.select("vector").mapInArrow(run, "row long, entries array<double>")
    entries = parts.select("row", F.posexplode("entries").alias("column", "entry")).groupBy("row", "column").agg(F.sum("entry").alias("entry"))
    table = np.zeros((size + 2, size))
    for row, column, entry in entries.collect():
        table[row, column] = entry
    count = int(table[-1, 0])
    off = table[-2] / max(count, 1)
    return count, table[:-2] / max(count, 1) - np.outer(off, off)


def usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """The rows whose ``vector`` is not null, has no null entry and, if given, has ``size`` entries."""
    whole = vectors.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    return whole if size is None else whole.where(F.size("vector") == size)


def fit(vectors: DataFrame, keep: int = 8) -> Whitening | None:
    """Find up to ``keep`` components of ``vectors(vector array<long>)``.

    Whole numbers make the sums exact. Unusable vectors are left out, and so are those of any but
    the most frequent length. Directions without variance are no components. Without vectors
    there is no fit. Repeated rows count each time.
    """
    sums = usable(vectors).select(F.size("vector").alias("size"), F.posexplode("vector").alias("place", "entry"))
    sums = sums.groupBy("size", "place").agg(F.count("*").alias("n"), F.sum("entry").alias("sum"))
    widths = sums.where("place = 0").orderBy(F.desc("n"), F.desc("size")).limit(1).collect()
    if not widths:
        return None
    size, n = widths[0]["size"], widths[0]["n"]
    total = np.array([r["sum"] for r in sums.where(F.col("size") == size).orderBy("place").collect()], dtype=np.int64)
    _, covariance = _covariance(usable(vectors, size), size, total / n)
    values, directions = components(covariance)
    kept = int(np.sum(values[:keep] > size * _PRECISION * np.trace(covariance)))
    return Whitening(n, total, values[:kept], directions[:, :kept], float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening, id_column: str = "id") -> DataFrame:
    """``(id, deviation, whitened)`` for every usable vector: its values on the kept components.

    ``deviation`` is the exact squared distance of ``n`` times the vector from the sums, or null
    where a long can't hold it.
    """
    size, scale = len(fitted.sums), fitted.directions / np.sqrt(fitted.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch, "vector", size)
            away = fitted.n * rows - fitted.sums
            beyond = (away.astype(float) ** 2).sum(axis=1) >= 2.0**63
            whitened = (rows - fitted.sums / fitted.n) @ scale
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"),
                "deviation": pa.array((away * away).sum(axis=1), mask=beyond),
                "whitened": pa.array(list(whitened), pa.list_(pa.float64())),
            })

    source = usable(vectors, size).select(F.col(id_column).alias("id"), "vector")
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, deviation long, whitened array<double>").withColumnRenamed("id", id_column)


def identity_error(whitened: DataFrame, kept: int) -> float:
    """How far the covariance of whitened vectors is from the identity, by its worst entry."""
    _, covariance = _covariance(whitened.select(F.col("whitened").alias("vector")), kept, np.zeros(kept))
    return float(np.abs(covariance - np.eye(kept)).max(initial=0.0))


def whitened_components(vectors: DataFrame, keep: int = 8, id_column: str = "id") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` per usable vector and component.

    ``vectors`` is ``(id, vector array<long>)``. No rows for a table without usable vectors, or
    where all are equal. The whitened vectors are written once to the session's shared folder.
    """
    fitted = fit(vectors, keep)
    kind = vectors.schema[id_column].dataType.simpleString()
    if fitted is None or not len(fitted.values):
        return vectors.sparkSession.createDataFrame(
            [], f"`{id_column}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    whitened = whiten(vectors, fitted, id_column).checkpoint()
    error = identity_error(whitened, len(fitted.values))
    long = whitened.select(id_column, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, fitted.explained))
    return long.select(
        id_column,
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
