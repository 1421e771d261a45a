"""Whitening of embeddings: principal components of equal variance, learned from all vectors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LARGEST = 2.0**30  # entries of this size or more can't be summed exactly and count as not finite


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of all vectors; its size depends on their dimension alone."""

    n: int
    sums: np.ndarray  # exact sums of each dimension
    axes: np.ndarray  # a unit eigenvector of the covariance in each column
    variances: np.ndarray  # their eigenvalues, falling
    total: float  # trace of the covariance

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors in units of each component's standard deviation."""
        return (vectors - self.mean) @ self.axes / np.sqrt(self.variances)


def polar_factor(a: np.ndarray, rounds: int = 12) -> np.ndarray | None:
    """The orthogonal factor of a symmetric matrix by QR-based dynamically weighted Halley iteration.

    For a symmetric matrix it has the same eigenvectors and, as eigenvalues, the signs. Returns None
    for a matrix that is singular to working precision, whose signs are not settled.
    """
    size = len(a)
    scale = np.linalg.norm(a)
    if scale == 0:
        return None
    x = a / scale
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))  # at most the smallest singular value
    except np.linalg.LinAlgError:
        return None
    if not low > 8 * size * np.finfo(float).eps:
        return None
    for _ in range(rounds):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        step = b / c * x + (weight - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        step = (step + step.T) / 2
        moved = np.linalg.norm(step - x)
        x, low = step, min(1.0, low * (weight + b * square) / (1 + c * square))
        if moved < 1e-9 and 1 - low < 1e-12:
            return x
    return x if np.linalg.norm(x @ x - np.eye(size)) < 1e-10 * size else None


def split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthonormal basis whose first columns span the eigenvectors above some shift, and their number.

    None if all eigenvalues are equal to working precision, so that any basis will do.
    """
    size, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(size))
    if spread <= 4 * size * np.finfo(float).eps * np.linalg.norm(a):
        return None
    random = np.random.default_rng(size)
    # The mean lies strictly between the extreme eigenvalues; nearby shifts serve if it meets one of them.
    for nudge in (0, 1e-3, -1e-3, 1e-5, -1e-5, 1e-7, -1e-7, 1e-9, -1e-9):
        signs = polar_factor(a - (middle + nudge * spread) * np.eye(size))
        if signs is None:
            continue
        above = (signs + np.eye(size)) / 2  # projects on the eigenvectors above the shift
        count = round(np.trace(above))
        if 0 < count < size:
            basis, _ = np.linalg.qr(above @ random.standard_normal((size, count)))
            return np.linalg.qr(above @ basis, mode="complete")[0], count
    return None


def components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    Spectral divide and conquer: the matrix is split into the invariant subspaces above and below a
    shift, and each again, until they are single vectors. Subspaces below those asked for are left.
    """
    values, vectors, open_parts = [], [], [np.eye(len(a))]
    while open_parts and len(values) < most:
        basis = open_parts.pop()
        inner = basis.T @ a @ basis
        inner = (inner + inner.T) / 2
        parts = split(inner) if len(inner) > 1 else None
        if parts is None:
            values += list(np.diag(inner))
            vectors += list(basis.T)
        else:
            turned, count = parts
            open_parts += [basis @ turned[:, count:], basis @ turned[:, :count]]  # the upper one is next
    order = np.argsort(values, kind="stable")[::-1][:most]
    return np.array(values)[order], np.array(vectors).reshape(-1, len(a))[order].T


def fixed_point(vector: str | Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole numbers of 1/``steps``, rounded down and moved by ``offset``.

    Whole numbers add up to the same sums in any order, so nothing depends on how rows are split.
    """
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + offset)


def usable(embeddings: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has only finite entries, and as many as most such vectors have."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    rows = embeddings.filter(finite & (F.size(vector) > 0))
    common = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size(vector) == (common["size"] if common else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The rows of an array of equally long lists."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], entry: str) -> np.ndarray:
    """The matrices ``part`` makes of all vectors, added up.

    Each task adds those of its batches; Spark then brings equal rows of the tasks' matrices together.
    Only the sum reaches the driver; its size depends on the vectors' dimension alone.
    """
    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(matrix(batch.column(0)))
        if not isinstance(total, int):
            yield pa.record_batch([pa.array(range(len(total)), pa.int64()), pa.array(list(total))], ["row", "sums"])

    def together(table: pa.Table) -> pa.Table:
        total = matrix(table["sums"].combine_chunks()).sum(0)
        return pa.table([table["row"][:1], pa.array([total])], ["row", "sums"])

    fields = f"row long, sums array<{entry}>"
    rows = vectors.mapInArrow(by_task, fields).groupBy("row").applyInArrow(together, fields).collect()
    return np.array([r["sums"] for r in sorted(rows)])


def fit(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """Learn the ``most`` largest components of ``vectors``, one column of equally long whole-number arrays.

    Two passes: exact sums, then the covariance of the centred vectors. Components without variance
    are left out, as they can't be whitened. None if there are no vectors.
    """
    found = summed(vectors, lambda m: np.stack([m.sum(0), np.full(m.shape[1], len(m))]), "long")
    if not len(found):
        return None
    sums, n = found[0], int(found[1, 0])
    mean = sums / n

    def scatter(m: np.ndarray) -> np.ndarray:
        centred = m - mean
        return centred.T @ centred

    covariance = summed(vectors, scatter, "double") / n
    variances, axes = components(covariance, most)
    total = float(np.trace(covariance))
    real = variances > len(sums) * np.finfo(float).eps * total
    return Whitening(n, sums, axes[:, real], variances[real], total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of an entry."""
    if not len(model.variances):
        return 0.0

    def scatter(m: np.ndarray) -> np.ndarray:
        whitened = model.apply(m)
        return whitened.T @ whitened  # the mean is zero

    return float(np.abs(summed(vectors, scatter, "double") / model.n - np.eye(len(model.variances))).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened) for the two columns of ``vectors``: an id and a whole-number array.

    whitened holds a number per component. deviation is the squared distance from the mean times
    n squared, an exact whole number; null if it does not fit a long.
    """
    key = vectors.schema.fields[0]

    def by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = matrix(batch.column(1))
            apart = rows * model.n - model.sums
            if float(np.abs(apart).max()) ** 2 * rows.shape[1] >= 2**62:
                apart = apart.astype(object)  # whole numbers of any size
            deviation = [int(d) if d < 2**63 else None for d in (apart * apart).sum(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array(deviation, pa.int64()), pa.array(list(model.apply(rows)), pa.list_(pa.float64()))],
                [key.name, "deviation", "whitened"],
            )

    fields = [key, T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    return vectors.mapInArrow(by_batch, T.StructType(fields))


def whitened_components(embeddings: DataFrame, most: int = 32) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): a row per vector and component.

    Vectors are whitened by the principal components of all vectors, numbered from 1 by falling
    variance; explained is a component's share of the total variance. n and deviation: see
    :class:`Whitening` and :func:`whiten`.

    Needs vec_id and embedding; other columns are ignored. Rows whose vector is null, empty, holds null
    or non-finite entries, or has another length than most, are left out. Repeated rows count and are
    returned as often as they occur. Vectors that are all equal, like an empty table, give no rows.
    """
    rows = usable(embeddings.select("vec_id", "embedding"), "embedding").select(
        "vec_id", fixed_point("embedding").alias("vector"))
    model = fit(rows.select("vector"), most)
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    error = identity_error(rows.select("vector"), model)
    return (
        whiten(rows, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
    )


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 largest components of every embedding, whitened."""
    return whitened_components(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
