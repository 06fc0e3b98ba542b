"""Whiten embedding vectors: turn them to their principal components and scale each to unit variance.

The covariance matrix is never built. The leading eigenvectors come from the Jacobi-Davidson method, which
only needs products of the covariance with a few vectors at a time. Each product is one pass over the centred
vectors in Spark tasks, whose partial sums are added up before they reach the driver:

1. Rayleigh-Ritz: the best eigenpairs within the current search space.
2. A pair whose residual is down to rounding errors is locked; the search goes on at right angles to it.
3. For the others the correction equation, projected away from the pair and all locked ones, is solved
   roughly by a few MINRES steps, side by side. The corrections widen the search space.

The driver holds only blocks of a few vectors of the embedding's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import data_path

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000  # entries become whole numbers, so that sums over them are exact
BLOCK = 32  # corrections sought at once
INNER_STEPS = 4  # MINRES steps for each correction
ADDERS = 8  # tasks that add up partial sums
OUT_ROWS = 100_000
WHITE_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")

Product = Callable[[np.ndarray], np.ndarray]


def _corrections(product: Product, locked: np.ndarray, ritz: np.ndarray, theta: np.ndarray, residual: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of P (A - theta) P t = -residual, one column for each Ritz pair, by MINRES."""
    def project(v: np.ndarray) -> np.ndarray:
        v = v - locked @ (locked.T @ v)
        return v - ritz * (ritz * v).sum(axis=0)

    def unit(v: np.ndarray, length: np.ndarray) -> np.ndarray:
        return np.divide(v, length, out=np.zeros_like(v), where=length > 0)

    right = project(-residual)
    left_over = np.linalg.norm(right, axis=0)
    v, before = unit(right, left_over), np.zeros_like(right)
    solution, way, way_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    beta = np.zeros(len(theta))
    cos, cos_before, sin, sin_before = np.ones(len(theta)), np.ones(len(theta)), np.zeros(len(theta)), np.zeros(len(theta))
    for _ in range(steps):
        image = project(product(v) - v * theta)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * before
        following = np.linalg.norm(image, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        length = np.hypot(diagonal, following)
        above = sin * alpha + cos_before * cos * beta
        way, way_before = unit(v - sin_before * beta * way_before - above * way, length), way
        cos_before, sin_before = cos, sin
        cos, sin = unit(diagonal, length), unit(following, length)
        solution = solution + left_over * cos * way
        left_over = -sin * left_over
        before, v, beta = v, unit(image, following), following
    return solution


def _new_directions(vectors: np.ndarray, *spaces: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the given orthonormal spaces."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)
    for _ in range(2):
        for space in spaces:
            vectors = vectors - space @ (space.T @ vectors)
        left, size, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, size > 1e-10]
    return vectors


def leading_eigenpairs(product: Product, size: int, wanted: int, block: int = BLOCK, inner_steps: int = INNER_STEPS,
                       max_rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors (columns) of a symmetric matrix.

    ``product`` multiplies the matrix by a block of columns. The search ends when every residual is down to
    the rounding errors of the products; it raises an error if it doesn't get there.
    """
    wanted = min(wanted, size)
    rng = np.random.default_rng(1)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _new_directions(rng.standard_normal((size, min(size, block + 8))))
    images = product(basis)
    for _ in range(max_rounds):
        theta, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residual = images - basis * theta
        residual -= locked @ (locked.T @ residual)
        room = size - locked.shape[1] - basis.shape[1]
        done = np.linalg.norm(residual, axis=0) <= 1e-14 * np.sqrt(size) * max(theta[0], *values, 0)
        n_done = len(theta) if not room else int(np.argmin(np.append(done, False)))
        n_done = min(n_done, wanted - len(values))
        locked, values = np.hstack([locked, basis[:, :n_done]]), np.append(values, theta[:n_done])
        basis, images, theta, residual = basis[:, n_done:], images[:, n_done:], theta[n_done:], residual[:, n_done:]
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        n = min(block, wanted - len(values), basis.shape[1])
        found = _corrections(product, locked, basis[:, :n], theta[:n], residual[:, :n], inner_steps)
        kept = 3 * block + wanted - len(values)
        if basis.shape[1] + n > 2 * kept:  # start again from the best pairs
            basis, images = basis[:, :kept], images[:, :kept]
        more = _new_directions(np.hstack([found, rng.standard_normal((size, 1))]), locked, basis)[:, : size - locked.shape[1] - basis.shape[1]]
        basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])
    raise ArithmeticError(f"{wanted - len(values)} of {wanted} eigenvectors not found in {max_rounds} rounds")


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector has only finite entries.

    Vectors of another length than most have are dropped too (in a tie the longer ones stay).
    """
    whole = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "size(embedding) > 0 AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('Infinity'))")
    lengths = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("embedding") == (lengths.length if lengths else 0))


def _whole_numbers(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    return np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)) + SHIFT


def _total(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], dtype: type = np.float64) -> np.ndarray:
    """The sum of ``part`` over all vectors, added up in tasks."""
    schema = pa.schema([("sums", pa.binary())])

    def row(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], schema=schema)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(_whole_numbers(batch.column(0), size))
                total = more if total is None else total + more
        yield from row(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                more = np.frombuffer(value.as_py(), dtype)
                total = more if total is None else total + more
        yield from row(total)

    parts = vectors.select("embedding").mapInArrow(sums, "sums binary").repartition(ADDERS).mapInArrow(add, "sums binary").collect()
    return np.sum([np.frombuffer(r.sums, dtype) for r in parts], axis=0)


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: its whitened coordinate, with figures on the fit.

    Entries c count as floor(64 * c) + 1,000,000. ``n`` counts the vectors; ``deviation`` is the sum over the dimensions
    of (n * entry - sum of entries) squared, exact, or null where that exceeds a 64-bit integer; ``explained`` is the
    component's share of all variance; ``identity_error`` is the largest difference between the covariance of the whitened
    vectors and the identity matrix. Rows with a null vector or a null or non-finite entry are dropped; repeated rows count
    and return as often as they occur. Directions without variance can't be scaled and have no component, so equal vectors,
    a single one and an empty table give an empty result. Other columns are ignored.
    """
    vectors = usable_vectors(rows)
    first = vectors.first()
    if first is None:
        return rows.sparkSession.createDataFrame([], WHITE_SCHEMA)
    size = len(first.embedding)
    sums = _total(vectors, size, lambda x: np.append(x.astype(np.int64).sum(axis=0), len(x)), np.int64)
    n, sums = int(sums[-1]), sums[:-1]
    whole, rest = np.divmod(sums, n)
    # Both steps are exact or nearly so: the mean itself has no double.
    centred = lambda x: (x - whole) - rest / n

    def product(block: np.ndarray) -> np.ndarray:
        return _total(vectors, size, lambda x: (centred(x).T @ (centred(x) @ block)).ravel()).reshape(block.shape) / n

    trace = float(_total(vectors, size, lambda x: np.array([np.square(centred(x)).sum()]))[0]) / n
    values, axes = leading_eigenpairs(product, size, components) if trace else (np.zeros(0), np.zeros((size, 0)))
    keep = values > 1e-12 * trace
    values, axes = values[keep], axes[:, keep]
    if not len(values):
        return rows.sparkSession.createDataFrame([], WHITE_SCHEMA)
    turn = axes / np.sqrt(values)
    spread = _total(vectors, size, lambda x: ((z := centred(x) @ turn).T @ z).ravel()).reshape(len(values), -1) / n
    error, explained = float(np.abs(spread - np.eye(len(values))).max()), values / trace
    schema = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
                        *((c, pa.float64()) for c in ("whitened", "explained", "identity_error"))])

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for low in range(0, batch.num_rows, OUT_ROWS // k + 1):
                part = batch.slice(low, OUT_ROWS // k + 1)
                x, m = _whole_numbers(part.column(1), size), part.num_rows
                away = n * x.astype(np.int64) - sums
                too_large = np.square(away.astype(np.float64)).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
                deviation = pa.array(np.square(away).sum(axis=1), mask=too_large)
                each = pa.array(np.repeat(np.arange(m), k))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)),
                     deviation.take(each), pa.array((centred(x) @ turn).ravel()), pa.array(np.tile(explained, m)),
                     pa.array(np.full(m * k, error))], schema=schema)

    return vectors.mapInArrow(coordinates, WHITE_SCHEMA)


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable rows of ``embeddings``, whitened on their leading components."""
    return whiten(spark.read.parquet(data_path(data_dir, "embeddings")))
