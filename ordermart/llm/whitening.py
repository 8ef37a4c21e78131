"""Whitened principal components of embeddings.

The covariance is summed over the distinct vectors, centred before they are
multiplied: every task adds up its own share, and one matrix of the vectors'
dimension squared comes back. Householder reflections bring that matrix to
tridiagonal form, bisection on Sturm counts finds its leading eigenvalues,
inverse iteration their vectors. Vectors of nearly equal eigenvalues are kept
at right angles to one another. The components are sent to all tasks, which
project their rows.

Only sums of the vectors' dimension or its square reach one place, never rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import materialize

COMPONENTS = 4
# Steps per unit in which entries are counted.
STEPS = 256
# Larger counts have no exact sums in 64 bits.
LARGEST_ENTRY = 1 << 31
# Eigenvalues closer than this share of the matrix norm form a cluster.
CLUSTER_GAP = 1e-3
# Eigenvalues below this share of the largest are rounding noise.
SMALLEST_SHARE = 1e-12


# ------------------------------------------------------------- eigenvectors

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a similar matrix, and the unit vectors that reflect into it."""
    a = np.array(matrix, np.float64)
    mirrors = []
    for k in range(len(a) - 2):
        u = a[k + 1:, k].copy()
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        size = np.linalg.norm(u)
        if size > 0:
            u /= size
            rest = a[k + 1:, k + 1:]
            across = rest @ u
            across -= (u @ across) * u
            rest -= 2 * (np.outer(u, across) + np.outer(across, u))
            a[k + 1:, k] -= 2 * u * (u @ a[k + 1:, k])
        mirrors.append(u)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def _count_below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues lie below each value of ``at``."""
    tiny = np.finfo(np.float64).tiny
    q = diagonal[0] - at
    below = (q < 0).astype(int)
    for d, s in zip(diagonal[1:], side * side):
        q = d - at - s / np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, each by bisection."""
    reach = np.abs(np.concatenate((side, [0]))) + np.abs(np.concatenate(([0], side)))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = _count_below(diagonal, side, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray, floor: float) -> np.ndarray:
    """Solution of (T - shift) x = right by elimination with row exchanges; pivots are ``floor`` at least."""
    n = len(diagonal)
    main, upper, second, x = diagonal - shift, np.append(side, 0.0), np.zeros(n), right.copy()
    for i in range(n - 1):
        below, below_next = side[i], upper[i + 1]
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], upper[i], second[i], main[i + 1], upper[i + 1] = (
                below, main[i + 1], below_next, upper[i] - factor * main[i + 1], -factor * below_next)
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            main[i] = main[i] if abs(main[i]) > floor else floor
            factor = below / main[i]
            main[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    main[-1] = main[-1] if abs(main[-1]) > floor else floor
    for i in range(n - 1, -1, -1):
        later = upper[i] * x[i + 1] if i + 1 < n else 0.0
        x[i] = (x[i] - later - (second[i] * x[i + 2] if i + 2 < n else 0.0)) / main[i]
        if abs(x[i]) > 1e200:  # only the direction counts
            x /= abs(x[i])
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Returns at most ``count`` of them, without those that are zero up to rounding.
    """
    norm = np.abs(matrix).max() if len(matrix) else 0.0
    if not norm > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, side, mirrors = tridiagonal(matrix / norm)
    values = leading_eigenvalues(diagonal, side, min(count, len(diagonal)))
    values = values[values > SMALLEST_SHARE * values[0]]
    size = np.abs(diagonal).max() + 2 * np.abs(np.append(side, 0.0)).max()
    found: list[np.ndarray] = []
    start, shift = 0, np.inf
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * size:
            start = k
        # Equal eigenvalues get slightly different shifts, so that they give different vectors.
        shift = min(value, shift - 8 * np.finfo(np.float64).eps * size)
        x = np.random.default_rng(k).standard_normal(len(diagonal))
        for _ in range(6):
            for earlier in found[start:]:
                x -= (earlier @ x) * earlier
            x = _solve(diagonal, side, shift, x / np.linalg.norm(x), np.finfo(np.float64).eps * size)
            x /= np.linalg.norm(x)
        for _ in range(2):
            for earlier in found[start:]:
                x -= (earlier @ x) * earlier
            x /= np.linalg.norm(x)
        found.append(x)
    vectors = np.stack(found, axis=1)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    return values * norm, vectors


# --------------------------------------------------------------------- sums

def counted(vector: str, steps: int = STEPS) -> Column:
    """A vector's entries as whole numbers of 1/``steps``, rounded down.

    Null for a vector that is null, empty or holds an entry that is null, not
    finite or too large for exact sums.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * steps) < LARGEST_ENTRY))
    return F.when((F.size(vector) > 0) & usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _added_up(parts: DataFrame) -> dict[int, np.ndarray]:
    """The tasks' arrays ``part`` added entry by entry, for each ``at``; as many as the vectors have dimensions."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": rows["at"].iloc[:1], "part": [np.sum(np.stack(rows["part"]), axis=0)]})
    return {r["at"]: np.array(r["part"]) for r in parts.groupBy("at").applyInPandas(add, parts.schema).collect()}


def _vector_sums(vectors: DataFrame) -> np.ndarray:
    """Sum of all rows' ``x``, exact."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [np.stack(b["x"]).sum(axis=0) for b in batches if len(b)]
        if parts:
            yield pd.DataFrame({"at": [0], "part": [np.sum(parts, axis=0)]})
    return _added_up(vectors.mapInPandas(sums, "at int, part array<long>"))[0]


def _covariance(vectors: DataFrame, n: int, centre: np.ndarray, onto: np.ndarray | None = None) -> np.ndarray:
    """Covariance of ``x``, or of its projection ``onto`` some directions; centred first, then multiplied."""
    width = len(centre) if onto is None else onto.shape[1]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                z = np.stack(batch["x"]) - centre
                z = z if onto is None else z @ onto
                total += z.T @ z
        if total.any():
            yield pd.DataFrame({"at": np.arange(width), "part": list(total)})
    rows = _added_up(vectors.mapInPandas(products, "at int, part array<double>"))
    return np.stack([rows.get(i, np.zeros(width)) for i in range(width)]) / n


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's place along the leading principal components, in units of their spread.

    ``vectors`` has vec_id and x, an array of whole numbers such as ``counted``
    gives. The components are fitted on every distinct x once. Returns one row
    per vector and component: vec_id, component (from 1, by falling variance),
    n (distinct vectors), deviation (squared distance of n * x from the sum of
    all distinct vectors, exact; null beyond 64 bits), whitened, explained
    (the component's share of all variance) and identity_error (how far the
    covariance of the result is from the identity at most).

    Rows without x are left out, and so are vectors of another length than
    most distinct ones have (the longer of two equally common). Repeated ids
    are further vectors. Components without any variance do not exist: equal
    vectors, a single one or an empty table give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "x").where("x is not null and size(x) > 0")
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    length = distinct.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if length is None:
        return spark.createDataFrame([], schema)
    n, fitted = length["n"], distinct.where(F.size("x") == length["width"])
    total = _vector_sums(fitted)
    covariance = _covariance(fitted, n, total / n)
    values, directions = leading_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(_covariance(fitted, n, total / n, scaled) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)
    sent = spark.sparkContext.broadcast((total, scaled))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, scaled = sent.value
        k = scaled.shape[1]
        for batch in batches:
            if batch.empty:
                continue
            x = np.stack(batch["x"])
            apart = n * x - total
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * 0.999
            deviation = pd.array((apart * apart).sum(axis=1), dtype="Int64")
            deviation[~fits] = pd.NA
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(k), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": n, "deviation": deviation.repeat(k), "whitened": ((x - total / n) @ scaled).ravel(),
                "explained": np.tile(explained, len(x)), "identity_error": error})
    return rows.where(F.size("x") == length["width"]).mapInPandas(project, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``whitened`` over the embeddings table, in steps of 1/256."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return whitened(table.select("vec_id", counted("embedding").alias("x")))
