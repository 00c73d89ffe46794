"""Whitening of vectors: their main directions, each brought to variance 1.

The main directions are the leading eigenvectors of the covariance matrix C of
the data. C itself is never built. All that happens to the data are products
C·Q with a few columns Q at a time: each task multiplies its own centred
vectors, and the sums come back. Between products a Chebyshev polynomial of C
damps everything below the directions wanted; then the columns are made
orthogonal, and a small eigenvalue problem within them (Rayleigh-Ritz) gives
the estimates. What C makes of each estimate shows how far off it is, and the
work ends when all are exact enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emojitally.functions.workers import ship_package_by_value
from emojitally.session import stage

SCALE, SHIFT = 1024, 100_000
Batches = Iterator[pa.RecordBatch]


def whole_numbers(vector: Column, scale: int = SCALE, shift: int = SHIFT) -> Column:
    """``floor(scale * c) + shift`` of each entry; null where the vector or an entry is null or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift))


def _matrix(vectors: pa.Array, width: int, missing: int) -> np.ndarray:
    """Vectors as rows of one array; ``missing`` fills up those that are too short."""
    sizes = np.diff(np.asarray(vectors.offsets))
    values = np.asarray(vectors.flatten())
    if (sizes == width).all():
        return values.reshape(len(vectors), width)
    out = np.full((len(vectors), width), missing, np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


@dataclass
class Totals:
    """Number of vectors and exact sum of each dimension."""

    n: int
    sums: np.ndarray
    missing: int = SHIFT

    def centred(self, vectors: pa.Array) -> np.ndarray:
        return _matrix(vectors, len(self.sums), self.missing) - self.sums / self.n


def _added_up(frame: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...],
              kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all batches: added up within each task, then by cell across tasks."""
    ship_package_by_value()
    dtype = np.int64 if kind == "long" else np.float64

    def run(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += part(batch)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

    cells = frame.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(shape, dtype)
    for row in cells.collect():  # as many as the shape has cells, however large the data
        out.flat[row["cell"]] = row["value"]
    return out


def dimension_totals(vectors: DataFrame, missing: int = SHIFT) -> Totals:
    """Count and sums of the whole-number arrays in ``x``."""
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0

    def part(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(_matrix(batch.column("x"), width, missing).sum(0), len(batch))

    found = _added_up(vectors.select("x"), part, (width + 1,), "long")
    return Totals(int(found[-1]), found[:-1], missing)


def covariance_product(vectors: DataFrame, totals: Totals) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance of ``x`` by some columns, in one pass over the data."""
    rows = vectors.select("x")

    def multiply(columns: np.ndarray) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            centred = totals.centred(batch.column("x"))
            return centred.T @ (centred @ columns)

        return _added_up(rows, part, columns.shape) / totals.n

    return multiply


def _lowest_eigenvalue(multiply: Callable, width: int, steps: int, rng: np.random.Generator) -> float:
    """A value below nearly all eigenvalues, by a few Lanczos steps."""
    basis = np.zeros((width, 0))
    vector, diagonal, beside = rng.normal(size=width), [], [0.0]
    for _ in range(min(steps, width)):
        vector = vector / np.linalg.norm(vector)
        basis = np.column_stack([basis, vector])
        product = multiply(vector[:, None])[:, 0]
        diagonal.append(vector @ product)
        for _ in range(2):  # twice keeps the basis orthogonal in spite of rounding
            product = product - basis @ (basis.T @ product)
        vector = product
        beside.append(float(np.linalg.norm(product)))
        if beside[-1] <= 1e-10 * abs(diagonal[0]):
            break
    inner = beside[1:-1]
    values, ways = np.linalg.eigh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
    return max(0.0, values[0] - beside[-1] * abs(ways[-1, 0]))


def leading_directions(multiply: Callable[[np.ndarray], np.ndarray], width: int, count: int, degree: int = 8,
                       tolerance: float = 1e-13, most_sweeps: int = 60, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns, of a symmetric matrix without
    negative eigenvalues that is only known by its products.

    Each estimate is certified: ``|C v - e v|`` is at most ``tolerance`` times the
    largest eigenvalue. Raises an error if that is not reached.
    """
    count = min(count, width)
    block = min(width, 4 * count)
    rng = np.random.default_rng(seed)
    columns = np.linalg.qr(rng.normal(size=(width, block)))[0]
    low = _lowest_eigenvalue(multiply, width, 10, rng) if block < width else 0.0
    for _ in range(most_sweeps):
        product = multiply(columns)
        inner = columns.T @ product
        values, ways = np.linalg.eigh((inner + inner.T) / 2)
        values, ways = values[::-1], ways[:, ::-1]
        columns, product = columns @ ways, product @ ways
        misses = np.linalg.norm(product - columns * values, axis=0)[:count]
        if (misses <= tolerance * max(values[0], 1e-300)).all():
            return values[:count], columns[:, :count] / np.linalg.norm(columns[:, :count], axis=0)
        # The polynomial stays within 1 between the two edges and grows steeply above the upper one.
        high = max(values[-1], 1e-9 * values[0])
        middle, half = (high + min(low, high)) / 2, max((high - low) / 2, 1e-6 * values[0])
        before, now = columns, (product - middle * columns) / half
        for _ in range(degree - 1):
            before, now = now, 2 / half * (multiply(now) - middle * now) - before
        columns = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    raise ArithmeticError(f"no exact directions after {most_sweeps} sweeps; largest miss {misses.max():g}")


def _exact_squares(far: np.ndarray) -> pa.Array:
    """The sum of squares of each row in whole numbers; null where 64 bits cannot hold it."""
    largest = int(np.abs(far).max(initial=0))
    if largest ** 2 * max(1, far.shape[1]) < 1 << 63:
        return pa.array((far ** 2).sum(1))
    sums = (far.astype(object) ** 2).sum(1)
    return pa.array([int(total) if total < 1 << 63 else None for total in sums], pa.int64())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 8) -> DataFrame:
    """A row for each usable vector and each of its ``count`` first components.

    Columns: the key, ``component`` (from 1, by falling variance), ``n`` (vectors
    used), ``deviation`` (sum over dimensions of ``(n * x - sum) ** 2``, null beyond
    64 bits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of all whitened values is from the
    identity at most).

    The fit uses every vector, as whole numbers (`whole_numbers`). Vectors that are
    null or hold null, infinite or NaN entries are left out. Shorter vectors count
    as 0 where entries are missing. A null or repeated key stays as it is.
    Directions without variance have no component: vectors that are all equal,
    or an empty table, give an empty result. Other columns are ignored.
    """
    kind = vectors.schema[key].dataType.simpleString()
    usable = stage(vectors.select(F.col(key), whole_numbers(F.col(vector)).alias("x")).filter("x is not null"))
    schema = f"{key} {kind}, deviation long, whitened array<double>"
    totals = dimension_totals(usable)
    width = len(totals.sums)
    values, directions, variance = np.empty(0), np.empty((width, 0)), 0.0
    if totals.n and width:
        variance = float(_added_up(usable.select("x"), lambda batch: (totals.centred(batch.column("x")) ** 2).sum(0),
                                   (width,)).sum()) / totals.n
    if variance:
        values, directions = leading_directions(covariance_product(usable, totals), width, count)
        some = values > 1e-10 * values[0]
        values, directions = values[some], directions[:, some]
    project = directions / np.sqrt(values)

    def projected(batches: Batches) -> Batches:
        for batch in batches:
            x = _matrix(batch.column("x"), width, totals.missing)
            white = totals.centred(batch.column("x")) @ project
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_pydict({
                key: batch.column(key), "deviation": _exact_squares(totals.n * x - totals.sums),
                "whitened": pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))})

    ship_package_by_value()
    white = usable.mapInArrow(projected, schema) if len(values) else usable.select(
        key, F.lit(None).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    explained = F.array(*[F.lit(float(value / variance)) for value in values])
    return (white.select(key, "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(key, (F.col("place") + 1).alias("component"), F.lit(totals.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, "place").alias("explained") if len(values) else
                    F.lit(None).cast("double").alias("explained"),
                    F.lit(_identity_error(usable, totals, project)).alias("identity_error")))


def _identity_error(vectors: DataFrame, totals: Totals, project: np.ndarray) -> float:
    """The largest entry of (covariance of the whitened values - identity), measured on all vectors."""
    size = project.shape[1]
    if not size:
        return 0.0

    def part(batch: pa.RecordBatch) -> np.ndarray:
        white = totals.centred(batch.column("x")) @ project
        return np.vstack([white.T @ white, white.sum(0)])

    found = _added_up(vectors.select("x"), part, (size + 1, size)) / totals.n
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(size)).max())
