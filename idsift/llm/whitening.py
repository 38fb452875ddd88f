"""Whitening of embeddings along their strongest directions of variance.

Vectors are rounded down to a grid first, so repeats are exact and every distinct
vector counts once, however many copies it has.  The covariance is never built.  A
few directions are multiplied with it instead, in passes over the stored vectors:

1. A short Lanczos run bounds the smallest variance.
2. A Chebyshev polynomial of the covariance, one pass per degree, damps all directions
   with less variance than the block's weakest and blows up those above.
3. QR and a Rayleigh-Ritz step turn the block into estimates.  They are done when
   each residual certifies its direction, or when rounding keeps it from shrinking.

Only matrices of the block's size travel between tasks and the driver.

Vectors that are null, or hold a null, NaN or infinity, are left out.  Shorter vectors
count as filled up with zeros.  Repeated rows are each whitened.  Directions without
variance are left out, so a table with fewer than two distinct vectors, or none, gives
an empty result.  Other columns are never looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.llm.shared import stored
from idsift.session import ship_package

GRID = 256
COMPONENTS = 4
# Directions iterated for each one wanted; more of them part close variances sooner.
BLOCK_FACTOR = 4
DEGREE = 12
LANCZOS_STEPS = 10
MAX_CYCLES = 60
# Residuals relative to the largest variance: what is aimed for, and what must be reached.
AIM, CERTIFIED = 1e-13, 1e-9
SEED = 13


def on_grid(vector: Column, grid: int = GRID) -> Column:
    """The vector's entries as whole multiples of 1 / ``grid``; null for an unusable vector."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * grid)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrow lists as the rows of an integer matrix."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if width and (sizes == width).all():
        return values.reshape(-1, width)
    filled = np.zeros((len(sizes), width), np.int64)
    filled[np.arange(width) < sizes[:, None]] = values
    return filled


@dataclass
class DistinctVectors:
    """Every distinct vector once, stored as packed integer matrices for repeated passes."""

    blocks: DataFrame
    width: int
    count: int = 0
    sums: np.ndarray | None = None

    @classmethod
    def of(cls, vectors: DataFrame) -> DistinctVectors:
        """From a column ``x`` of integer vectors; null ones are left out."""
        ship_package(vectors.sparkSession)
        width = vectors.agg(F.coalesce(F.max(F.size("x")), F.lit(0))).first()[0]
        missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))
        distinct = vectors.where("x is not null").select(F.concat("x", missing).alias("x")).distinct()

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _matrix(batch.column(0), width)
                if not rows.size:
                    continue
                dtype = np.result_type(np.min_scalar_type(rows.min()), np.min_scalar_type(rows.max()), np.int8)
                yield pa.RecordBatch.from_pydict({"dtype": [dtype.str], "rows": [rows.astype(dtype).tobytes()]})

        packed = cls(stored(distinct.mapInArrow(pack, "dtype string, rows binary"), "distinct-vectors"), max(width, 1))
        sums = packed.total(lambda x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]))
        if sums is not None:
            packed.sums, packed.count = sums[0], int(sums[1][0])
        return packed

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
        """The sum of ``part`` over all blocks, added up in the order of the tasks."""
        width = self.width

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                for dtype, rows in zip(*(column.to_pylist() for column in batch.columns)):
                    one = part(np.frombuffer(rows, dtype).reshape(-1, width).astype(np.int64))
                    found = one if found is None else found + one
            if found is not None:
                yield pa.RecordBatch.from_pydict({"sum": [found.tobytes()], "dtype": [found.dtype.str], "height": [len(found)]})

        parts = self.blocks.mapInArrow(add, "sum binary, dtype string, height long").collect()
        return sum((np.frombuffer(p["sum"], p.dtype).reshape(p.height, -1) for p in parts[1:]),
                   np.frombuffer(parts[0]["sum"], parts[0].dtype).reshape(parts[0].height, -1)) if parts else None

    def centred(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The mean of ``part`` over the vectors less their mean."""
        mean = self.sums / self.count
        return self.total(lambda x: part(x - mean)) / self.count

    def times_covariance(self, directions: np.ndarray) -> np.ndarray:
        return self.centred(lambda z: z.T @ (z @ directions))


@dataclass
class Whitening:
    """Fitted directions (columns) with their variances, and what they were fitted on."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _least_variance(vectors: DistinctVectors, random: np.random.Generator) -> float:
    """A lower bound of all variances: the smallest Lanczos estimate less its residual."""
    basis = [start := random.standard_normal(vectors.width)]
    basis[0] = start / np.linalg.norm(start)
    diagonal, beside = [], []
    for _ in range(min(LANCZOS_STEPS, vectors.width)):
        new = vectors.times_covariance(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ new)
        for _ in range(2):
            new = new - np.array(basis).T @ (np.array(basis) @ new)
        beside.append(np.linalg.norm(new))
        if beside[-1] <= AIM * max(diagonal):
            break
        basis.append(new / beside[-1])
    tridiagonal = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, np.linalg.eigvalsh(tridiagonal)[0] - beside[-1])


def _filtered(vectors: DistinctVectors, block: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: small on [low, high], scaled to 1 at ``top``."""
    centre, half = (low + high) / 2, (high - low) / 2
    first = scale = half / (top - centre)
    before, now = block, (vectors.times_covariance(block) - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        raised = (vectors.times_covariance(now) - centre * now) * (2 * following / half)
        before, now, scale = now, raised - scale * following * before, following
    return now


def fit_whitening(vectors: DistinctVectors, components: int = COMPONENTS) -> Whitening | None:
    """The ``components`` directions of largest variance; None where nothing varies."""
    if vectors.count < 2:
        return None
    random = np.random.default_rng(SEED)
    wanted = min(components, vectors.width)
    size = min(vectors.width, BLOCK_FACTOR * components)
    low = _least_variance(vectors, random) if size < vectors.width else 0.0
    block, best, stalled = random.standard_normal((vectors.width, size)), np.inf, 0
    for _ in range(MAX_CYCLES):
        block = np.linalg.qr(block)[0]
        image = vectors.times_covariance(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / max(values[0], np.finfo(float).tiny)
        stalled = 0 if residual < best / 2 else stalled + 1
        if residual <= best:
            best, directions, variances = residual, block[:, :wanted], values[:wanted]
        high = values[-1]
        if best <= AIM or (best <= CERTIFIED and stalled > 1):
            break
        # Where nothing is left to damp, a plain multiplication does.
        block = _filtered(vectors, block, low, high, values[0]) if low < high < values[0] else image
    if best > CERTIFIED:
        raise ArithmeticError(f"the directions did not settle: residual {best:.1e} of the largest variance")
    varied = variances > vectors.width * np.finfo(float).eps * variances[0]
    if not varied.any():
        return None
    directions, variances = directions[:, varied], variances[varied]
    scaled = directions / np.sqrt(variances)
    total = vectors.centred(lambda z: np.array([[np.square(z).sum()]]))[0, 0]
    spread = vectors.centred(lambda z: (w := z @ scaled).T @ w)
    error = np.abs(spread - np.eye(len(variances))).max()
    return Whitening(vectors.count, vectors.sums, directions, variances, float(total), float(error))


def whiten(rows: DataFrame, fitted: Whitening, vector: str = "x") -> DataFrame:
    """Add ``whitened``, one value per direction, and ``deviation`` from the mean to integer vectors.

    ``deviation`` is exact: the squared length of count times the vector less the sums.
    It is null where it exceeds a 64-bit integer.  Older columns of both names are replaced."""
    scaled = fitted.directions / np.sqrt(fitted.variances)
    count, sums, mean = fitted.count, fitted.sums, fitted.sums / fitted.count

    @F.arrow_udf("whitened array<double>, deviation long")
    def apply(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors, len(sums))
        largest = len(sums) * (count * np.abs(x).max(initial=0) + float(np.abs(sums).max())) ** 2
        whole = np.int64 if largest < 2**62 else object
        squares = np.square(count * x.astype(whole) - sums.astype(whole)).sum(axis=1)
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(((x - mean) @ scaled).ravel())),
             pa.array([int(s) if s < 2**63 else None for s in squares], pa.int64())], ["whitened", "deviation"])

    found = apply(F.col(f"`{vector}`"))
    return rows.where(F.col(f"`{vector}`").isNotNull()).withColumn("_found", found).withColumns(
        {"whitened": F.col("_found.whitened"), "deviation": F.col("_found.deviation")}).drop("_found")


def whitened_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates, one row per direction, with the fit's quality."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    rows = table.select("vec_id", on_grid(F.col("embedding")).alias("x")).where("x is not null")
    fitted = fit_whitening(DistinctVectors.of(rows))
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if fitted is None:
        types = ["long", "int", "long", "long", "double", "double", "double"]
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(columns, types)))
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    placed = whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
