"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X.  The method builds two
orthonormal bases, alternating the products Xv and X'u, in which X is a small
bidiagonal matrix; that matrix's singular value decomposition gives the
principal components and the deviations along them.  Each new direction is
orthogonalised against all earlier ones.

X stays distributed, in blocks of many rows.  A vector u has an entry per row of
X, but it always is X times a short vector, so tasks work out its entries as
they read the rows: one pass per step gives both products, and nothing longer
than a row reaches the driver.  Blocks are checkpointed, so a lost executor
costs one task's share of a pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage
from quarry.sources.tables import read_any

COMPONENTS = 4
TASK_BYTES = 16 << 20    # of vectors that a task multiplies
PARTS = 1000             # partial sums that are added up in one place
GRID = 256               # vectors are rounded down to multiples of 1/GRID
TOLERANCE = 1e-14        # residual of a settled component, relative to the largest deviation
FLAT = 1e-12             # a component with a smaller share of the largest deviation has no direction


class Whitening(NamedTuple):
    """A fitted whitening: count and exact sums of the fitted vectors, and components as columns."""
    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            values = batch.column(0).flatten().to_numpy().astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], names=["block"])


def _summed(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``measure`` gives for each: an array of fixed length."""
    def add(batches: Iterator[pa.RecordBatch], values: Callable[[pa.Scalar], np.ndarray]) -> Iterator[pa.RecordBatch]:
        parts = [values(row) for batch in batches for row in batch.column(0)]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0)], pa.list_(pa.float64()))], names=["part"])

    sums = blocks.mapInArrow(lambda batches: add(
        batches, lambda row: measure(np.frombuffer(row.as_buffer(), "<i8").reshape(-1, width))), "part array<double>")
    tasks = blocks.rdd.getNumPartitions()
    if tasks > PARTS:                                       # add up in tasks first, so that few sums reach the driver
        sums = sums.repartition(-(-tasks // PARTS)).mapInArrow(lambda batches: add(
            batches, lambda row: row.values.to_numpy()), "part array<double>")
    return np.sum([r["part"] for r in sums.collect()], axis=0)


def _without(w: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``w`` made orthogonal to the unit vectors of ``basis``; twice, against rounding."""
    if basis:
        b = np.array(basis)
        for _ in range(2):
            w = w - (b @ w) @ b
    return w


def leading_components(gram: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Deviations (falling) and directions (columns) of the ``count`` leading components of X.

    ``gram(q)`` gives X'(Xq).  Bidiagonalisation goes on until the leading
    components have settled, is then started again from a new direction, so that
    none of several equal ones is missed, and ends once those have settled too.
    """
    rng = np.random.default_rng(0)
    v = rng.normal(size=width)
    right, short, seen = [v / np.linalg.norm(v)], [], []     # v; short p with u = Xp; X'u
    diagonal, above, start, settled = [], [], 0, None
    while True:
        q = right[-1] - above[-1] * short[-1] if above and above[-1] else right[-1]
        g = gram(q)
        for _ in range(2 if short else 0):                  # u against all earlier ones: u'Xq = p'X'Xq
            c = np.array(short) @ g
            q, g = q - c @ np.array(short), g - c @ np.array(seen)
        alpha = np.sqrt(max(0.0, q @ g))
        top = max([alpha, *diagonal])
        if alpha > FLAT * top:
            short, seen = [*short, q / alpha], [*seen, g / alpha]
            rest = _without(seen[-1] - alpha * right[-1], right)
        else:                                               # this direction adds nothing: X has no more rank here
            alpha, rest = 0.0, np.zeros(width)
            short, seen = [*short, np.zeros(width)], [*seen, np.zeros(width)]
        diagonal.append(alpha)
        beta = float(np.linalg.norm(rest))
        left, deviations, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        wanted = deviations[:count]
        open_ends = beta * np.abs(left[-1])
        own = np.argmax(np.linalg.norm(left[start:], axis=0) > 0.5) if start else 0
        done = (open_ends[:count] <= TOLERANCE * top).all() and open_ends[own] <= TOLERANCE * top
        if len(diagonal) == width or done and settled is not None and len(settled) == len(wanted) and np.allclose(
                settled, wanted, rtol=1e-12, atol=FLAT * top):
            return wanted, np.array(right).T @ turned[:count].T
        if done or beta <= FLAT * top:
            settled, beta, start = (wanted if done else settled), 0.0, len(diagonal)
            rest = _without(rng.normal(size=width), right)
        right.append(rest / np.linalg.norm(rest))
        above.append(beta)


def fit_whitening(grid: DataFrame, width: int, count: int = COMPONENTS) -> Whitening:
    """Fit on the distinct vectors of column ``x``: arrays of ``width`` whole numbers."""
    fitted = cut_lineage(grid.select("x").distinct())
    totals = (fitted.select(F.posexplode("x").alias("place", "value")).groupBy("place")
              .agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).orderBy("place").collect())
    n, sums = totals[0]["n"], [int(r["total"]) for r in totals]
    blocks = cut_lineage(fitted.mapInArrow(_blocks, "block binary")).coalesce(1 + n * width * 8 // TASK_BYTES)
    mean = np.array([s / n for s in sums])
    total = float(_summed(blocks, width, lambda x: np.array([((x - mean) ** 2).sum()]))[0])

    def gram(q: np.ndarray) -> np.ndarray:
        def products(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred @ q) @ centred
        return _summed(blocks, width, products)

    if total == 0:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    deviations, directions = leading_components(gram, width, min(count, width))
    sound = deviations > 1e-7 * deviations[0]
    variances, directions = deviations[sound] ** 2 / n, directions[:, sound]

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ directions / np.sqrt(variances)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    k = len(variances)
    found = _summed(blocks, width, moments) / n
    covariance = found[k:].reshape(k, k) - np.outer(found[:k], found[:k])
    return Whitening(n, sums, directions, variances, total / n, float(np.abs(covariance - np.eye(k)).max()))


def _project(model: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, width, k = model.count, len(model.sums), len(model.variances)
        mean, turn = np.array([s / n for s in model.sums]), model.components / np.sqrt(model.variances)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, width)
            # whole numbers of any size where 64 bits might not do
            bound = n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
            kind = np.int64 if bound * bound * width < 1 << 63 else object
            deviation = ((x.astype(kind) * n - np.array(model.sums, kind)) ** 2).sum(axis=1)
            white = (x - mean) @ turn
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * k, pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(deviation.tolist(), pa.int64()), lists],
                                             names=["vec_id", "deviation", "white"])
    return run


def on_grid(vector: Column, steps: int = GRID) -> Column:
    """The vector in whole steps of 1/``steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def whiten_vectors(table: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of ``embedding`` along the leading ``count`` components.

    Returns for every row and component ``vec_id``, ``component`` (from 1),
    ``n`` (distinct vectors that were fitted), ``deviation`` (exact squared
    distance of n times the vector from the sum of all), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity).  Vectors are taken in whole steps of 1/256.

    * Vectors that are null, empty, or hold null or non-finite entries have no rows.
    * Equal vectors are fitted once and returned as often as they occur, also
      under one id or a null id.
    * Vectors of each length are fitted apart, as there is no covariance between lengths.
    * Without variance (a single distinct vector) there are no components and no
      rows; with fewer independent directions than ``count`` there are fewer components.
    * ``deviation`` is an error where it exceeds 64 bits.
    * Other columns are ignored; an empty table gives an empty result.
    """
    entries = F.col("embedding")
    sound = F.size(entries) > 0
    sound &= F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = cut_lineage(table.where(F.coalesce(sound, F.lit(False)))
                       .select(F.col("vec_id").cast("bigint").alias("vec_id"), on_grid(entries).alias("x")))
    widths = [r["width"] for r in grid.select(F.size("x").alias("width")).distinct().orderBy("width").collect()]
    result = table.sparkSession.createDataFrame(
        [], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    for width in widths:
        own = grid.where(F.size("x") == width)
        model = fit_whitening(own, width, count)
        shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
        result = result.union(
            own.mapInArrow(_project(model), "vec_id bigint, deviation bigint, white array<double>")
            .select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("bigint"), "deviation", "whitened",
                    shares[F.col("place")], F.lit(model.identity_error)))
    return result


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``embeddings`` whitened along their four leading components."""
    return whiten_vectors(read_any(spark, data_dir, "embeddings"))
