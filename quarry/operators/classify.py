"""Multiclass classification on ``array<double>`` features.

* RBF-kernel SVMs are approximated with random Fourier features (Rahimi and
  Recht, 2007): z = sqrt(2/D) cos(Wx + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi),
  followed by MLlib ``LinearSVC`` with regParam = 1 / (C n).  The feature map
  is a vectorised pandas UDF (Arrow batches).
* ``LinearSVC`` reads the rows for every step of every SVM.  To compare many
  settings, ``fit_svms`` lowers the same loss for all their SVMs in shared passes.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Generator, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.session import cut_lineage, sized_cache

PARTS = 100              # partial sums that are added up in one place
ROWS_PER_TASK = 10_000


# --- random Fourier features ----------------------------------------------------------

def rff_params(dim: int, gamma: float, n_features: int = 128, seed: int = 42):
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_features, dim))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_features)
    return w, b


def fourier(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    return math.sqrt(2.0 / len(b)) * np.cos(x @ w.T + b)


def rff_column(features: str, w: np.ndarray, b: np.ndarray) -> Column:
    @F.pandas_udf(ArrayType(DoubleType()))
    def rff(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        return pd.Series(list(fourier(np.stack(x.to_numpy()).astype(float), w, b)))

    return rff(F.col(features))


def _with_vector(df: DataFrame, features: str, w, b) -> DataFrame:
    return df.withColumn("_fv", array_to_vector(rff_column(features, w, b)))


def fit_svm_one_vs_all(train: DataFrame, features: str, label: str, classes: Sequence[str],
                       c: float = 100.0, gamma: float = 0.01, n_features: int = 128, seed: int = 42,
                       max_iter: int = 100, parallelism: int = 4, tol: float = 1e-4):
    """One linear SVM on Fourier features per class against the rest."""
    dim = len(train.select(features).first()[0])
    w, b = rff_params(dim, gamma, n_features, seed)
    data, n = sized_cache(_with_vector(train, features, w, b).select("_fv", label))

    def fit(cls):
        d = data.withColumn("_y", (F.col(label) == cls).cast("double"))
        return LinearSVC(featuresCol="_fv", labelCol="_y", regParam=1.0 / (c * n), maxIter=max_iter,
                         tol=tol, standardization=False).fit(d)

    with ThreadPoolExecutor(parallelism) as pool:
        models = list(pool.map(fit, classes))
    data.unpersist()
    return {"kind": "ova", "w": w, "b": b, "classes": list(classes),
            "coef": [np.array(m.coefficients.toArray()) for m in models], "icpt": [m.intercept for m in models]}


def fit_svm_one_vs_one(train: DataFrame, features: str, label: str, classes: Sequence[str],
                       c: float = 50.0, gamma: float = 0.01, n_features: int = 128, seed: int = 42,
                       max_iter: int = 100, parallelism: int = 6, tol: float = 1e-4):
    """One linear SVM on Fourier features per pair of classes."""
    dim = len(train.select(features).first()[0])
    w, b = rff_params(dim, gamma, n_features, seed)
    data, _ = sized_cache(_with_vector(train, features, w, b).select("_fv", label))
    pairs = list(combinations(sorted(classes), 2))

    def fit(pair):
        a, bb = pair
        d = data.where(F.col(label).isin(a, bb)).withColumn("_y", (F.col(label) == a).cast("double"))
        n = d.count()
        return LinearSVC(featuresCol="_fv", labelCol="_y", regParam=1.0 / (c * max(n, 1)), maxIter=max_iter,
                         tol=tol, standardization=False).fit(d)

    with ThreadPoolExecutor(parallelism) as pool:
        models = list(pool.map(fit, pairs))
    data.unpersist()
    return {"kind": "ovo", "w": w, "b": b, "classes": sorted(classes), "pairs": pairs,
            "coef": [np.array(m.coefficients.toArray()) for m in models], "icpt": [m.intercept for m in models]}


# --- many support vector machines at once ---------------------------------------------

def _steps(x: np.ndarray, max_iter: int, tol: float, memory: int = 10, window: int = 20) -> Generator:
    """L-BFGS as a dialogue: yields a point, is sent the value and gradient there, and returns the lowest point.

    Stops after ``max_iter`` steps, or when the last ``window`` of them lowered
    the value by no more than ``tol`` times its start.
    """
    value, grad = yield x
    values, pairs = [value], deque(maxlen=memory)
    for _ in range(max_iter):
        way, shares = -grad, []
        for s, y in reversed(pairs):
            shares.append(s @ way / (s @ y))
            way = way - shares[-1] * y
        if pairs:
            way = way * (s0 @ y0 / (y0 @ y0))
        for (s, y), share in zip(pairs, reversed(shares)):
            way = way + (share - y @ way / (s @ y)) * s
        slope, low, high = grad @ way, 0.0, math.inf
        size = 1.0 if pairs else 1.0 / max(1.0, math.sqrt(grad @ grad))
        for _ in range(30):                     # neither too long (no descent) nor too short (still as steep)
            new_value, new_grad = yield x + size * way
            if new_value > value + 1e-4 * size * slope:
                high = size
            elif new_grad @ way < 0.9 * slope:
                low = size
            else:
                break
            size = 2 * low if high == math.inf else (low + high) / 2
        if new_value >= value:
            break
        s0, y0 = size * way, new_grad - grad
        if s0 @ y0 > 0:
            pairs.append((s0, y0))
        x, value, grad = x + s0, new_value, new_grad
        values.append(value)
        if len(values) > window and values[-1 - window] - value <= tol * values[0]:
            break
    return x


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = np.asarray(batch.column(1).flatten(), float).reshape(batch.num_rows, -1)
        rows = np.column_stack([batch.column(0).to_numpy(), points])
        yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], names=["block"])


def _sums(blocks: DataFrame, tasks: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of the flat array that ``measure`` makes of the numbers in one."""
    def add(make: Callable[[np.ndarray], np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for value in (v for batch in batches for v in batch.column(0)):
            total = total + make(np.frombuffer(value.as_buffer()))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    parts = blocks.mapInArrow(partial(add, measure), "part binary")
    if tasks > PARTS:                           # add up in tasks first, so that few sums reach the driver
        parts = parts.repartition(-(-tasks // PARTS)).mapInArrow(partial(add, np.asarray), "part binary")
    return np.sum([np.frombuffer(r["part"]) for r in parts.collect()], axis=0)


def fit_svms(train: DataFrame, features: str, label: str, classes: Sequence[str], settings: Sequence[tuple[str, float, float]],
             n_features: int = 128, seed: int = 42, max_iter: int = 100, tol: float = 1e-4) -> list[dict]:
    """One model per setting (``one_vs_all`` or ``one_vs_one``, C, gamma), all fitted in shared passes over the rows.

    A model has one linear SVM on Fourier features per class against the rest, or
    per pair of classes.  Each pass measures every SVM at its own next point, so
    the number of passes doesn't grow with the settings or the classes.
    """
    classes = list(classes)
    pairs = list(combinations(sorted(classes), 2))
    place = F.coalesce(F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)), F.lit(0)) - 1
    rows = train.select(place.cast("double").alias("place"), features)
    counts = {int(r["place"]): r["count"] for r in rows.groupBy("place").count().collect()}
    n, dim = sum(counts.values()), len(train.select(features).first()[0])
    tasks = -(-n // ROWS_PER_TASK)
    blocks = cut_lineage(rows.repartition(tasks).mapInArrow(_blocks, "block binary"))

    gammas = sorted({gamma for _, _, gamma in settings})
    maps = [rff_params(dim, gamma, n_features, seed) for gamma in gammas]

    def moments(block: np.ndarray) -> np.ndarray:
        mapped = [fourier(block.reshape(-1, dim + 1)[:, 1:], w, b) for w, b in maps]
        return np.ravel([(z.sum(axis=0), (z * z).sum(axis=0)) for z in mapped])

    mean, square = _sums(blocks, tasks, moments).reshape(len(maps), 2, n_features).swapaxes(0, 1) / n
    spread = np.sqrt(np.maximum(square - mean * mean, 0))
    spread[spread < 1e-6] = np.inf              # a constant feature gets no weight

    # Per SVM: its map, the side of each class (1, -1, or 0 for left out; last: any other label), its number of rows and C.
    svms = []
    for kind, c, gamma in settings:
        for one, other in [(cls, None) for cls in classes] if kind == "one_vs_all" else pairs:
            rest = -1 if other is None else 0
            side = np.array([1 if cls == one else -1 if cls == other else rest for cls in classes] + [rest])
            svms.append((gammas.index(gamma), side, sum(k for at, k in counts.items() if side[at]), c))

    searches = [_steps(np.zeros(n_features + 1), max_iter, tol) for _ in svms]
    points, solved = {i: next(search) for i, search in enumerate(searches)}, {}
    while points:
        groups = [(at, [i for i in points if svms[i][0] == at]) for at in range(len(maps))]
        asked = [(*maps[at], mean[at], spread[at], np.array([svms[i][1] for i in group]).T, np.array([points[i] for i in group]).T)
                 for at, group in groups if group]

        def hinge(block: np.ndarray, asked=asked) -> np.ndarray:
            """Per SVM: loss, and its slope by every weight and the intercept."""
            block = block.reshape(-1, dim + 1)
            out = []
            for w, b, middle, scale, sides, weights in asked:
                z = (fourier(block[:, 1:], w, b) - middle) / scale
                side = sides[block[:, 0].astype(int)]
                short = np.where(side == 0, 0, np.maximum(1 - side * (z @ weights[:-1] + weights[-1]), 0))
                pull = -side * (short > 0.0)
                out.append(np.vstack([short.sum(axis=0), z.T @ pull, pull.sum(axis=0)]).T.ravel())
            return np.concatenate(out)

        sums = _sums(blocks, tasks, hinge).reshape(len(points), -1)
        for i, total in zip([i for _, group in groups for i in group], sums):
            at, _, held, c = svms[i]
            weights = points[i][:-1] / spread[at]
            value = (total[0] + weights @ weights / (2 * c)) / held
            slope = (total[1:] + np.append(weights / spread[at] / c, 0)) / held
            try:
                points[i] = searches[i].send((value, slope))
            except StopIteration as end:
                solved[i] = end.value
                del points[i]

    models, at = [], 0
    for kind, _, gamma in settings:
        m = gammas.index(gamma)
        mine = [solved[i] for i in range(at, at + len(classes if kind == "one_vs_all" else pairs))]
        at += len(mine)
        coef = [x[:-1] / spread[m] for x in mine]
        model = {"kind": "ova", "classes": classes} if kind == "one_vs_all" else {"kind": "ovo", "classes": sorted(classes), "pairs": pairs}
        models.append(model | {"w": maps[m][0], "b": maps[m][1], "coef": coef, "icpt": [x[-1] - k @ mean[m] for x, k in zip(mine, coef)]})
    return models


def _margins(z: Column, coef: np.ndarray, icpt: float) -> Column:
    return F.aggregate(F.zip_with(z, F.array(*[F.lit(float(v)) for v in coef]), lambda a, b: a * b),
                       F.lit(float(icpt)), lambda acc, x: acc + x)


def predict_svm(model: dict, df: DataFrame, features: str, out: str = "prediction") -> DataFrame:
    """Largest margin (one-vs-all) or most votes, ties to the smallest class (one-vs-one)."""
    z = df.withColumn("_z", rff_column(features, model["w"], model["b"]))
    margins = [_margins(F.col("_z"), cf, ic) for cf, ic in zip(model["coef"], model["icpt"])]
    classes = model["classes"]
    if model["kind"] == "ova":
        best = F.array_max(F.array(*[F.struct(m.alias("m"), F.lit(-i).alias("ni")) for i, m in enumerate(margins)]))
        idx = -best["ni"]
    else:
        votes = {c: F.lit(0) for c in classes}
        for (a, b), m in zip(model["pairs"], margins):
            votes[a] = votes[a] + F.when(m > 0, 1).otherwise(0)
            votes[b] = votes[b] + F.when(m > 0, 0).otherwise(1)
        best = F.array_max(F.array(*[F.struct(votes[c].alias("v"), F.lit(-i).alias("ni"))
                                     for i, c in enumerate(classes)]))
        idx = -best["ni"]
    names = F.array(*[F.lit(c) for c in classes])
    return z.withColumn(out, F.element_at(names, idx + 1)).drop("_z")


# --- evaluation ----------------------------------------------------------------------------

def confusion_matrix(pred: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Counts of true by predicted over the true labels' classes, zero-filled."""
    counts = pred.groupBy(F.col(label).alias("true_segment"), F.col(prediction).alias("predicted_segment")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    labels = pred.select(F.col(label).alias("true_segment")).distinct()
    # the grid is classes x classes: both sides are the distinct labels
    grid = labels.crossJoin(labels.select(F.col("true_segment").alias("predicted_segment")))
    return grid.join(counts, ["true_segment", "predicted_segment"], "left") \
        .select("true_segment", "predicted_segment", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def classification_report(pred: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    cls = pred.select(F.col(label).alias("segment")).union(pred.select(F.col(prediction))).distinct()
    per = pred.select(F.col(label).alias("t"), F.col(prediction).alias("p"))
    stats = cls.join(per.groupBy(F.col("t").alias("segment")).agg(F.count(F.lit(1)).alias("support"),
                                                                   F.count_if(F.col("t") == F.col("p")).alias("tp")),
                     "segment", "left") \
        .join(per.groupBy(F.col("p").alias("segment")).agg(F.count(F.lit(1)).alias("npred")), "segment", "left") \
        .fillna(0, ["support", "tp", "npred"])
    prec = F.when(F.col("npred") > 0, F.col("tp") / F.col("npred")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    stats = stats.withColumn("precision", prec).withColumn("recall", rec) \
        .withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                    .otherwise(0.0))
    stats = stats.where(F.col("support") > 0)
    rows = stats.select("segment", "precision", "recall", "f1", F.col("support").cast("bigint"))
    tot = stats.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"))
    acc = tot.select(F.lit("accuracy").alias("segment"), *[(F.col("tp") / F.col("n")).alias(c)
                                                           for c in ("precision", "recall", "f1")],
                     F.col("n").cast("bigint").alias("support"))
    macro = stats.agg(F.lit("macro avg").alias("segment"), F.avg("precision").alias("precision"),
                      F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                      F.sum("support").cast("bigint").alias("support"))
    weighted = stats.agg(F.lit("weighted avg").alias("segment"),
                         *[(F.sum(F.col(c) * F.col("support")) / F.sum("support")).alias(c)
                           for c in ("precision", "recall", "f1")],
                         F.sum("support").cast("bigint").alias("support"))
    return rows.unionByName(acc).unionByName(macro).unionByName(weighted)


def accuracy(pred: DataFrame, label: str, prediction: str = "prediction") -> float:
    r = pred.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).collect()[0][0]
    return float(r or 0.0)

