"""Toxicity severity of documents by cumulative-link ordinal regression.

Severity grades are ordered: 0 for clean text, then rising steps.  One weight
per text feature is shared by all steps; only the thresholds between grades
differ.  The model gives each document the probability of reaching each grade,
and their sum is its expected severity.

Features are hashed words and word beginnings (which cover inflected forms).
Those that mark toxic text are picked by counts over a labelled sample of
bounded size; whole texts are read, for fitting and for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import text_buffer, text_slices, word_hashes
from quarry.sources.tables import read_any

SAMPLE_ROWS = 12_000       # labelled rows of each class that a fit reads at most
PREFIX_BYTES = (4, 5)      # word beginnings that count as features
GRADES = 3                 # grades above clean
MIN_ASSOCIATION = 14.0     # likelihood-ratio statistic that a feature needs
MIN_RATIO = 10.0           # how much more frequent it must be in toxic rows

# letters are ASCII letters and all bytes of longer UTF-8 characters
_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[65:91] = _NOT_LETTER[97:123] = _NOT_LETTER[128:] = False


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes, their weights, and rising thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, score: np.ndarray) -> np.ndarray:
        """Probability (rows x grades) of reaching each grade above clean."""
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def document_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of the distinct features of each text."""
    hashes, first = word_hashes(*text_buffer(texts), _NOT_LETTER, PREFIX_BYTES)
    # the column number keeps a short word apart from an equal prefix
    hashes = hashes * np.uint64(4) + np.arange(hashes.shape[1], dtype=np.uint64)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.repeat(rows, hashes.shape[1]), hashes.ravel()


def _held(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature number) pairs of the model's features in the texts."""
    rows, hashes = document_features(texts)
    if not len(features) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    hit = features[at] == hashes
    code = np.unique(rows[hit] * len(features) + at[hit])
    return code // len(features), code % len(features)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in text_slices(whole, "text")):
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        rows, hashes = document_features(batch.column("text"))
        order = np.lexsort((rows, hashes))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        rows, hashes = rows[new], hashes[new]
        found, at = np.unique(hashes, return_inverse=True)
        marked = np.bincount(at, weights=toxic[rows], minlength=len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(marked),
             pa.array(np.bincount(at, minlength=len(found)) - marked)], names=["feature", "toxic", "clean"])


def _index(features: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            rows, held = _held(batch.column("text"), features)
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(held))],
                names=["toxic", "held"])
    return run


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_ROWS) -> DataFrame:
    """Text and label of at most ``rows_per_class`` toxic and as many clean labelled documents.

    Rows are picked by a hash of their id, so a rerun picks the same ones.
    """
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = (known.where("toxic = 1").orderBy(*order).limit(rows_per_class)
              .union(known.where("toxic = 0").orderBy(*order).limit(rows_per_class)))
    # broadcast: at most 2 * rows_per_class rows of 12 bytes
    return docs.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(picked), "doc_id").select("text", "toxic")


def fit_severity(docs: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit the grades on labelled documents (``doc_id``, ``toxic`` 0 or 1).

    Toxic rows are graded 1 to 3 by thirds of how many marking features they
    hold.  Without toxic or without clean rows the model calls nothing toxic.
    """
    sample = labelled_sample(docs, labels, rows_per_class)
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES, 40.0))
    share = (F.col("toxic") + F.col("clean")) / F.lit(bad + good)
    gain = 2 * (F.col("toxic") * F.log(F.col("toxic") / (share * bad))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (share * good))).otherwise(0))
    counts = (sample.mapInArrow(_count, "feature bigint, toxic bigint, clean bigint")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= 3) & (F.col("toxic") * good > MIN_RATIO * bad * F.col("clean")))
              .withColumn("gain", gain).where(F.col("gain") >= min(MIN_ASSOCIATION, bad))
              .select("feature"))
    features = np.sort(counts.toPandas()["feature"].to_numpy(np.int64).view(np.uint64))
    rows = sample.mapInArrow(_index(features), "toxic int, held array<bigint>").toPandas()
    return _fit(features, rows["toxic"].to_numpy(), list(rows["held"]))


def _fit(features: np.ndarray, toxic: np.ndarray, held: list[np.ndarray],
         steps: int = 400, rate: float = 0.05, shrink: float = 1e-3) -> SeverityModel:
    """Maximise the ordinal likelihood by Adam, with an L2 penalty on the weights."""
    sizes = np.array([len(h) for h in held])
    order = np.lexsort((sizes, toxic))       # a rerun may bring the rows in another order
    toxic, sizes = toxic[order], sizes[order]
    row = np.repeat(np.arange(len(held)), sizes)
    col = np.concatenate([held[i] for i in order]).astype(np.int64) if sizes.sum() else np.zeros(0, np.int64)
    cuts = np.quantile(sizes[toxic == 1], np.arange(1, GRADES) / GRADES)
    grade = np.where(toxic == 1, 1 + np.searchsorted(cuts, sizes, side="left"), 0)
    # parameters: weights, first threshold, logarithms of the gaps between thresholds
    p = np.concatenate([np.full(len(features), 0.5), [1.0], np.zeros(GRADES - 1)])
    m, v = np.zeros_like(p), np.zeros_like(p)
    n = len(features)
    pick = np.arange(len(grade))
    for step in range(1, steps + 1):
        gaps = np.exp(p[n + 1:])
        theta = p[n] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights=p[col], minlength=len(grade))
        above = np.concatenate([np.ones((len(grade), 1)), _sigmoid(score[:, None] - theta), np.zeros((len(grade), 1))], 1)
        slope = above * (1 - above)
        likely = np.maximum(above[pick, grade] - above[pick, grade + 1], 1e-12)
        by_score = (slope[pick, grade] - slope[pick, grade + 1]) / likely
        by_theta = np.zeros(GRADES + 2)
        np.add.at(by_theta, grade, -slope[pick, grade] / likely)
        np.add.at(by_theta, grade + 1, slope[pick, grade + 1] / likely)
        by_theta = by_theta[1:-1]
        later = np.cumsum(by_theta[::-1])[::-1]
        g = -np.concatenate([np.bincount(col, weights=by_score[row], minlength=n), [later[0]], later[1:] * gaps]) / len(grade)
        g[:n] += shrink * p[:n] / max(1, n) ** 0.5
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p = p - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        p[:n] = np.maximum(p[:n], 0)       # features mark toxic text only
    return SeverityModel(features, p[:n], p[n] + np.concatenate([[0], np.cumsum(np.exp(p[n + 1:]))]))


def _score(model: SeverityModel, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "_text")):
            rows, held = _held(batch.column("_text"), model.features)
            reach = model.reach(np.bincount(rows, weights=model.weights[held], minlength=batch.num_rows))
            added = [pa.array(reach.sum(axis=1)), pa.array((reach >= 0.5).sum(axis=1).astype(np.int32)),
                     pa.array(reach[:, 0] >= threshold)]
            yield pa.RecordBatch.from_arrays(
                [c for c, name in zip(batch.columns, batch.schema.names) if name != "_text"] + added,
                names=[n for n in batch.schema.names if n != "_text"] + ["expected_severity", "grade", "toxic"])
    return run


def score_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                   threshold: float = 0.5) -> DataFrame:
    """The ``keep`` columns of every row with ``expected_severity`` (0 to 3), ``grade`` and ``toxic``.

    ``toxic`` says that the chance of any grade above clean is ``threshold`` or
    more.  Null and empty texts hold no feature and score as clean; repeated
    rows score alike; an empty table gives an empty result.  Columns not named
    in ``keep`` are ignored, so their names cannot clash.
    """
    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "expected_severity double", "grade int", "toxic boolean"])
    return (docs.select(*keep, F.lower(F.col(text_col)).alias("_text")).mapInArrow(_score(model, threshold), schema))


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of every document, by a model fitted on the labelled ones."""
    docs = read_any(spark, data_dir, "documents")
    return score_severity(docs, fit_severity(docs, read_any(spark, data_dir, "labels")))
