"""Forests of trees on segment-balanced samples, all grown together.

Every tree draws rows with replacement, equally many from each class, and sees a
few features only, cut into at most ``BINS`` bins.  Its rows therefore fall into
few cells, and counts per cell and class are all that growing it needs.  One
pass over the rows counts the cells of all trees, whatever forests, folds or
settings they belong to; Spark adds the counts up by tree, and each tree is then
grown in one task, level by level.  The size of that task depends on the number of
cells (bins to the power of a tree's features, at most), not on the rows.

Rows are kept as blocks of bins.  How many of a tree's draws fall into a block is
drawn first, for all blocks alike, and which rows of the block then; so tasks
agree on exact sample sizes without ranking rows, and a repeated task draws the
same again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage

BINS = 32
BLOCK_ROWS = 65_536
TREES_AT_ONCE = 64         # trees whose cells a task counts before it hands them on
MIN_LEAF = 4


class TreePlan(NamedTuple):
    """What a tree is grown from: a number to draw with, its features, its depth, its share of rows, and a fold it must not see."""
    seed: int
    features: list[int]
    depth: int
    share: float
    held_out: int


class Blocks(NamedTuple):
    """Binned rows: a table of blocks, class names, cut points per feature, and rows per block, fold and class."""
    table: DataFrame
    classes: list[str]
    cuts: list[list[float]]
    sizes: np.ndarray


class Tree(NamedTuple):
    """Nodes of a tree: feature (-1 in leaves), last bin that goes left, left child (the right one follows), class."""
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    label: np.ndarray


def plan_trees(dim: int, n_trees: int, depth_range: tuple[int, int], feature_ratio: float, share: float,
               seed: int = 42, held_out: int = -1) -> list[TreePlan]:
    rng = np.random.default_rng(seed)
    count = max(1, int(feature_ratio * dim + 1e-9))
    return [TreePlan(seed * 100_000 + t, sorted(rng.choice(dim, count, replace=False).tolist()),
                     int(rng.integers(depth_range[0], depth_range[1] + 1)), share, held_out) for t in range(n_trees)]


def binned(features: np.ndarray, cuts: Sequence[Sequence[float]]) -> np.ndarray:
    """The bin of every value: the number of cut points below it."""
    return np.stack([np.searchsorted(c, features[:, i], side="left") for i, c in enumerate(cuts)], axis=1).astype(np.uint8)


def bin_rows(rows: DataFrame, features: str = "features", label: str = "label", fold: str | None = None) -> Blocks:
    """Blocks of the rows with a label; ``fold`` numbers cross-validation folds from 0."""
    rows = rows.where(F.col(label).isNotNull())
    rows = cut_lineage(rows.select(F.col(features).alias("x"), F.col(label).alias("y"), (F.col(fold) if fold else F.lit(0)).alias("fold")))
    classes = sorted(r[0] for r in rows.select("y").distinct().collect())
    if not classes:
        raise ValueError("no labelled rows to grow trees from")
    dim = len(rows.first()["x"])
    wide = rows.select(*[F.col("x")[i].alias(f"x{i}") for i in range(dim)])
    found = wide.approxQuantile(wide.columns, [i / BINS for i in range(BINS)], 0.1 / BINS)
    cuts = [sorted(set(c)) for c in found]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = np.asarray(part.column("x").flatten()).reshape(-1, dim)
                y = np.searchsorted(classes, part.column("y").to_pylist()).astype(np.uint8)
                k = np.asarray(part.column("fold")).astype(np.uint8)
                block = np.column_stack([binned(x, cuts), y, k]).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], names=["rows"])

    table = cut_lineage(rows.mapInArrow(pack, "rows binary").withColumn("block", F.monotonically_increasing_id()))
    folds = (rows.agg(F.max("fold")).first()[0] or 0) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.bincount(r[:, dim + 1].astype(int) * len(classes) + r[:, dim], minlength=folds * len(classes))
                     for r in _rows_of(batch, dim)]
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(sizes, pa.list_(pa.int64()))], names=["block", "sizes"])

    # one short row per block
    sizes = sorted(table.mapInArrow(count, "block bigint, sizes array<bigint>").collect())
    numbered = table.join(F.broadcast(rows.sparkSession.createDataFrame([(r["block"], i) for i, r in enumerate(sizes)], "block bigint, number int")), "block")
    return Blocks(cut_lineage(numbered.select("number", "rows")), classes, cuts,
                  np.array([r["sizes"] for r in sizes]).reshape(len(sizes), folds, len(classes)))


def _rows_of(batch: pa.RecordBatch, dim: int) -> list[np.ndarray]:
    return [np.frombuffer(b.as_buffer(), np.uint8).reshape(-1, dim + 2) for b in batch.column("rows")]


def draws(plan: TreePlan, sizes: np.ndarray, number: int, rows: np.ndarray) -> np.ndarray:
    """How often the tree draws each row of block ``number``: equally many draws per class over all blocks."""
    usable = np.delete(sizes, plan.held_out, axis=1).sum(axis=1) if plan.held_out >= 0 else sizes.sum(axis=1)
    present = np.flatnonzero(usable.sum(axis=0))
    each = int(plan.share * usable.sum() / len(present))
    times = np.zeros(len(rows), np.int64)
    for c in present:
        of_block = np.random.default_rng([plan.seed, c]).multinomial(each, usable[:, c] / usable[:, c].sum())[number]
        own = np.flatnonzero((rows[:, -2] == c) & (rows[:, -1] != plan.held_out))
        if of_block:
            chosen = np.random.default_rng([plan.seed, c, number]).integers(0, len(own), of_block)
            times[own] = np.bincount(chosen, minlength=len(own))
    return times


def _entropy(counts: np.ndarray) -> np.ndarray:
    """Entropy times size, over the last axis."""
    total = counts.sum(axis=-1)
    return total * np.log2(np.maximum(total, 1)) - (counts * np.log2(np.maximum(counts, 1))).sum(axis=-1)


def grow(cells: np.ndarray, counts: np.ndarray, plan: TreePlan, min_leaf: int = MIN_LEAF) -> Tree:
    """A tree on cells (bins of the plan's features) with counts per class; splits lower the entropy most."""
    feature, cut, left, label = [], [], [], []
    at, live = np.zeros(len(cells), np.int64), np.arange(len(cells))       # the node of each cell, among those of its level
    nodes, level = 1, 0
    widths = cells.max(axis=0).astype(int) + 1
    while nodes:
        here = np.stack([np.bincount(at[live], counts[live, k], nodes) for k in range(counts.shape[1])], axis=1)
        best, best_feature, best_cut = np.full(nodes, 1e-9), np.full(nodes, -1), np.zeros(nodes, np.int64)
        if level < plan.depth:
            whole = _entropy(here)
            for f, width in enumerate(widths):
                key = at[live] * width + cells[live, f]
                below = np.stack([np.bincount(key, counts[live, k], nodes * width) for k in range(counts.shape[1])], axis=1)
                below = below.reshape(nodes, width, -1).cumsum(axis=1)
                above = here[:, None] - below
                gain = whole[:, None] - _entropy(below) - _entropy(above)
                gain[(below.sum(axis=2) < min_leaf) | (above.sum(axis=2) < min_leaf)] = 0
                top = gain.argmax(axis=1)
                more = gain[np.arange(nodes), top] > best
                best[more], best_feature[more], best_cut[more] = gain[np.arange(nodes), top][more], f, top[more]
        split = best_feature >= 0
        first = len(feature) + nodes                                       # where the next level's nodes begin
        child = np.where(split, 2 * (np.cumsum(split) - 1), 0)
        feature += np.where(split, np.array(plan.features)[best_feature], -1).tolist()
        cut += best_cut.tolist()
        left += np.where(split, first + child, 0).tolist()
        label += here.argmax(axis=1).tolist()
        live = live[split[at[live]]]
        node = at[live]
        at[live] = child[node] + (cells[live, best_feature[node]] > best_cut[node])
        nodes, level = 2 * int(split.sum()), level + 1
    return Tree(*[np.array(v, np.int32) for v in (feature, cut, left, label)])


def grow_trees(data: Blocks, plans: Sequence[TreePlan]) -> list[Tree]:
    """All trees of ``plans``, in order; trees are model-sized and returned to the driver."""
    dim, n_classes, sizes = len(data.cuts), len(data.classes), data.sizes
    # few blocks: several tasks count cells of the same block, for other trees
    parts = max(1, min(-(-len(plans) // TREES_AT_ONCE), 4 * data.table.sparkSession.sparkContext.defaultParallelism // max(1, len(sizes))))
    shared = data.table.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    if parts > 1:
        shared = shared.repartition(parts * len(sizes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, part, rows in zip(batch.column("number").to_pylist(), batch.column("part").to_pylist(), _rows_of(batch, dim)):
                for t in range(part, len(plans), parts):
                    times = draws(plans[t], sizes, number, rows)
                    drawn = np.flatnonzero(times)
                    wide = np.zeros((len(drawn), 8), np.uint8)               # a cell and its class as one number, if they fit
                    used = np.column_stack([rows[drawn][:, plans[t].features], rows[drawn, dim]])
                    if used.shape[1] <= 8:
                        wide[:, :used.shape[1]] = used
                        _, one, which = np.unique(wide.view(np.int64).ravel(), return_index=True, return_inverse=True)
                        used, times = used[one], np.bincount(which, times[drawn]).astype(np.int64)
                    else:
                        times = times[drawn]
                    yield pa.RecordBatch.from_arrays([pa.array([t], pa.int32()), pa.array([used.tobytes()], pa.binary()),
                                                      pa.array([times.astype("<i8").tobytes()], pa.binary())], names=["tree", "cells", "times"])

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        t = int(group["tree"].iloc[0])
        width = len(plans[t].features) + 1
        cells = np.concatenate([np.frombuffer(c, np.uint8).reshape(-1, width) for c in group["cells"]])
        times = np.concatenate([np.frombuffer(c, "<i8") for c in group["times"]])
        counts = np.zeros((len(cells), n_classes))
        counts[np.arange(len(cells)), cells[:, -1]] = times
        tree = grow(cells[:, :-1].astype(np.int64), counts, plans[t])
        return pd.DataFrame([(t, *[v.tolist() for v in tree])], columns=["tree", *Tree._fields])

    grown = (shared.mapInArrow(count, "tree int, cells binary, times binary").groupBy("tree")
             .applyInPandas(finish, "tree int, " + ", ".join(f"{name} array<int>" for name in Tree._fields)))
    return [Tree(*[np.array(r[name], np.int32) for name in Tree._fields]) for r in sorted(grown.collect())]


def vote(trees: Sequence[Tree], bins: np.ndarray, n_classes: int) -> np.ndarray:
    """The class with most votes for every row; a tie goes to the class voted for first."""
    score = np.zeros((len(bins), n_classes))
    every = np.arange(len(bins))
    for i, tree in enumerate(trees):
        node = np.zeros(len(bins), np.int64)
        while len(inner := np.flatnonzero(tree.feature[node] >= 0)):
            n = node[inner]
            node[inner] = tree.left[n] + (bins[inner, tree.feature[n]] > tree.cut[n])
        voted = tree.label[node]
        # a vote counts 1; the first one for a class also counts a little, less the later it comes
        score[every, voted] += 1 + (score[every, voted] == 0) * (len(trees) - i) / (2 * len(trees) + 1)
    return score.argmax(axis=1)


def fold_accuracies(data: Blocks, forests: Sequence[tuple[int, Sequence[Tree]]]) -> list[float]:
    """For each (fold, trees) the share of the fold's rows whose class the trees predict."""
    dim, n_classes = len(data.cuts), len(data.classes)
    tasks = data.table.withColumn("forest", F.explode(F.sequence(F.lit(0), F.lit(len(forests) - 1))))
    tasks = tasks.repartition(min(len(forests), 4 * tasks.sparkSession.sparkContext.defaultParallelism) if len(data.sizes) < 100 else len(data.sizes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f, rows in zip(batch.column("forest").to_pylist(), _rows_of(batch, dim)):
                fold, trees = forests[f]
                own = rows[rows[:, -1] == fold]
                right = int((vote(trees, own, n_classes) == own[:, dim]).sum())
                yield pa.RecordBatch.from_arrays([pa.array([f], pa.int32()), pa.array([right], pa.int64()), pa.array([len(own)], pa.int64())],
                                                 names=["forest", "right", "total"])

    sums = tasks.mapInArrow(score, "forest int, right bigint, total bigint").groupBy("forest").agg(F.sum("right").alias("r"), F.sum("total").alias("n"))
    return [row["r"] / max(1, row["n"]) for row in sums.orderBy("forest").collect()]


def predict_forest(trees: Sequence[Tree], cuts: Sequence[Sequence[float]], classes: Sequence[str], rows: DataFrame,
                   features: str = "features") -> DataFrame:
    """The rows without ``features``, with their predicted class in ``prediction``."""
    kept = [c for c in rows.columns if c != features]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(features).flatten()).reshape(-1, len(cuts))
            found = np.array(classes, object)[vote(trees, binned(x, cuts), len(classes))]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(found, pa.string())], names=[*kept, "prediction"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join(f"`{c}` {kinds[c]}" for c in kept) + ", prediction string")


def trees_table(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    """One row per tree, to be saved."""
    return spark.createDataFrame([(i, *[v.tolist() for v in tree]) for i, tree in enumerate(trees)],
                                 "tree int, " + ", ".join(f"{name} array<int>" for name in Tree._fields))


def read_trees(table: DataFrame) -> list[Tree]:
    return [Tree(*[np.array(r[name], np.int32) for name in Tree._fields]) for r in table.orderBy("tree").collect()]
