"""Mixing sources to target weights by balanced (cube method) sampling.

Every document of a source has the same expected number of copies: the
source's target divided by its size.  The whole part is taken for sure, the
rest is an inclusion probability.  The cube method turns these probabilities
into yes or no while the source's document and word totals stay as they are:
it moves them along directions that leave both totals unchanged until one of
them reaches 0 or 1, largest documents first, so that small ones absorb the
differences.  At most two open documents are left of a block; the open ones of
all blocks of a source meet in the next round, and only the last few of a
source are a small landing problem, solved by trying all choices.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage
from quarry.sources.tables import read_any

WEIGHTS = (1.0, 2.0, 3.0)      # weights of the sources in order, repeating
MOST_COPIES = 3                # no document is taken more often
BLOCK_ROWS = 1000              # open documents that are balanced together
LANDING_ROWS = 12              # documents whose choices are all tried at the end
_SURE = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target words per source: shares of the total by weight, at most ``most`` times its size.

    ``sizes`` has ``source`` and ``source_size``, one row each.  Sources get
    the ``weights`` in order of their code points, null last.  What a source
    can't take is shared out again by weight until no target is above its limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1   # a row per source only
    table = cut_lineage(sizes.select("source", "source_size", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight")))
    limit = F.col("source_size") * F.lit(float(most))
    total = float(table.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        at_limit = limit <= F.col("weight") * level
        spent, free, count = table.agg(
            F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, F.col("weight"))), F.count_if(at_limit)).first()
        if count == full or not free:
            break
        full, level = count, (total - (spent or 0.0)) / free
    return table.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def balance(chance: np.ndarray, size: np.ndarray, seed: int, last: bool) -> np.ndarray:
    """Turn inclusion probabilities into 0 or 1, keeping the sums of ``chance`` and ``chance * size``.

    Up to two of them may stay open, unless ``last`` is set: then they are
    settled so that the total size comes nearest.  Sizes must not rise.
    """
    p, rng = chance.astype(float).copy(), np.random.default_rng(seed)
    size = size.astype(float)
    wanted = float(p @ size)
    scale = max(1.0, float(size.max(initial=0)))
    while True:
        p[p < _SURE], p[p > 1 - _SURE] = 0, 1
        open_ = np.flatnonzero((p > 0) & (p < 1))
        if len(open_) < 3:
            break
        a = np.stack([np.ones(len(open_)), size[open_] / scale])
        inverse = np.linalg.pinv(a @ a.T)
        # the first (largest) document that can move without changing the totals
        room = 1 - np.einsum("ij,ik,kj->j", a, inverse, a)
        k = int(np.argmax(room > 1e-6)) if (room > 1e-6).any() else int(np.argmax(room))
        u = -a.T @ (inverse @ a[:, k])
        u[k] += 1
        u[np.abs(u) < 1e-12] = 0
        if not u.any():
            break
        q = p[open_]
        with np.errstate(divide="ignore", invalid="ignore"):
            up = np.where(u > 0, (1 - q) / u, np.where(u < 0, -q / u, np.inf)).min()
            down = np.where(u > 0, q / u, np.where(u < 0, (q - 1) / u, np.inf)).min()
        p[open_] = np.clip(q + u * (up if rng.random() * (up + down) < down else -down), 0, 1)
    return _land(p, size, wanted) if last else p


def _land(p: np.ndarray, size: np.ndarray, wanted: float) -> np.ndarray:
    """Settle the open documents by trying every choice for them and a few settled ones.

    The choice whose total size is nearest to ``wanted`` wins; of equals, the
    one that changes least.
    """
    open_ = np.flatnonzero((p > 0) & (p < 1))
    settled = np.setdiff1d(np.arange(len(p)), open_)
    spread = np.linspace(0, len(settled) - 1, min(len(settled), LANDING_ROWS - len(open_))).astype(int)
    tried = np.concatenate([open_, settled[spread]]).astype(int)
    choices = (np.arange(1 << len(tried))[:, None] >> np.arange(len(tried)) & 1).astype(float)
    rest = wanted - (p @ size - p[tried] @ size[tried])
    changes = np.abs(choices - p[tried]).sum(axis=1)
    p[tried] = choices[np.lexsort((changes, np.abs(choices @ size[tried] - rest).round(6)))[0]]
    return p


def _balance_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "order", "id"], ascending=[False, True, True], kind="stable")
    seed = int(rows["block"].iloc[0]) & 0x7FFFFFFF
    rows["chance"] = balance(rows["chance"].to_numpy(), rows["size"].to_numpy(), seed, bool(rows["last"].iloc[0]))
    return rows


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
                weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often to take each document so that sources come near their target weights.

    One row for each different ``id``, ``source`` and ``size`` (words of the
    text): ``rows`` that have them, ``source_size``, ``target`` and ``copies``
    (0 to ``most``), which holds for each of the rows.

    * A null source is a source of its own, the last one.  Null ids are an id.
    * Null and empty texts have size 0; they are taken at their source's rate
      and add no words.  A source without words has target 0 and is not taken.
    * Reruns agree, however the table is partitioned.
    """
    size = word_count(F.col("text")) if size is None else size
    units = cut_lineage(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(source_col).alias("source"),
                                    size.alias("size")).groupBy("id", "source", "size").agg(F.count("*").alias("rows")))
    targets = source_targets(units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size")),
                             weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = (units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("rate", rate).withColumn("sure", F.floor(F.col("rate") + _SURE))
             .withColumn("chance", F.greatest(F.col("rate") - F.col("sure"), F.lit(0.0))))
    fields = ("id bigint, source string, each bigint, size bigint, order bigint, chance double, block bigint, last boolean")
    left = rated.where(F.col("chance") > _SURE).select(
        "id", "source", F.col("size").alias("each"), (F.col("size") * F.col("rows")).alias("size"),
        F.xxhash64("id", "size").alias("order"), "chance")
    done = None
    for turn in range(64):
        count = left.groupBy("source").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        dealt = (left.join(count.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                 .withColumn("block", F.xxhash64("source", F.lit(turn), F.pmod(F.xxhash64("order", F.lit(turn)), "blocks")))
                 .withColumn("last", F.col("blocks") == 1).drop("of", "blocks"))
        moved = cut_lineage(dealt.groupBy("block").applyInPandas(_balance_block, fields))
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled = moved.where(F.col("chance") == 1).select("id", "source", F.col("each").alias("size"), F.lit(1).alias("more"))
        done = settled if done is None else done.union(settled)
        left = moved.where(is_open).drop("block", "last")
        if left.isEmpty():
            break
    taken = done.withColumnsRenamed({"id": "id2", "source": "source2", "size": "size2"})
    same = [F.col(c).eqNullSafe(F.col(f"{c}2")) for c in ("id", "source", "size")]
    return (rated.join(taken, same, "left")
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "rows", "source_size", "target",
                    (F.col("sure") + F.coalesce("more", F.lit(0))).cast("int").alias("copies")))


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed by weight."""
    mixed = mix_sources(read_any(spark, data_dir, "documents"))
    return (mixed.withColumn("_", F.explode(F.sequence(F.lit(1), "rows")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"))
