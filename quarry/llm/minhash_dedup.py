"""Near-duplicate documents by MinHash with tensored banding.

Each document gets two small collections of half keys, each key made of a few
MinHash values.  Pairing every key of the first collection with every key of
the second gives the table keys: m + m half keys serve m * m tables, so the
number of MinHash computations is about the square root of what independent
tables would need.  Documents that meet in a table are compared on their full
shingle sets, so no link rests on an estimate.

Large groups need no list of pairs.  Equal sets are compared once.  Documents
that meet in tables form cells; a cell is compared inside tasks, in blocks of
bounded size when it is large, and only a spanning set of links leaves a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.shingles import distinct_per_row, min_hashes, mix, shingle_hashes, text_slices
from quarry.session import cut_lineage
from quarry.sources.tables import read_any

HALF_BAND = 3          # MinHash values in a half key; a table key has twice as many
MISS = 1e-3            # chance that a pair just at the threshold meets in no table
BLOCK_DOCS = 1024      # a compared block holds about so many documents ...
BLOCK_SHINGLES = 1 << 19   # ... and shingles at most; larger cells take several blocks
PACKED_DOCS = 256      # small cells share a task group of about so many documents
_DIGEST = ["digest_sum", "digest_xor", "n_shingles"]
SLOTS = 1 << 25        # hashed ids fall into so many slots; those of compared documents are marked
DENSE = 16             # shingles in more documents of a block are counted by matrix product


def half_keys(similarity: float, half_band: int = HALF_BAND, miss: float = MISS) -> int:
    """Keys per collection so that pairs at ``similarity`` miss all tables with chance ``miss``."""
    return max(1, math.ceil(math.log(miss / 2) / math.log(1 - similarity ** half_band)))


def _signatures(words: int, keys: int, half_band: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            hashes, bounds = shingle_hashes(batch.column(1), words)
            sets = distinct_per_row(hashes, bounds)
            sizes = np.array([len(s) for s in sets], np.int64)
            flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            values = min_hashes(flat, bounds, 2 * keys * half_band, seed=7)
            halves = np.zeros((len(sets), 2 * keys), np.uint64)
            for j in range(half_band):
                halves = mix(halves + values[:, j::half_band])
            # order-free digest of the set: a sum and an exclusive or of mixed hashes
            digest = np.zeros((len(sets), 2), np.uint64)
            full = np.flatnonzero(sizes)
            if len(full):
                digest[full, 0] = np.add.reduceat(mix(flat), bounds[full])
                digest[full, 1] = np.bitwise_xor.reduceat(mix(~flat), bounds[full])
            halves = halves.view(np.int64)
            every = np.arange(len(sets) + 1) * keys
            lists = [pa.ListArray.from_arrays(pa.array(every, pa.int32()), pa.array(part.ravel()))
                     for part in (np.ascontiguousarray(halves[:, :keys]), np.ascontiguousarray(halves[:, keys:]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(digest[:, 0].view(np.int64)),
                 pa.array(digest[:, 1].view(np.int64)), *lists],
                names=["node", "n_shingles", "digest_sum", "digest_xor", "first_keys", "second_keys"])
    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of the sets share (the diagonal is not filled)."""
    n = len(sets)
    rows = np.repeat(np.arange(n), [len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    rows, flat = rows[order], flat[order]
    begin = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    count = np.diff(np.concatenate([begin, [len(flat)]]))
    out = np.zeros((n, n))
    codes = []
    for k in range(2, DENSE + 1):
        of = begin[count == k]
        if len(of):
            held = rows[of[:, None] + np.arange(k)]
            a, b = np.triu_indices(k, 1)
            codes.append((held[:, a] * n + held[:, b]).ravel())
    if codes:
        code, times = np.unique(np.concatenate(codes), return_counts=True)
        out.ravel()[code] = times
        out += out.T
    wide = np.flatnonzero(count > DENSE)
    for at in range(0, len(wide), 2048):
        part = wide[at:at + 2048]
        column = np.repeat(np.arange(len(part)), count[part])
        where = np.arange(len(column)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        holds = np.zeros((n, len(part)), np.float32)
        holds[rows[np.repeat(begin[part], count[part]) + where], column] = 1
        out += holds @ holds.T
    return out


def linked_to(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its component, linking at ``percent`` Jaccard similarity."""
    n = len(sets)
    size = np.array([len(s) for s in sets], np.float64)
    common = common_counts(sets)
    link = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    root = np.arange(n)
    a, b = np.nonzero(link)
    while len(a):
        low = root.copy()
        np.minimum.at(low, a, root[b])
        low = low[low]
        if (low == root).all():
            break
        root = low
    return root


def _verify(words: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        node = group.column("node").to_numpy()
        order = np.argsort(node, kind="stable")
        node = node[order]
        sets = [s for batch in group.combine_chunks().to_batches() for part in text_slices(batch, "text")
                for s in distinct_per_row(*shingle_hashes(part.column("text"), words))]
        root = linked_to([sets[i] for i in order], percent)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"node": node[moved], "linked": node[root[moved]]})
    return run


def texts_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``node`` may be among ``members``: all that are, and few others.

    Each member marks a slot; rows in other slots are left out where they are
    read, so their texts are never shuffled.  The marks are broadcast, 64 to a
    row, and so bounded by the number of slots.
    """
    slot = F.pmod(F.xxhash64("node"), F.lit(SLOTS))
    marks = (members.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("mark_row"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("marks")))
    return (texts.withColumn("slot", slot)
            .join(F.broadcast(marks), (F.shiftright("slot", 6) == F.col("mark_row"))
                  & (F.getbit("marks", F.col("slot").bitwiseAND(63).cast("int")) == 1))
            .select(*texts.columns))


def compare_cells(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``node``, ``linked``) that span the components of each cell, from full sets."""
    size = members.groupBy("component").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    docs, shingles = size.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("shingles"), F.lit(0))).first()
    groups = max(1, docs // PACKED_DOCS, 4 * shingles // BLOCK_SHINGLES)
    # a cell of several blocks has a group for each two of them
    blocks = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    own = F.pmod(F.xxhash64("node"), "blocks")
    dealt = (members.join(size.select("component", blocks.alias("blocks")), "component")
             .select("node", "component", "blocks", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 2, F.lit(0)))).alias("k"))
             .withColumn("other", F.col("k") + (F.col("k") >= F.col("own")).cast("bigint"))
             .select("node", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(groups)))
                     .otherwise(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
                     .alias("task")))
    return (texts_of(texts, members).join(dealt, "node").groupBy("task")
            .applyInArrow(_verify(words, percent), "node bigint, linked bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, similarity: float = 0.8, half_band: int = HALF_BAND) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have Jaccard similarity ``similarity`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id reachable over links, itself included)
    and ``kept`` (whether it is that id).

    * Texts that are null or hold no word have an empty set and link with nothing.
    * Texts with fewer words have one shingle, the whole word sequence.
    * Rows that repeat an id count as one document: what one of them links with, all do.
    * Rows with a null id link with nothing; their component is null and they are kept.
    * Other columns are ignored; an empty table gives an empty result.

    ``half_band`` makes table keys longer; raise it when documents share so
    much text that unrelated ones meet in tables.
    """
    percent = round(100 * similarity)
    keys = half_keys(percent / 100, half_band)
    texts = docs.select(F.col(id_col).cast("bigint").alias("node"), F.col(text_col).alias("text"))
    rows = cut_lineage(texts.mapInArrow(
        _signatures(words, keys, half_band),
        "node bigint, n_shingles bigint, digest_sum bigint, digest_xor bigint, "
        "first_keys array<bigint>, second_keys array<bigint>"))
    sets = (rows.where("n_shingles > 0 and node is not null").groupBy(*_DIGEST)
            .agg(F.min("node").alias("first_node"), F.first("first_keys").alias("first_keys"),
                 F.first("second_keys").alias("second_keys")))
    tables = (sets.select("first_node", "second_keys", F.posexplode("first_keys").alias("i", "a"))
              .select("first_node", "i", "a", F.posexplode("second_keys").alias("j", "b"))
              .select("first_node", F.xxhash64("i", "a", "j", "b").alias("table_key")))
    in_table = Window.partitionBy("table_key").orderBy("first_node").rowsBetween(Window.unboundedPreceding, 0)
    met = tables.select("first_node", F.first("first_node").over(in_table).alias("pivot"))
    cells = components(met.where("first_node != pivot").distinct(), "first_node", "pivot")

    members = sets.join(cells, sets["first_node"] == cells["node"]).select("node", "component", "n_shingles")
    links = compare_cells(texts, cut_lineage(members), words, percent)
    copies = (rows.join(sets.select(*_DIGEST, "first_node"), _DIGEST)
              .where("node != first_node").select("node", F.col("first_node").alias("linked")))
    found = components(links.union(copies), "node", "linked")
    component = F.coalesce("component", "node")
    return rows.join(found, "node", "left").select(
        F.col("node").alias(id_col), "n_shingles", component.alias("component_id"),
        (F.col("node").isNull() | (F.col("node") == component)).alias("kept"))


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_any(spark, data_dir, "documents"), words=3, similarity=0.85)
