"""Frequent combinations of traits, of any length, with sums of measures.

The search goes level by level: a combination is counted only if every part of it
was frequent, so few of the 2^d groupings of d traits are ever built.  Rows with
the same traits are added up first.  A row belongs to at most 2^t combinations of
its t traits, so at a minimum share s of all rows there are at most 2^t / s
frequent ones, however many rows there are; that bound lets them pass through the
driver from level to level.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _candidates(frequent: set[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Combinations one trait longer, all of whose parts are frequent."""
    by_start: dict[tuple[str, ...], list[str]] = {}
    for traits in frequent:
        by_start.setdefault(traits[:-1], []).append(traits[-1])
    longer = {(*start, a, b) for start, ends in by_start.items() for a, b in combinations(sorted(ends), 2)}
    return {c for c in longer if all(c[:i] + c[i + 1:] in frequent for i in range(len(c)))}


def frequent_segments(rows: DataFrame, measures: Sequence[str], least: int, traits: str = "traits") -> DataFrame:
    """All non-empty sets of traits that ``least`` or more rows have, with ``n_rows`` and the sum of each measure.

    ``traits`` is an array of texts; nulls and repeats in it are ignored.  Null
    measures add nothing.  ``least`` should be a share of the number of rows.
    """
    own = F.array_sort(F.array_distinct(F.array_compact(traits)))
    groups = cut_lineage(rows.select(own.alias("traits"), *measures).where("traits is not null").groupBy("traits")
                         .agg(F.count("*").alias("n_rows"), *[F.sum(m).alias(m) for m in measures]))
    sums = ["n_rows", *measures]
    kinds = ", ".join(f"`{m}` {dict(groups.dtypes)[m]}" for m in sums)

    def total(parts: DataFrame) -> DataFrame:
        return cut_lineage(parts.groupBy("traits").agg(*[F.sum(m).alias(m) for m in sums]).where(F.col("n_rows") >= least))

    def count(wanted: set[tuple[str, ...]], length: int, single: set[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[tuple[str, ...], list] = {}
            for batch in batches:
                values = list(zip(*[batch.column(m).to_pylist() for m in sums]))
                for own, row in zip(batch.column("traits").to_pylist(), values):
                    for segment in combinations([t for t in own if t in single], length):
                        if segment in wanted:
                            before = found.get(segment)
                            found[segment] = list(row) if before is None else [
                                b if a is None else a if b is None else a + b for a, b in zip(before, row)]
            columns = list(zip(*found.values())) or [[] for _ in sums]
            kept = [pa.array(c, batch_type) for c, batch_type in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([pa.array([list(s) for s in found], pa.list_(pa.string())), *kept], names=["traits", *sums])
        types = [pa.int64() if dict(groups.dtypes)[m] == "bigint" else pa.float64() for m in sums]
        return run

    level = total(groups.select(F.explode("traits").alias("trait"), *sums).select(F.array("trait").alias("traits"), *sums))
    result = level
    frequent = {tuple(r["traits"]) for r in level.select("traits").collect()}
    single, length = {s[0] for s in frequent}, 2
    while wanted := _candidates(frequent):
        level = total(groups.mapInArrow(count(wanted, length, single), f"traits array<string>, {kinds}"))
        frequent = {tuple(r["traits"]) for r in level.select("traits").collect()}
        result, length = result.union(level), length + 1
    return result
