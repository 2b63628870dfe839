"""Attribute-oriented induction and data cubes.

``full_cube`` first aggregates the rows to base cells (one partial
aggregate per distinct dimension combination, combined map-side), then
expands only those cells into the 2^d groupings.  Raw rows are never copied
2^d times.  ``iceberg_cube`` additionally prunes per grouping: a cell can
only reach ``minsup`` if each of its single-dimension values does, so base
cells holding an infrequent value are dropped from every grouping that keeps
that dimension before the expansion (the anti-monotone pruning of BUC).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

ALL = "ALL"


def generalize(df: DataFrame, hierarchies: Mapping[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """Replace raw attributes by concepts: ``keep`` as stored plus each
    ``name -> expression`` of ``hierarchies`` (for example a bin label)."""
    return df.select(*keep, *[expr.alias(name) for name, expr in hierarchies.items()])


def attribute_induction(df: DataFrame, attributes: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Count each observed combination of generalised attributes.

    Rows with any null attribute are left out.
    """
    cols = list(attributes)
    return (df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)))


def _dim_text(c: str) -> Column:
    return F.col(c).cast("string")


def _base_cells(df: DataFrame, dims: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return df.groupBy(*[_dim_text(d).alias(d) for d in dims]).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(m).alias(m) for m in measures])


def _cube_of_cells(cells: DataFrame, dims: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Roll base cells up over every subset of ``dims``; 'ALL' marks rolled-up."""
    out = cells.cube(*dims).agg(
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
        F.sum("n_rows").alias("n_rows"), *[F.sum(m).alias(m) for m in measures])
    return out.select(
        *[F.when(F.col(f"_g_{d}") == 1, F.lit(ALL)).otherwise(F.col(d)).alias(d) for d in dims],
        "n_rows", *measures)


def full_cube(df: DataFrame, dims: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """All 2^d groupings with summed measures and row counts.

    Dimensions are output as text: the value, ``'ALL'`` where rolled up and
    null where the value is null (null is its own group).  Empty input gives
    no rows.
    """
    return _cube_of_cells(_base_cells(df, dims, measures), dims, measures)


def iceberg_cube(df: DataFrame, dims: Sequence[str], measures: Sequence[str], minsup: int = 1,
                 prune: bool = True) -> DataFrame:
    """Cube cells backed by at least ``minsup`` rows, counted over all rows."""
    cells = _base_cells(df, dims, measures)
    if minsup <= 1 or not prune:
        return _cube_of_cells(cells, dims, measures).where(F.col("n_rows") >= minsup)
    # frequent single values per dimension (global counts)
    frequent = {}
    for d in dims:
        frequent[d] = (cells.groupBy(d).agg(F.sum("n_rows").alias("_n"))
                       .where(F.col("_n") >= minsup).select(d).withColumn(f"_ok_{d}", F.lit(True)))
    flagged = cells
    for d in dims:
        flagged = flagged.join(frequent[d], flagged[d].eqNullSafe(frequent[d][d]), "left") \
            .drop(frequent[d][d]).withColumn(f"_ok_{d}", F.coalesce(F.col(f"_ok_{d}"), F.lit(False)))
    flagged = cut_lineage(flagged)
    parts = []
    for k in range(len(dims) + 1):
        for keep in combinations(dims, k):
            ok = F.lit(True)
            for d in keep:
                ok = ok & F.col(f"_ok_{d}")
            g = flagged.where(ok).groupBy(*keep).agg(
                F.sum("n_rows").alias("n_rows"), *[F.sum(m).alias(m) for m in measures])
            parts.append(g.select(*[F.col(d) if d in keep else F.lit(ALL).alias(d) for d in dims],
                                  "n_rows", *measures))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n_rows") >= minsup)


def iceberg_size_sweep(df: DataFrame, dims: Sequence[str], thresholds: Sequence[int]) -> DataFrame:
    """Cells surviving each minimum support, from one cube."""
    cube = full_cube(df, dims, [])
    aggs = [F.count_if(F.col("n_rows") >= t).alias(f"t{i}") for i, t in enumerate(thresholds)]
    wide = cube.agg(*aggs)
    stack = ", ".join(f"{int(t)}, t{i}" for i, t in enumerate(thresholds))
    return wide.selectExpr(f"stack({len(thresholds)}, {stack}) as (minsup, n_cells)") \
        .select(F.col("minsup").cast("int"), F.col("n_cells").cast("bigint"))
