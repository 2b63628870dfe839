"""Operators that need a global row order, without a single-task window.

An unpartitioned window sends every row to one task.  These helpers split the
order into range buckets, work inside buckets in parallel, and carry a small
per-bucket summary (at most a few thousand rows) across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.digest import seeded_digest

# Digest buckets: the first three hex digits of an MD5 digest (4,096 buckets).
DIGEST_BUCKET_CHARS = 3


def digest_rank(df: DataFrame, key: str, seed: int = 42, by: Sequence[str] = (),
                rank_col: str = "_rank", size_col: str = "_group_n") -> DataFrame:
    """Add each row's 0-based position in seeded digest order within ``by``.

    Order is the MD5 digest of ``'<seed>|<key>'``, then ``key``.  Rows are
    bucketed by the digest's leading hex digits (uniform by construction), a
    per-bucket count gives each bucket's offset, and row numbers are taken
    inside buckets only.  ``size_col`` holds the group's row count.
    """
    by = list(by)
    d = (df.withColumn("_digest", seeded_digest(key, seed))
         .withColumn("_bucket", F.conv(F.substring("_digest", 1, DIGEST_BUCKET_CHARS), 16, 10).cast("int")))
    counts = d.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    ordered = Window.partitionBy(*by).orderBy("_bucket")
    offsets = (counts
               .withColumn("_offset", F.coalesce(
                   F.sum("_bn").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn(size_col, F.sum("_bn").over(Window.partitionBy(*by)))
               .drop("_bn"))
    inner = Window.partitionBy(*by, "_bucket").orderBy("_digest", key)
    return (d.join(offsets, on=by + ["_bucket"], how="inner")
            .withColumn(rank_col, F.col("_offset") + F.row_number().over(inner) - 1)
            .drop("_digest", "_bucket", "_offset"))


def _range_bucket(key: Column, bounds: list[float]) -> Column:
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= key.cast("double"))).cast("int")


def fill_directional(df: DataFrame, cols: Sequence[str], order_by: str,
                     backfill: bool = True, n_buckets: int = 64, sources: Column | None = None) -> DataFrame:
    """Forward-fill nulls in ``order_by`` order, then back-fill leading gaps.

    A null takes the last non-null value before it; with ``backfill`` the
    nulls before a column's first value take that first value.  NaN in a
    floating-point column is treated as null.  With ``sources``, only rows where
    it is true pass their values on.  Runs as range buckets of the order key
    with a carried last value, so no task sees the whole table.
    """
    cols = list(cols)
    types = dict(df.dtypes)
    clean = df
    for c in cols:
        if types[c] in ("double", "float"):
            clean = clean.withColumn(c, F.when(~F.isnan(c), F.col(c)))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(clean.approxQuantile(order_by, probs, 0.001))) if n_buckets > 1 else []
    gives = F.lit(True) if sources is None else sources
    b = clean.withColumn("_fb", _range_bucket(F.col(order_by), bounds)).withColumns(
        {f"_give_{c}": F.when(gives, F.col(c)) for c in cols})
    summary = b.groupBy("_fb").agg(*(
        [F.max_by(f"_give_{c}", F.when(F.col(f"_give_{c}").isNotNull(), F.col(order_by))).alias(f"_last_{c}") for c in cols]
        + [F.min_by(f"_give_{c}", F.when(F.col(f"_give_{c}").isNotNull(), F.col(order_by))).alias(f"_first_{c}") for c in cols]
    ))
    before = Window.orderBy("_fb").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("_fb").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select(
        "_fb",
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols],
        *[F.first(f"_first_{c}", ignorenulls=True).over(whole).alias(f"_head_{c}") for c in cols],
    )
    within = Window.partitionBy("_fb").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(F.broadcast(carry), on="_fb", how="left")
    for c in cols:
        filled = F.coalesce(c, F.last(f"_give_{c}", ignorenulls=True).over(within), F.col(f"_carry_{c}"))
        if backfill:
            filled = F.coalesce(filled, F.col(f"_head_{c}"))
        out = out.withColumn(c, filled.cast(types[c]))
    return out.drop("_fb", *[f"{kind}_{c}" for kind in ("_give", "_carry", "_head") for c in cols])


# Row count up to which one ordered window (a single task) ranks a whole table.
SINGLE_TASK_RANK_LIMIT = 1_000_000


def rank_by(df: DataFrame, col: str, descending: bool = True, tiebreak: Sequence[str] = (),
            rank_col: str = "rank", n_buckets: int = 64,
            single_task_limit: int = SINGLE_TASK_RANK_LIMIT) -> DataFrame:
    """1-based rank of every row by ``col`` (then ``tiebreak`` ascending).

    Tables of at most ``single_task_limit`` rows are ranked by one ordered
    window.  Larger ones are range-bucketed on ``col`` (equal values share a
    bucket), ranked inside buckets, and shifted by the row counts of the
    buckets before them; no task sees more than one bucket.  Null ``col``
    values rank last.
    """
    order = [F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last(), *tiebreak]
    if df.count() <= single_task_limit:
        # bounded by single_task_limit rows
        return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(df.approxQuantile(col, probs, 0.001))) if n_buckets > 1 else []
    nb = len(bounds) + 1
    raw = _range_bucket(F.col(col), bounds)
    # descending order walks buckets from the top; nulls go after every bucket
    b = df.withColumn("_rb", F.when(F.col(col).isNull(), F.lit(nb))
                      .otherwise((F.lit(nb - 1) - raw) if descending else raw))
    counts = b.groupBy("_rb").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = counts.withColumn("_off", F.coalesce(
        F.sum("_bn").over(Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inner = Window.partitionBy("_rb").orderBy(*order)
    # offsets: one row per bucket, bounded by n_buckets + 1
    return (b.join(F.broadcast(offsets.drop("_bn")), "_rb")
            .withColumn(rank_col, (F.col("_off") + F.row_number().over(inner)).cast("int"))
            .drop("_rb", "_off"))
