"""Exact, linearly interpolated quantiles without one task per group.

Spark's ``percentile`` merges every distinct value of a group in a single
task; for a global quantile that is the whole column, and a hot group
holding a third of the rows would be the same.  Here:

1. a bounded-memory sketch (``percentile_approx``) gives each group
   ``buckets - 1`` cut points;
2. each row's value is counted per (group, bucket) - a hash aggregate with
   map-side combining, so the shuffle carries one count per distinct value
   per task;
3. prefix sums over the per-bucket counts (groups x buckets rows) locate the
   bucket holding each target rank;
4. only those buckets are ordered, each holding about 1 / buckets of its
   group, to read the values at ranks floor(h) and ceil(h), h = (n - 1) q.

The result equals ``percentile`` (linear interpolation between order
statistics); the sketch only decides where to cut, never the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, buckets: int = 256,
                    sketch_accuracy: int = 10000, times: str | None = None) -> DataFrame:
    """One row per group (or one row overall) with a column per probability.

    Null and NaN values are ignored.  Groups with no value give no row.  A row
    counts once, or as often as its column ``times`` says.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    x = F.col(col).cast("double")
    vals = df.select(*by, x.alias("_x"), (F.col(times) if times else F.lit(1)).alias("_t")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    cuts = [i / buckets for i in range(1, buckets)]
    sketch = vals.groupBy(*by).agg(F.sum("_t").alias("_n"),
                                   F.percentile_approx("_x", cuts, sketch_accuracy).alias("_cuts"))
    # distinct values with their multiplicity and bucket (values equal to a cut go left)
    per_value = vals.groupBy(*by, "_x").agg(F.sum("_t").alias("_c"))
    tagged = (per_value.join(sketch, by, "inner") if by else per_value.crossJoin(F.broadcast(sketch)))
    tagged = tagged.withColumn("_b", F.size(F.filter("_cuts", lambda c: c < F.col("_x")))).drop("_cuts")
    per_bucket = tagged.groupBy(*by, "_b").agg(F.sum("_c").alias("_bc"), F.first("_n").alias("_n"))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bc").over(w), F.lit(0)))
    # target ranks (0-based): floor and ceil of (n - 1) q for every probability
    targets = F.array(*[F.struct(F.lit(i).alias("_qi"), F.lit(p).alias("_p"), F.lit(side).alias("_side"))
                        for i, p in enumerate(probs) for side in (0, 1)])
    need = (offsets.select(*by, "_b", "_off", "_bc", "_n", F.explode(targets).alias("_t"))
            .select(*by, "_b", "_off", "_bc", "_n", "_t._qi", "_t._p", "_t._side")
            .withColumn("_h", (F.col("_n") - 1) * F.col("_p"))
            .withColumn("_r", F.when(F.col("_side") == 0, F.floor("_h")).otherwise(F.ceil("_h")).cast("long"))
            .where((F.col("_r") >= F.col("_off")) & (F.col("_r") < F.col("_off") + F.col("_bc"))))
    wanted = need.select(*by, "_b").distinct()
    inside = tagged.join(wanted, by + ["_b"], "left_semi")
    wi = Window.partitionBy(*by, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    cum = inside.withColumn("_cum", F.sum("_c").over(wi))
    hits = (cum.join(need.select(*by, "_b", "_off", "_qi", "_side", "_h", "_r"), by + ["_b"])
            .where((F.col("_cum") > F.col("_r") - F.col("_off"))
                   & (F.col("_cum") - F.col("_c") <= F.col("_r") - F.col("_off")))
            .select(*by, "_qi", "_side", "_h", "_r", "_x"))
    pivot = hits.groupBy(*by, "_qi").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_x"))).alias("_lo"),
        F.max(F.when(F.col("_side") == 1, F.col("_x"))).alias("_hi"),
        F.max("_h").alias("_h"))
    value = F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo"))
    pivot = pivot.withColumn("_v", value)
    return pivot.groupBy(*by).agg(*[F.max(F.when(F.col("_qi") == i, F.col("_v"))).alias(n)
                                    for i, n in enumerate(names)])


def exact_quantile_values(df: DataFrame, col: str, probs: Sequence[float], **kw) -> list[float] | None:
    """Global quantiles as Python floats (None when the column has no value)."""
    rows = exact_quantiles(df, col, probs, **kw).collect()
    if not rows:
        return None
    return [rows[0][f"q{i}"] for i in range(len(probs))]


# Most distinct values of a group that ``percentile`` merges in one task.
IN_TASK_LIMIT = 2_000_000


def counted_values(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Each non-null value of a group and how often it occurs (``_times``), stored, so that ``df`` is read once."""
    return cut_lineage(df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_times")))


def quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (),
              names: Sequence[str] | None = None, in_task_limit: int = IN_TASK_LIMIT,
              biggest: int | None = None, times: str | None = None) -> DataFrame:
    """Exact quantiles per group, choosing the plan by the largest group's size.

    The rows are read once and reduced to distinct values with their counts.
    Groups with few enough of them are merged in one task by ``percentile``;
    otherwise the bucketed plan of ``exact_quantiles`` is used, so no task ever
    holds more than about ``in_task_limit`` values.  A caller that already knows
    the largest group's row count passes it as ``biggest`` and the check is
    skipped.  ``df`` may be such counts already: ``times`` names their column.
    """
    by = list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    x = F.col(col).cast("double")
    present = df.select(*by, x.alias("_x"), *([F.col(times).alias("_times")] if times else [])) \
        .where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    if biggest is not None and biggest <= in_task_limit and not times:
        return present.groupBy(*by).agg(*[F.percentile("_x", float(p)).alias(n) for p, n in zip(probs, names)])
    counted = present if times else counted_values(present, "_x", by)
    most = counted.groupBy(*by).count().agg(F.max("count")).collect()[0][0] or 0
    if most <= in_task_limit:
        return counted.groupBy(*by).agg(*[F.percentile("_x", float(p), F.col("_times")).alias(n) for p, n in zip(probs, names)])
    buckets = min(4096, max(256, int(4 * most // max(in_task_limit, 1)) + 1))
    return exact_quantiles(counted, "_x", probs, by, names, buckets=buckets, times="_times")


def quantile_values(df: DataFrame, col: str, probs: Sequence[float], **kw) -> list[float] | None:
    """Global exact quantiles as Python floats (None when there is no value)."""
    rows = quantiles(df, col, probs, **kw).collect()
    if not rows:
        return None
    return [rows[0][f"q{i}"] for i in range(len(probs))]
