"""Survey-weighted statistics: each row stands for ``weight`` people."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_share(df: DataFrame, value: str, share: str = "share", by: Sequence[str] = ()) -> DataFrame:
    """Add ``value / total`` where the total is over ``by`` groups (or all rows).

    The totals are an aggregate joined back: one row overall, or one per group.
    """
    by = list(by)
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    j = df.crossJoin(F.broadcast(totals)) if not by else df.join(totals, by)
    return j.withColumn(share, F.try_divide(F.col(value).cast("double"), F.col("_total").cast("double"))).drop("_total")


def weighted_frequency(df: DataFrame, keys: Sequence[str], weight: str,
                       out: str = "weight_sum", share: str | None = "share") -> DataFrame:
    """Weight sum per key combination and its share of the total weight."""
    agg = df.groupBy(*keys).agg(F.sum(weight).alias(out))
    return with_share(agg, out, share) if share else agg


def hierarchy_rollup(df: DataFrame, level: str, mapping: Sequence[tuple[str, str]], weight: str,
                     group_col: str = "group", level_col: str = "level",
                     out: str = "weight_sum") -> DataFrame:
    """Totals per parent group and per listed level; unlisted levels drop out.

    ``mapping`` is (group, level) pairs; a level or group with no rows totals 0.
    """
    spark = df.sparkSession
    m = spark.createDataFrame(list(mapping), f"{group_col} string, {level_col} string")
    sums = df.groupBy(F.col(level).alias(level_col)).agg(F.sum(weight).alias(out))
    per_level = m.join(sums, level_col, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))
    return (per_level.rollup(group_col, level_col).agg(F.sum(out).cast("bigint").alias(out))
            .where(F.col(group_col).isNotNull()))


def weighted_mean(x: str | Column, weight: str | Column) -> Column:
    """sum(w * x) / sum(w) over rows where x is present."""
    xc = F.col(x) if isinstance(x, str) else x
    wc = F.col(weight) if isinstance(weight, str) else weight
    wx = F.when(xc.isNotNull(), wc.cast("double"))
    return F.try_divide(F.sum(xc.cast("double") * wc.cast("double")), F.sum(wx))


def weighted_median_mode(df: DataFrame, value: str, weight: str, by: Sequence[str] = (),
                         in_task_limit: int = 2_000_000, buckets: int = 256) -> DataFrame:
    """Lower weighted median and weighted mode of ``value`` per ``by`` group.

    The median is the smallest value whose cumulative weight reaches half the
    total (no interpolation); the mode is the value with the most weight,
    the smallest on a tie.  Weights are first summed per distinct value.  When
    a group has more distinct values than ``in_task_limit``, the values are
    cut into sketch-chosen buckets, bucket weights locate the bucket where the
    cumulative weight crosses half, and only that bucket is ordered.
    """
    by = list(by)
    per_value = (df.where(F.col(value).isNotNull())
                 .groupBy(*by, value).agg(F.sum(weight).alias("_w")))
    mode = per_value.groupBy(*by).agg(F.max_by(value, F.struct(F.col("_w"), -F.col(value))).alias("weighted_mode"))
    biggest = per_value.groupBy(*by).count().agg(F.max("count")).collect()[0][0] or 0
    if biggest <= in_task_limit:
        w_order = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        ranked = (per_value.withColumn("_cum", F.sum("_w").over(w_order))
                  .withColumn("_tot", F.sum("_w").over(Window.partitionBy(*by))))
        med = ranked.groupBy(*by).agg(
            F.min(F.when(F.col("_cum") * 2 >= F.col("_tot"), F.col(value))).alias("weighted_median"))
    else:
        cuts = [i / buckets for i in range(1, buckets)]
        sketch = per_value.groupBy(*by).agg(F.percentile_approx(value, cuts, 10000).alias("_cuts"),
                                            F.sum("_w").alias("_tot"))
        tagged = per_value.join(sketch, by) if by else per_value.crossJoin(F.broadcast(sketch))
        tagged = tagged.withColumn("_b", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
        per_bucket = tagged.groupBy(*by, "_b").agg(F.sum("_w").alias("_bw"), F.first("_tot").alias("_tot"))
        wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        crossing = (per_bucket.withColumn("_cumb", F.sum("_bw").over(wb))
                    .withColumn("_before", F.col("_cumb") - F.col("_bw"))
                    .where((F.col("_cumb") * 2 >= F.col("_tot")) & (F.col("_before") * 2 < F.col("_tot")))
                    .select(*by, "_b", "_before", "_tot"))
        inside = tagged.drop("_tot").join(crossing, by + ["_b"])
        wi = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        med = (inside.withColumn("_cum", F.col("_before") + F.sum("_w").over(wi))
               .groupBy(*by).agg(F.min(F.when(F.col("_cum") * 2 >= F.col("_tot"), F.col(value)))
                                 .alias("weighted_median")))
    return med.join(mode, by) if by else med.crossJoin(mode)


def weighted_share(df: DataFrame, conditions: Mapping[str, Column], weight: str,
                   label: str = "category", out: str = "weight_sum", pct: str = "pct") -> DataFrame:
    """Percent of total weight meeting each named condition (they may overlap)."""
    aggs = [F.sum(F.when(cond, F.col(weight)).otherwise(F.lit(0))).alias(f"_c{i}")
            for i, cond in enumerate(conditions.values())]
    wide = df.agg(F.sum(weight).alias("_total"), *aggs)
    stack = ", ".join(f"'{name}', _c{i}" for i, name in enumerate(conditions))
    long = wide.selectExpr("_total", f"stack({len(conditions)}, {stack}) as ({label}, {out})")
    return long.select(label, F.col(out).cast("bigint").alias(out),
                       F.try_divide(F.col(out) * 100.0, F.col("_total").cast("double")).alias(pct))
