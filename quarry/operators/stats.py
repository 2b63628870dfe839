"""Descriptive statistics, distributions, rankings and top-k operators.

Quantiles are exact with linear interpolation (``percentile``) unless an
``accuracy`` is given, in which case ``percentile_approx`` is used with a
bounded-memory sketch.  Grouped statistics are hash aggregates with partial
aggregation before the shuffle; per-group results that rows need (fences,
quantiles) are joined back by key rather than computed with unbounded
windows, which would put a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.binning import clamp_width_bucket
from quarry.operators.quantiles import counted_values, quantiles


def quantile(col: str | Column, q, accuracy: int | None = None) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if accuracy:
        return F.percentile_approx(c, q, accuracy)
    return F.percentile(c, q)


def median(col: str | Column, accuracy: int | None = None) -> Column:
    return quantile(col, 0.5, accuracy)


def group_stats(df: DataFrame, by: Sequence[str], measure: str, prefix: str = "",
                min_count: int = 0, accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, median and max per group.

    Moments come from one hash aggregate; exact quartiles from ``quantiles``
    (no group merged in one task beyond a size bound), joined back by key.
    """
    m = F.col(measure)
    rows = df.where(m.isNotNull())
    out = rows.groupBy(*by).agg(
        F.count(m).alias("n_rows"),
        F.avg(m).alias(f"mean_{prefix}"),
        F.stddev_samp(m).alias(f"stddev_{prefix}"),
        F.min(m).alias(f"min_{prefix}"),
        F.max(m).alias(f"max_{prefix}"),
    )
    if accuracy:
        q = rows.groupBy(*by).agg(*[F.percentile_approx(m, p, accuracy).alias(n) for p, n in
                                    ((0.25, "q1"), (0.5, f"median_{prefix}"), (0.75, "q3"))])
    else:
        q = quantiles(rows, measure, [0.25, 0.5, 0.75], by, ["q1", f"median_{prefix}", "q3"])
    out = out.join(q, list(by), "left") if by else out.crossJoin(q)
    return out.where(F.col("n_rows") >= min_count) if min_count else out


def value_counts(df: DataFrame, col: str, by: Sequence[str] = (), count_col: str = "n_rows",
                 pct_col: str = "pct") -> DataFrame:
    """Frequency of each non-null value; the percent denominator counts null rows too."""
    by = list(by)
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias(count_col))
    totals = counts.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    j = counts.crossJoin(F.broadcast(totals)) if not by else counts.join(totals, by)
    return (j.where(F.col(col).isNotNull())
            .withColumn(pct_col, F.col(count_col) * 100.0 / F.col("_total")).drop("_total"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values with the number of distinct values and non-null rows."""
    return df.agg(F.array_sort(F.collect_set(col)).alias("values"),
                  F.count_distinct(col).alias("n_distinct"), F.count(col).alias("n_non_null"))


def crosstab_share(df: DataFrame, row: str, col: str, normalize: str = "index",
                   count_col: str = "n_rows", pct_col: str = "pct",
                   col_values: Sequence | None = None) -> DataFrame:
    """Contingency counts as percent of the row (``index``) or the column.

    Every observed row value is paired with every column value (``col_values``
    or those observed), absent cells count 0.  Null keys are left out.
    """
    base = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = base.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_col))
    rows = base.select(row).distinct()
    if col_values is None:
        cols = base.select(col).distinct()
    else:
        cols = df.sparkSession.createDataFrame([(v,) for v in col_values], [col])
    # the grid is rows x columns of the table: both sides are distinct keys
    grid = rows.join(F.broadcast(cols), how="cross") if col_values is not None else rows.crossJoin(cols)
    full = grid.join(counts, [row, col], "left").withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)))
    part = row if normalize == "index" else col
    totals = full.groupBy(part).agg(F.sum(count_col).alias("_total"))
    return (full.join(totals, part)
            .withColumn(pct_col, F.when(F.col("_total") > 0, F.col(count_col) * 100.0 / F.col("_total"))
                        .otherwise(F.lit(0.0)))
            .drop("_total"))


def two_way_table(df: DataFrame, row: str, col: str, shown: Sequence, value: str | None = None) -> DataFrame:
    """Counts of every ``row`` value by each ``shown`` value of ``col``, in long form.

    ``n_rows`` is 0 and ``mean_<value>`` null for combinations that don't occur;
    ``row_total`` sums ``n_rows`` over the shown values.  Rows are those with a
    non-null ``row`` and ``col``, whether or not their ``col`` value is shown.
    """
    means = [F.avg(value).alias(f"mean_{value}")] if value else []
    base = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    cells = base.groupBy(row, col).agg(F.count(F.lit(1)).alias("n_rows"), *means)
    full = (cells.select(row).distinct()
            .withColumn(col, F.explode(F.array(*[F.lit(v) for v in shown]).cast(f"array<{dict(df.dtypes)[col]}>")))
            .join(cells, [row, col], "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0))))
    return full.join(full.groupBy(row).agg(F.sum("n_rows").alias("row_total")), row)


def unpivot_flags(df: DataFrame, keep: Sequence[str], flags: Sequence[str],
                  name_col: str = "amenity", value_col: str = "flag") -> DataFrame:
    return df.unpivot(list(keep), list(flags), name_col, value_col)


def flag_rates(df: DataFrame, by: Sequence[str], flags: Sequence[str], name_col: str = "amenity",
               rate_col: str = "rate_pct") -> DataFrame:
    """Mean x 100 of each 0/1 flag per group, skipping nulls."""
    aggs = [(F.avg(F.col(f)) * 100.0).alias(f) for f in flags]
    wide = df.groupBy(*by).agg(*aggs)
    return wide.unpivot(list(by), list(flags), name_col, rate_col)


def histogram(df: DataFrame, col: str, bins: int, bin_col: str = "bin") -> DataFrame:
    """Counts in equal-width bins between min and max; left-closed, the last
    bin closed on both ends; empty bins appear with 0."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_x"))
    bounds = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    counts = (vals.crossJoin(F.broadcast(bounds))
              .withColumn(bin_col, clamp_width_bucket(F.col("_x"), F.col("_lo"), F.col("_hi"), bins))
              .groupBy(bin_col).agg(F.count(F.lit(1)).alias("n_rows")))
    spark = df.sparkSession
    # the bin numbers 0..bins-1: a fixed, parameter-sized frame
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias(bin_col)).crossJoin(F.broadcast(bounds))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return (all_bins.join(counts, bin_col, "left")
            .select(bin_col,
                    (F.col("_lo") + F.col(bin_col) * width).alias("lower"),
                    (F.col("_lo") + (F.col(bin_col) + 1) * width).alias("upper"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"))
            .where(F.col("lower").isNotNull()))


def box_stats(df: DataFrame, col: str, by: Sequence[str] = (), accuracy: int | None = None) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count.

    Rows are read once; all figures come from the distinct values and their counts.
    """
    by = list(by)
    x, names = F.col(col), {0.25: "q1", 0.5: "median", 0.75: "q3"}
    values = counted_values(df, col, by)
    counts = values.groupBy(*by).agg(F.sum("_times").alias("n_rows"))
    if accuracy:
        qs = df.where(x.isNotNull()).groupBy(*by).agg(*[quantile(col, p, accuracy).alias(n) for p, n in names.items()])
    else:
        qs = quantiles(values, col, list(names), by, list(names.values()), times="_times")
    q = counts.join(qs, by, "left") if by else counts.crossJoin(qs)
    j = values.join(q, by) if by else values.crossJoin(F.broadcast(q))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    w = j.groupBy(*by, "n_rows", "q1", "median", "q3").agg(
        F.min(F.when(x >= lo, x)).cast("double").alias("lower_whisker"),
        F.max(F.when(x <= hi, x)).cast("double").alias("upper_whisker"))
    whiskers = w.select(*by, "lower_whisker", "upper_whisker")
    beyond = (x < F.col("lower_whisker")) | (x > F.col("upper_whisker"))
    outl = (values.join(whiskers, by) if by else values.crossJoin(F.broadcast(whiskers))).groupBy(*by).agg(
        F.sum(F.when(beyond, F.col("_times")).otherwise(0)).alias("n_outliers"))
    return (w.join(outl, by) if by else w.crossJoin(outl)).select(
        *by, "n_rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def ratio_of_means(df: DataFrame, by: Sequence[str], num: str, den: str) -> DataFrame:
    """mean(num) / mean(den) over rows having both; not the mean of ratios."""
    rows = df.where(F.col(num).isNotNull() & F.col(den).isNotNull())
    return (rows.groupBy(*by).agg(F.avg(num).alias(f"mean_{num}"), F.avg(den).alias(f"mean_{den}"))
            .withColumn("ratio", F.when(F.col(f"mean_{den}") != 0,
                                        F.col(f"mean_{num}") / F.col(f"mean_{den}"))))


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; null when undefined."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    sx, sy = F.stddev_pop(xs), F.stddev_pop(ys)
    r = F.when((F.count(xs) >= 2) & (sx > 0) & (sy > 0), F.covar_pop(xs, ys) / (sx * sy))
    # clamp rounding overshoot; greatest/least skip nulls, so guard them
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every ordered pair (x, y) with pairwise-complete count and correlation."""
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs += [F.count_if(both).alias(f"n_{i}_{j}"), guarded_corr(F.col(a), F.col(b)).alias(f"r_{i}_{j}")]
    wide = df.agg(*aggs)
    pairs = [(i, a, j, b) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    stack = ", ".join(f"'{a}', '{b}', n_{i}_{j}, r_{i}_{j}" for i, a, j, b in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (x, y, n_rows, correlation)")


def completeness_score(df: DataFrame, by: Sequence[str], cols: Sequence[str],
                       out: str = "completeness_pct") -> DataFrame:
    """Percent of non-null cells in ``cols`` per group."""
    filled = sum((F.count(c) for c in cols), F.lit(0))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                               (filled * 100.0 / (F.count(F.lit(1)) * len(cols))).alias(out))


def top_n_per_group(df: DataFrame, by: Sequence[str], item: str, n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The n most frequent items per group; ties by item ascending."""
    counts = (df.where(F.col(item).isNotNull()).groupBy(*by, item).agg(F.count(F.lit(1)).alias("n_rows")))
    w = Window.partitionBy(*by).orderBy(F.col("n_rows").desc(), F.col(item))
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def above_group_quantile(df: DataFrame, by: Sequence[str], col: str, q: float = 0.75,
                         flag: str = "above_q") -> DataFrame:
    """Flag rows strictly above their group's q quantile (joined back by key)."""
    cuts = quantiles(df, col, [q], by, ["_cut"])
    return (df.join(cuts, list(by), "left")
            .withColumn(flag, F.coalesce(F.col(col) > F.col("_cut"), F.lit(False))).drop("_cut"))


def top_k_rows(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Best k rows by ``order`` (a distributed take-ordered), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    # numbering k rows: the window sees at most k rows
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_groups(stats: DataFrame, order: Sequence[Column], top: int | None = None,
                rank_col: str = "rank") -> DataFrame:
    """League table of group statistics: rank 1.. by ``order`` (optionally top n).

    Group statistics have one row per group; numbering happens after the
    optional limit, or over the per-group table.
    """
    src = stats.orderBy(*order).limit(top) if top else stats
    return src.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def keep_frequent_groups(df: DataFrame, key: str, min_count: int = 5) -> DataFrame:
    """Rows whose key occurs at least ``min_count`` times (a semi join to the counts)."""
    keep = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count).select(key)
    return df.join(keep, key, "left_semi")


def keep_top_groups(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows of the n most frequent keys (ties by key ascending)."""
    top = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), key).limit(n).select(key))
    # at most n keys
    return df.join(F.broadcast(top), key, "left_semi")


def median_table(df: DataFrame, by: Sequence[str], measures: Sequence[tuple[str, str]]) -> DataFrame:
    """Exact medians of several measures per group, as (out_name, column) pairs.

    Each comes from ``quantiles`` (bounded per-task memory) and they are
    joined on the group key.  Groups where a measure has no value get null.
    """
    by = list(by)
    out = None
    for name, col in measures:
        q = quantiles(df, col, [0.5], by, [name])
        if out is None:
            out = q
        elif by:
            out = out.join(q, by, "full")
        else:
            out = out.crossJoin(q)
    return out


def with_medians(agg: DataFrame, df: DataFrame, by: Sequence[str], measures: Sequence[tuple[str, str]]) -> DataFrame:
    """Attach exact group medians to a per-group aggregate."""
    m = median_table(df, by, measures)
    return agg.join(m, list(by), "left") if by else agg.crossJoin(m)


def best_subgroup(df: DataFrame, by: str, sub: str, measure: str, top_groups: int = 5,
                  min_rows: int = 10) -> DataFrame:
    """Among the ``top_groups`` largest groups (ties by key) holding more than
    ``min_rows`` rows, the subgroup with the highest median of ``measure``
    (ties to the smaller subgroup).  Output: group, its row count, subgroup,
    median."""
    sizes = df.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"))
    top = sizes.orderBy(F.col("n_rows").desc(), by).limit(top_groups).where(F.col("n_rows") > min_rows)
    subs = df.where(F.col(sub).isNotNull()).join(top.select(by), by, "left_semi")
    med = median_table(subs, [by, sub], [(f"median_{measure}", measure)])
    w = Window.partitionBy(by).orderBy(F.col(f"median_{measure}").desc(), sub)
    best = med.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return top.join(best, by, "left").select(by, "n_rows", sub, f"median_{measure}")
