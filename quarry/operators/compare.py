"""Segment comparison: medians inside versus outside a segment, uplifts,
bundles, cohorts, correlations and quadrants.

``uplift(a, b) = (a - b) / b x 100`` and is reported only when both sides
have rows and ``b > 0``.  Medians come from ``quantiles``, so a hot group is
never merged in a single task.  For many flags, rows are first counted in small
steps of the value, and only the values around each median are looked at.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.quantiles import counted_values, quantiles
from quarry.operators.stats import guarded_corr
from quarry.session import cut_lineage

BROADCAST_ROWS = 100_000    # most rows of a table that is sent to every task


def uplift(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull() & b.isNotNull() & (b > 0), (a - b) / b * 100.0)


def segment_premium(df: DataFrame, by: Sequence[str], segment: str, measures: Sequence[str],
                    uplift_measure: str, in_name: str = "prime", out_name: str = "non_prime") -> DataFrame:
    """Per group, counts and medians of each measure inside and outside a segment.

    Groups lacking a side, or whose outside median of ``uplift_measure`` is
    not positive, are dropped.
    """
    s = F.col(segment)
    out = df.groupBy(*by).agg(F.count_if(s).alias(f"n_{in_name}"), F.count_if(~s).alias(f"n_{out_name}"))
    sided = df.withColumn("_side", s)
    for m in measures:
        med = quantiles(sided, m, [0.5], [*by, "_side"], ["_m"]).groupBy(*by).agg(
            F.max(F.when(F.col("_side"), F.col("_m"))).alias(f"median_{m}_{in_name}"),
            F.max(F.when(~F.col("_side"), F.col("_m"))).alias(f"median_{m}_{out_name}"))
        out = out.join(med, list(by), "left") if by else out.crossJoin(med)
    a, b = F.col(f"median_{uplift_measure}_{in_name}"), F.col(f"median_{uplift_measure}_{out_name}")
    return (out.where((F.col(f"n_{in_name}") > 0) & (F.col(f"n_{out_name}") > 0) & (b > 0))
            .withColumn("uplift_pct", uplift(a, b)))


def _value_step(value: Column) -> Column:
    """The step of about 1 % that a value lies in; it never falls as the value grows."""
    return F.signum(value) * F.rint(100 * F.log1p(F.abs(value)))


def _median_steps(df: DataFrame, by: Sequence[str], flags: Sequence[str], measures: Sequence[str],
                  flag_name: str) -> DataFrame:
    """The one or two value steps that hold the median of each (group, flag, measure, side).

    ``_n`` is the side's number of rows; ``_below`` and ``_above`` are those in
    lower and higher steps.  NaN counts as a row but has no part in the median.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    counts = {(f, side): f"{f} {side}" for f in flags for side in (True, False)}
    steps = (df.select(*by, *flags, F.inline(values)).where(F.col("value").isNotNull())
             .groupBy(*by, "measure", _value_step(F.col("value")).alias("_step"))
             .agg(*[F.count_if((F.col(f) == 1) == side).alias(name) for (f, side), name in counts.items()]))
    sides = F.array(*[F.struct(F.lit(f).alias(flag_name), F.lit(side).alias("_side"), F.col(name).alias("_rows"))
                      for (f, side), name in counts.items()])
    group = Window.partitionBy(*by, flag_name, "measure", "_side")
    valued = F.when(F.isnan("_step"), 0).otherwise(F.col("_rows"))
    return (steps.select(*by, "measure", "_step", F.inline(sides)).where("_rows > 0")
            .withColumns({"_n": F.sum("_rows").over(group), "_valued": F.sum(valued).over(group),
                          "_upto": F.sum(valued).over(group.orderBy("_step"))})
            .withColumns({"_below": F.col("_upto") - valued, "_above": F.col("_valued") - F.col("_upto")})
            .where("2 * _below <= _valued and 2 * _above <= _valued")
            .drop("_rows", "_valued", "_upto"))


def flag_uplift(df: DataFrame, by: Sequence[str], flags: Sequence[str], measures: Sequence[str],
                flag_name: str = "amenity") -> DataFrame:
    """Per (group, flag, measure): rows and medians with and without the flag.

    Flags are 0/1 columns; a measure's null rows are left out for that
    measure only.
    """
    by = list(by)
    keys, place = [*by, flag_name, "measure"], [*by, "measure", "_step"]
    middle = cut_lineage(_median_steps(df, by, flags, measures, flag_name))
    sent = F.broadcast if middle.count() <= BROADCAST_ROWS else lambda table: table
    # rows away from all medians go before their flags are worked out
    wanted = sent(middle.select(*place).distinct())
    near = reduce(DataFrame.union, [
        df.select(*by, F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"),
                  _value_step(F.col(m).cast("double")).alias("_step"), *flags).join(wanted, place, "left_semi")
        for m in measures])
    near = (near.unpivot([*place, "value"], list(flags), flag_name, "_flag").withColumn("_side", F.col("_flag") == 1)
            .join(sent(middle.select(*keys, "_side", "_step")), [*keys, "_side", "_step"]))
    cnt = middle.groupBy(*keys, "_side").agg(
        F.max("_n").alias("_n"), F.min("_below").alias("_below"), F.min("_above").alias("_above"))
    # all other rows only shift the median's rank, so their number is enough
    others = [cnt.select(*keys, "_side", F.lit(end).alias("value"), F.col(rows).alias("_times")).where("_times > 0")
              for end, rows in ((float("-inf"), "_below"), (float("inf"), "_above"))]
    values = reduce(DataFrame.union, others, counted_values(near, "value", [*keys, "_side"]))
    med = quantiles(values, "value", [0.5], [*keys, "_side"], ["_m"], times="_times")
    sides = cnt.join(med, [*keys, "_side"], "left")
    out = sides.groupBy(*keys).agg(
        F.sum(F.when(F.col("_side"), F.col("_n")).otherwise(0)).alias("n_with"),
        F.sum(F.when(~F.col("_side"), F.col("_n")).otherwise(0)).alias("n_without"),
        F.max(F.when(F.col("_side"), F.col("_m"))).alias("median_with"),
        F.max(F.when(~F.col("_side"), F.col("_m"))).alias("median_without"))
    return (out.where((F.col("n_with") > 0) & (F.col("n_without") > 0) & (F.col("median_without") > 0))
            .withColumn("uplift_pct", uplift(F.col("median_with"), F.col("median_without"))))


def uplift_gap(uplifts: DataFrame, key: str, group_col: str, a, b, value: str = "uplift_pct",
               flag_name: str = "amenity") -> DataFrame:
    """Per flag, the difference of two groups' uplifts, in points."""
    piv = uplifts.where(F.col(group_col).isin(a, b)).groupBy(flag_name).agg(
        F.max(F.when(F.col(group_col) == a, F.col(value))).alias("uplift_a"),
        F.max(F.when(F.col(group_col) == b, F.col(value))).alias("uplift_b"))
    return (piv.where(F.col("uplift_a").isNotNull() & F.col("uplift_b").isNotNull())
            .select(flag_name, F.lit(a).alias(f"{key}_a"), F.lit(b).alias(f"{key}_b"), "uplift_a", "uplift_b",
                    (F.col("uplift_a") - F.col("uplift_b")).alias("gap_points")))


def bundle_uplift(df: DataFrame, by: Sequence[str], bundles: Mapping[str, Sequence[str]],
                  measure: str) -> DataFrame:
    """Median uplift of rows holding at least floor(n / 2) of a bundle's n flags."""
    by = list(by)
    structs = []
    for name, flags in bundles.items():
        held = sum((F.coalesce(F.col(f), F.lit(0)) for f in flags), F.lit(0))
        structs.append(F.struct(F.lit(name).alias("bundle"), (held >= len(flags) // 2).alias("_high")))
    long = df.select(*by, measure, F.inline(F.array(*structs)))
    keys = [*by, "bundle"]
    cnt = cut_lineage(long.groupBy(*keys, "_high").agg(F.count(F.lit(1)).alias("_n")))
    biggest = cnt.agg(F.max("_n")).collect()[0][0] or 0
    med = quantiles(long, measure, [0.5], [*keys, "_high"], ["_m"], biggest=biggest)
    h = F.col("_high")
    out = cnt.join(med, [*keys, "_high"], "left").groupBy(*keys).agg(
        F.sum(F.when(h, F.col("_n")).otherwise(0)).alias("n_high"),
        F.sum(F.when(~h, F.col("_n")).otherwise(0)).alias("n_low"),
        F.max(F.when(h, F.col("_m"))).alias("median_high"),
        F.max(F.when(~h, F.col("_m"))).alias("median_low"))
    return (out.where((F.col("n_high") > 0) & (F.col("n_low") > 0) & (F.col("median_low") > 0))
            .withColumn("uplift_pct", uplift(F.col("median_high"), F.col("median_low"))))


def threshold_ladder(df: DataFrame, by: Sequence[str], total: str, measure: str,
                     steps: Sequence[int] = (3, 5, 7, 10), min_rows: int = 10) -> DataFrame:
    """Median for overlapping cohorts: exactly 0, and at least each step.

    Cohorts with ``min_rows`` rows or fewer give no row.
    """
    by = list(by)
    t = F.col(total)
    cohorts = [F.when(t == 0, F.lit("0"))] + [F.when(t >= s, F.lit(f"{s}+")) for s in steps]
    long = df.select(*by, measure, F.explode(F.array(*cohorts)).alias("cohort")).where(F.col("cohort").isNotNull())
    counts = cut_lineage(long.groupBy(*by, "cohort").agg(F.count(F.lit(1)).alias("n_rows")))
    biggest = counts.agg(F.max("n_rows")).collect()[0][0] or 0
    cnt = counts.where(F.col("n_rows") > min_rows)
    med = quantiles(long, measure, [0.5], [*by, "cohort"], [f"median_{measure}"], biggest=biggest)
    return cnt.join(med, [*by, "cohort"], "left")


def group_gap(df: DataFrame, by: Sequence[str], key: str, a, b, measure: str) -> DataFrame:
    """Means of two key groups, their difference and the percent difference."""
    ma = F.avg(F.when(F.col(key) == a, F.col(measure)))
    mb = F.avg(F.when(F.col(key) == b, F.col(measure)))
    out = df.groupBy(*by).agg(ma.alias("mean_a"), mb.alias("mean_b"))
    return (out.where(F.col("mean_a").isNotNull() & F.col("mean_b").isNotNull())
            .withColumn("abs_diff", F.col("mean_a") - F.col("mean_b"))
            .withColumn("pct_diff", F.when(F.col("mean_b") > 0, F.col("abs_diff") / F.col("mean_b") * 100.0)))


def premium_vs_overall(df: DataFrame, key: str, measure: str, top: int = 10,
                       min_count: int = 1, digits: int = 1) -> DataFrame:
    """Uplift of each group's median over the overall median (rounded half
    to even); the ``top`` largest by absolute value, then sorted by value."""
    overall = quantiles(df, measure, [0.5], [], ["_overall"])
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).join(
        quantiles(df, measure, [0.5], [key], [f"median_{measure}"]), key, "left")
    per = per.where(F.col("n_rows") >= min_count).crossJoin(F.broadcast(overall))
    per = per.withColumn("uplift_pct", F.bround(
        (F.col(f"median_{measure}") - F.col("_overall")) / F.col("_overall") * 100.0, digits)).drop("_overall")
    return (per.orderBy(F.abs("uplift_pct").desc(), key).limit(top)
            .orderBy(F.col("uplift_pct").desc(), key))


def flag_correlation(df: DataFrame, by: Sequence[str], flags: Sequence[str], measure: str,
                     flag_name: str = "amenity") -> DataFrame:
    """Pearson correlation of each 0/1 flag with the measure per group;
    undefined correlations (constant side, under two rows) are omitted."""
    by = list(by)
    long = df.select(*by, F.col(measure).cast("double").alias("_m"), *flags) \
        .unpivot(by + ["_m"], list(flags), flag_name, "_flag")
    out = long.groupBy(*by, flag_name).agg(
        F.count(F.lit(1)).alias("n_rows"), guarded_corr(F.col("_flag"), F.col("_m")).alias("correlation"))
    return out.where(F.col("correlation").isNotNull())


def quadrant_matrix(df: DataFrame, key: str, measure: str, min_count: int = 3) -> DataFrame:
    """Classify groups by their median against the median of group medians,
    and by size against the median group size (at or above is high)."""
    per = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
           .join(quantiles(df, measure, [0.5], [key], [f"median_{measure}"]), key, "left")
           .where(F.col("n_rows") >= min_count))
    cuts = quantiles(per, f"median_{measure}", [0.5], [], ["_pc"]).crossJoin(
        quantiles(per, "n_rows", [0.5], [], ["_vc"]))
    j = per.crossJoin(F.broadcast(cuts))
    hp = F.col(f"median_{measure}") >= F.col("_pc")
    hv = F.col("n_rows") >= F.col("_vc")
    q = (F.when(hp & hv, "high price, high volume").when(hp, "high price, low volume")
         .when(hv, "low price, high volume").otherwise("low price, low volume"))
    return j.withColumn("quadrant", q).drop("_pc", "_vc")
