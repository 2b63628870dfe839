"""Profiling and cleaning operators.

Detectors return the input with a boolean flag column; repairs are a
projection (impute) or a filter (delete).  Statistics a detector needs (a
mean, quartiles) are computed by one aggregate and brought back as literals:
they are a handful of numbers, and literals keep each step's plan linear
instead of re-reading the previous step's input inside the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quarry.functions.text import is_missing_text, parse_decimal
from quarry.operators.quantiles import quantile_values


def _is_float(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (DoubleType, FloatType))


def missing_value(df: DataFrame, col: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(col)
    return (c.isNull() | F.isnan(c)) if _is_float(df, col) else c.isNull()


# --- profiling -------------------------------------------------------------

def profile_columns(df: DataFrame, approx: bool = False, exact_below: int = 1000,
                    rsd: float = 0.01) -> DataFrame:
    """Type, missing count and distinct non-missing count of every column.

    Exact by default.  ``approx=True`` estimates distinct counts with
    HyperLogLog++ (relative error ``rsd``) in one pass, then recounts exactly
    the columns whose estimate is below ``exact_below``: their value sets are
    small, so one hash aggregate of ``collect_set`` sizes does it without
    expanding the table per column.
    Output is ordered by distinct count descending, then column name.
    """
    cols = df.columns
    present = {c: F.when(~missing_value(df, c), F.col(c)) for c in cols}
    nulls = [F.count_if(missing_value(df, c)).alias(f"n_{i}") for i, c in enumerate(cols)]
    if approx:
        dist = [F.approx_count_distinct(present[c], rsd).alias(f"d_{i}") for i, c in enumerate(cols)]
    else:
        dist = [F.count_distinct(present[c]).alias(f"d_{i}") for i, c in enumerate(cols)]
    row = df.agg(*nulls, *dist).collect()[0]
    counts = {c: row[f"d_{i}"] for i, c in enumerate(cols)}
    if approx:
        small = [c for c in cols if counts[c] < exact_below]
        if small:
            exact = df.agg(*[F.size(F.collect_set(present[c])).alias(c) for c in small]).collect()[0]
            counts.update({c: exact[c] for c in small})
    types = dict(df.dtypes)
    rows = [(c, types[c], int(row[f"n_{i}"]), int(counts[c])) for i, c in enumerate(cols)]
    name = "distinct_estimate" if approx else "distinct_count"
    out = df.sparkSession.createDataFrame(
        rows, f"column_name string, data_type string, null_count bigint, {name} bigint")
    return out.orderBy(F.col(name).desc(), "column_name")


def identifier_columns(df: DataFrame) -> DataFrame:
    """Columns with no missing value and a different value on every row."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(missing_value(df, c)).alias(f"m_{i}") for i, c in enumerate(cols)]).collect()[0]
    n = row["_n"]
    candidates = [c for i, c in enumerate(cols) if row[f"m_{i}"] == 0]
    found = []
    if candidates and n > 0:
        d = df.agg(*[F.count_distinct(c).alias(f"d_{i}") for i, c in enumerate(candidates)]).collect()[0]
        found = [(c, int(d[f"d_{i}"])) for i, c in enumerate(candidates) if d[f"d_{i}"] == n]
    return df.sparkSession.createDataFrame(found, "column_name string, distinct_count bigint")


def drop_identifiers(df: DataFrame) -> DataFrame:
    ids = [r.column_name for r in identifier_columns(df).collect()]
    return df.drop(*ids)


# --- type coercion -----------------------------------------------------------

def coerce_type(df: DataFrame, col: str, target: str = "numeric", out: str | None = None) -> DataFrame:
    """``numeric`` and ``datetime`` turn bad values into null; other targets
    are a strict cast that leaves the column unchanged if any value fails."""
    out = out or col
    c = F.col(col)
    if target == "numeric":
        v = c if not dict(df.dtypes)[col] == "string" else parse_decimal(c)
        v = v.cast("double")
        return df.withColumn(out, F.when(~F.isnan(v), v))
    if target == "datetime":
        return df.withColumn(out, F.try_to_timestamp(c.cast("string")).cast("timestamp_ntz"))
    tried = F.expr(f"try_cast(`{col}` as {target})")
    failures = df.where(c.isNotNull() & tried.isNull()).limit(1).count()
    return df if failures else df.withColumn(out, c.cast(target))


# --- missing values ----------------------------------------------------------

def flag_missing(df: DataFrame, col: str, flag: str = "is_missing", trim: bool = False) -> DataFrame:
    """Flag null, blank, NaN and missing-value tokens (text matched untrimmed)."""
    t = dict(df.dtypes)[col]
    if t == "string":
        cond = is_missing_text(col, trim=trim)
    else:
        cond = missing_value(df, col)
    return df.withColumn(flag, cond)


def drop_nulls(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(subset))


def _scalar(df: DataFrame, expr: Column):
    return df.agg(expr.alias("v")).collect()[0]["v"]


def impute_mean(df: DataFrame, col: str, flag: str | None = None, out_flag: str = "imputed") -> DataFrame:
    """Overwrite flagged rows (default: nulls) with the column mean.

    The mean covers every present value, flagged non-null values included.
    """
    present = F.when(~missing_value(df, col), F.col(col))
    mean = _scalar(df, F.avg(present))
    cond = missing_value(df, col) if flag is None else F.col(flag)
    if mean is None:
        return df.withColumn(out_flag, F.lit(False))
    return (df.withColumn(out_flag, cond)
            .withColumn(col, F.when(F.col(out_flag), F.lit(float(mean))).otherwise(F.col(col))))


def impute_median(df: DataFrame, col: str, flag: str | None = None, out_flag: str = "imputed") -> DataFrame:
    """As ``impute_mean`` with the exact median of present values."""
    q = quantile_values(df, col, [0.5])
    median = q[0] if q else None
    cond = missing_value(df, col) if flag is None else F.col(flag)
    if median is None:
        return df.withColumn(out_flag, F.lit(False))
    return (df.withColumn(out_flag, cond)
            .withColumn(col, F.when(F.col(out_flag), F.lit(float(median))).otherwise(F.col(col))))


# --- outliers ------------------------------------------------------------------

def iqr_fences(df: DataFrame, col: str, factor: float = 5.0) -> tuple[float, float] | None:
    """(lower, upper) = (p25 - f*IQR, p75 + f*IQR) over present values.

    Quartiles are exact with linear interpolation, computed without merging
    the column in one task (see ``quantiles``).  None when no value.
    """
    q = quantile_values(df, col, [0.25, 0.75])
    if q is None:
        return None
    iqr = q[1] - q[0]
    return q[0] - factor * iqr, q[1] + factor * iqr


def outliers_iqr(df: DataFrame, col: str, factor: float = 5.0, flag: str = "is_outlier",
                 fences: tuple[float, float] | None = None) -> DataFrame:
    """Flag values strictly outside the IQR fences; missing values are not flagged."""
    fences = fences if fences is not None else iqr_fences(df, col, factor)
    if fences is None:
        return df.withColumn(flag, F.lit(False))
    lo, hi = fences
    c = F.col(col)
    cond = ~missing_value(df, col) & ((c < F.lit(lo)) | (c > F.lit(hi)))
    return df.withColumn(flag, F.coalesce(cond, F.lit(False)))


def outliers_zscore(df: DataFrame, col: str, threshold: float = 3.5, flag: str = "is_outlier",
                    z_col: str = "z") -> DataFrame:
    """Flag |z| > threshold with the population deviation, ignoring nulls.

    With zero deviation or no values nothing is flagged.
    """
    present = F.when(~missing_value(df, col), F.col(col))
    row = df.agg(F.avg(present).alias("m"), F.stddev_pop(present).alias("s")).collect()[0]
    if row["m"] is None or not row["s"]:
        return df.withColumn(z_col, F.lit(None).cast("double")).withColumn(flag, F.lit(False))
    z = (present - F.lit(row["m"])) / F.lit(row["s"])
    return df.withColumn(z_col, z).withColumn(flag, F.coalesce(F.abs(z) > threshold, F.lit(False)))


def quantile_trim(df: DataFrame, col: str, q: float) -> DataFrame:
    """Keep rows strictly below the column's q quantile (drops nulls too)."""
    cut = quantile_values(df, col, [q])
    if cut is None:
        return df.limit(0)
    return df.where(F.col(col) < F.lit(cut[0]))


# --- duplicates ------------------------------------------------------------------

def duplicate_groups(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Groups of two or more rows equal on ``cols`` (all by default).

    Nulls compare equal and NaN equals NaN.  Output: the key columns and
    ``n_copies``.  A hash aggregate, so a hot group is pre-counted per task.
    """
    cols = list(cols or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def flag_duplicates(df: DataFrame, cols: Sequence[str] | None = None, flag: str = "is_duplicate",
                    keep: str = "none") -> DataFrame:
    """Flag every member of a duplicate group (``keep='none'``), or all but
    one (``keep='first'``, the first by the key columns themselves)."""
    cols = list(cols or df.columns)
    groups = duplicate_groups(df, cols).select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)],
                                               F.lit(True).alias("_dup"))
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(cols)]
    out = df.join(groups, on=cond, how="left")
    out = out.select(*df.columns, F.coalesce(F.col("_dup"), F.lit(False)).alias(flag))
    if keep == "first":
        w = Window.partitionBy(*cols).orderBy(*cols)
        out = out.withColumn(flag, F.col(flag) & (F.row_number().over(w) > 1))
    return out
