"""Projections, filters, flags, labels and binning over DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.binning import bin_right_closed, bin_rules as _bin_rules
from quarry.functions.text import positive_flag
from quarry.operators.quantiles import quantile_values


def derive_measures(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add derived columns, e.g. unit price = try_divide(price, area)."""
    return df.withColumns(dict(exprs))


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """num / den x scale; null when either side is null or NaN, or den is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    r = F.when((d != 0) & ~F.isnan(n) & ~F.isnan(d), n / d * F.lit(scale))
    return F.when(~F.isnan(r), r)


def select_columns(df: DataFrame, names: Sequence[str] | None = None,
                   keywords: Sequence[str] | None = None,
                   rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep listed columns that exist, or those whose name holds a keyword."""
    cols = [c for c in df.columns if (names is not None and c in names)
            or (keywords is not None and any(k.lower() in c.lower() for k in keywords))]
    out = df.select(*cols) if (names is not None or keywords is not None) else df
    return out.withColumnsRenamed(dict(rename)) if rename else out


def open_range(col: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """lo < col < hi (either bound optional); ``between`` would be closed."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c > F.lit(lo))
    if hi is not None:
        cond = cond & (c < F.lit(hi))
    return cond


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def binarize_flags(df: DataFrame, cols: Sequence[str], true_tokens: Sequence[str] = ()) -> DataFrame:
    """1 where the trimmed text reads as a positive number (or is a listed
    true token, compared ignoring case), else 0."""
    out = {}
    for c in cols:
        f = positive_flag(c)
        if true_tokens:
            f = F.when(F.upper(F.trim(F.col(c))).isin([t.upper() for t in true_tokens]), 1).otherwise(f)
        out[c] = f
    return df.withColumns(out)


def keyword_flag(df: DataFrame, col: str, words: Sequence[str], out: str) -> DataFrame:
    """1 if the lower-cased text contains any keyword; null text gives 0."""
    arr = F.array(*[F.lit(w.lower()) for w in words])
    hit = F.exists(arr, lambda w: F.lower(F.col(col)).contains(w))
    return df.withColumn(out, F.when(F.coalesce(hit, F.lit(False)), 1).otherwise(0))


def segment_label(df: DataFrame, cases: Sequence[tuple[Column, str]], default: str, out: str) -> DataFrame:
    """First matching case names the segment, else ``default``."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return df.withColumn(out, expr.otherwise(default) if expr is not None else F.lit(default))


def bin_fixed(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], out: str) -> DataFrame:
    """Right-closed bins (lo, hi]; outside every bin is null."""
    return df.withColumn(out, bin_right_closed(col, edges, labels))


def bin_rules(df: DataFrame, col: str, rules, out: str, default: str | None = None) -> DataFrame:
    return df.withColumn(out, _bin_rules(col, rules, default))


def percentile_edges(df: DataFrame, col: str, probs: Sequence[float]) -> list[float]:
    """Exact, linearly interpolated quantiles of a column (a few numbers)."""
    q = quantile_values(df, col, list(probs))
    return q if q is not None else []


def bin_percentile(df: DataFrame, col: str, labels: Sequence[str] = ("Low", "Medium", "High"),
                   probs: Sequence[float] = (0.33, 0.66), out: str = "band",
                   edges_from: DataFrame | None = None) -> DataFrame:
    """Right-closed bands on edges 0, the given quantiles and the maximum.

    Values at or below 0 get no band.  ``edges_from`` picks the rows the
    quantiles come from (default: ``df``).
    """
    src = edges_from if edges_from is not None else df
    q = quantile_values(src, col, [*probs, 1.0])
    if q is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    edges = [0.0, *q]
    return df.withColumn(out, bin_right_closed(col, edges, labels))


def bin_quantile(df: DataFrame, col: str, q: int, out: str, labels: Sequence | None = None) -> DataFrame:
    """Equal-frequency bins 1..q (right-closed; the minimum in bin 1).

    Equal values share a bin.  Repeated edges raise ``ValueError``.
    """
    edges = percentile_edges(df, col, [i / q for i in range(q + 1)])
    if len(set(edges)) != len(edges):
        raise ValueError(f"bin edges of {col} are not unique: {edges}")
    c = F.col(col)
    b = F.lit(1)
    for e in edges[1:-1]:
        b = b + F.when(c > F.lit(e), 1).otherwise(0)
    b = F.when(c.isNotNull(), b)
    if labels is not None:
        b = F.element_at(F.array(*[F.lit(x) for x in labels]), b)
    return df.withColumn(out, b)


def flag_count(df: DataFrame, flags: Sequence[str], out: str) -> DataFrame:
    """Number of flags set in each row."""
    total = F.lit(0)
    for f in flags:
        total = total + F.coalesce(F.col(f), F.lit(0))
    return df.withColumn(out, total)


def sample_n(df: DataFrame, n: int = 1000, seed: int = 42, tiebreak: Sequence[str] = ()) -> DataFrame:
    """At most n rows without replacement, the same for the same seed.

    Rows are ordered by a seeded hash of their content (then ``tiebreak``)
    and the first n kept: a distributed take-ordered, so each task keeps at
    most n candidates and the result does not depend on partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return (df.withColumn("_h", h).orderBy("_h", *tiebreak).limit(n).drop("_h"))
