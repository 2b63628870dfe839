"""Binning expressions: right-closed fixed edges and rule chains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bin_right_closed(col: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the bin ``(edges[i], edges[i+1]]`` holding the value, else null.

    ``Bucketizer`` is left-closed, hence this ``when`` chain.  NaN and values
    outside every bin give null.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of edges")
    c = _c(col)
    out = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        out = F.when(cond, F.lit(lab)) if out is None else out.when(cond, F.lit(lab))
    return out


def bin_rules(col: str | Column, rules: Sequence[tuple[str, float | None, str]],
              default: str | None = None) -> Column:
    """Ordered rules ``(op, bound, label)``; the first that holds wins.

    ``op`` is one of ``<``, ``<=``, ``>``, ``>=``; a rule with bound ``None``
    matches any non-null value.  Null input gives null.
    """
    c = _c(col)
    ops = {"<": c.__lt__, "<=": c.__le__, ">": c.__gt__, ">=": c.__ge__}
    out = None
    for op, bound, lab in rules:
        cond = c.isNotNull() if bound is None else ops[op](F.lit(bound))
        out = F.when(cond, F.lit(lab)) if out is None else out.when(cond, F.lit(lab))
    if default is not None:
        out = out.when(c.isNotNull(), F.lit(default))
    return out


def age_group(col: str | Column) -> Column:
    """Child below 18, Youth below 30, Adult below 50, Senior otherwise."""
    return bin_rules(col, [("<", 18, "Child"), ("<", 30, "Youth"), ("<", 50, "Adult"),
                           (">=", None, "Senior")])


def hours_group(col: str | Column) -> Column:
    """Part-time below 20, Full-time 20 to 40 inclusive, Over-time above 40."""
    return bin_rules(col, [("<", 20, "Part-time"), ("<=", 40, "Full-time"),
                           (">=", None, "Over-time")])


def clamp_width_bucket(col: str | Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 0..bins-1, left-closed, the maximum in the last bin."""
    c = _c(col)
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((c - lo) / width).cast("int")
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))
