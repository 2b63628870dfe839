"""Feature preparation: map and label encoding, one-hot, scaling, and
seeded stratified splits and folds.

Fitted state (vocabularies, means, deviations) is model-sized and kept in a
small dictionary, so it can be saved and applied unchanged to new rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import digest_rank


def map_encode(col: str | Column, mapping: Mapping[str, int]) -> Column:
    """Two-valued text to codes (e.g. Yes 1, No 0); anything else is null."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(m, c)


def fit_label_codes(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values per column (the code is the position)."""
    out = {}
    for c in cols:
        vals = [r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().collect()]
        out[c] = sorted(vals)
    return out


def label_encode(col: str, vocabulary: Sequence[str]) -> Column:
    """Code = 0-based position in the fitted sorted vocabulary; unseen gives 0."""
    m = F.create_map(*[x for i, v in enumerate(vocabulary) for x in (F.lit(v), F.lit(i))])
    return F.coalesce(F.try_element_at(m, F.col(col)), F.lit(0))


def one_hot(df: DataFrame, col: str, levels: Sequence[str], prefix: str | None = None) -> DataFrame:
    """0/1 indicators for every fitted level except the first sorted one;
    scoring rows get the training columns, zeros for unseen values."""
    prefix = prefix or col
    return df.withColumns({f"{prefix}_{v}": F.when(F.col(col) == v, 1).otherwise(0)
                           for v in sorted(levels)[1:]})


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).collect()[0]
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in cols}


def standardize(df: DataFrame, cols: Sequence[str], scaler: Mapping[str, tuple[float, float]],
                out: str = "features") -> DataFrame:
    """(x - mean) / deviation with fitted values; a constant column gives 0."""
    parts = []
    for c in cols:
        m, s = scaler[c]
        parts.append(F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    return df.withColumn(out, F.array(*parts))


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Per class, in seeded digest order, the first ceil(test_size x size) rows test."""
    r = digest_rank(df, key, seed, by=[label])
    cut = F.ceil(F.col("_group_n") * F.lit(test_size))
    return r.withColumn(split_col, F.when(F.col("_rank") < cut, "test").otherwise("train")) \
        .drop("_rank", "_group_n")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 3, seed: int = 42,
                     fold_col: str = "fold") -> DataFrame:
    """Per class, in seeded digest order, row i goes to fold i mod k."""
    r = digest_rank(df, key, seed, by=[label])
    return r.withColumn(fold_col, (F.col("_rank") % k).cast("int")).drop("_rank", "_group_n")


def save_state(state: dict, path: str, spark) -> None:
    """Persist fitted preparation state as a one-row JSON text table."""
    spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode("overwrite").text(path)


def load_state(path: str, spark) -> dict:
    return json.loads(spark.read.text(path).collect()[0][0])


def ceil_share(n: int, share: float) -> int:
    return math.ceil(n * share)
