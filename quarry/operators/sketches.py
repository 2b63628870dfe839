"""Column profiles kept as mergeable sketches, so that new files don't mean reading old ones again.

A profile is one small row per column: counts, a HyperLogLog sketch of its
values and, for numbers, a KLL sketch of their distribution.  Profiles of two
sets of rows merge into the profile of both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.versions import current_version, replace_tables

DISTINCT_ERROR = 0.016     # relative standard error of distinct counts
RANK_ERROR = 0.0166        # a quantile's rank is off by no more, 99 times in 100
_NUMERIC = ("int", "bigint", "smallint", "tinyint", "float", "double", "decimal")


def sketch_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: ``column_name``, ``rows``, ``nulls``, and the sketches ``different`` and ``spread``.

    Everything is gathered in one pass.  NaN counts as a value but not in ``spread``.
    """
    totals, profiles = [F.count("*").alias("rows")], []
    for i, (name, kind) in enumerate(df.dtypes):
        column = F.col(f"`{name}`")
        totals += [F.count(column).alias(f"n{i}"), F.hll_sketch_agg(column.cast("string")).alias(f"d{i}")]
        spread = F.lit(None).cast("binary")
        if kind.startswith(_NUMERIC):
            number = column.cast("double")
            totals.append(F.kll_sketch_agg_double(F.when(~F.isnan(number), number)).alias(f"s{i}"))
            spread = F.col(f"s{i}")
        profiles.append(F.struct(F.lit(name).alias("column_name"), F.col("rows"), (F.col("rows") - F.col(f"n{i}")).alias("nulls"),
                                 F.col(f"d{i}").alias("different"), spread.alias("spread")))
    return df.agg(*totals).select(F.inline(F.array(*profiles)))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """The profile of all rows behind several profiles, in the same form."""
    return sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_union_agg("different").alias("different"),
        F.when(F.count("spread") > 0, F.kll_merge_agg_double("spread")).alias("spread"))


def read_profile(sketches: DataFrame) -> DataFrame:
    """What a merged profile says: counts, estimated distinct values, and lowest, quartiles and highest of numbers.

    Lowest and highest are exact; see ``DISTINCT_ERROR`` and ``RANK_ERROR`` for the rest.
    """
    filled = F.col("spread").isNotNull() & (F.kll_sketch_get_n_double("spread") > 0)
    marks = {"lowest": 0.0, "lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75, "highest": 1.0}
    return sketches.select("column_name", "rows", "nulls", F.hll_sketch_estimate("different").alias("distinct_estimate"), *[
        F.when(filled, F.kll_sketch_get_quantile_double("spread", F.lit(at))).alias(name) for name, at in marks.items()])


def _files(spark: SparkSession, path: str) -> set[tuple[str, int, int]]:
    """Path, size and time of change of every data file under ``path``."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed, found = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True), set()
    while listed.hasNext():
        file = listed.next()
        if not file.getPath().getName().startswith(("_", ".")):
            found.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return found


def refresh_sketches(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]], folder: str) -> DataFrame:
    """The merged sketches of a Parquet table, kept in ``folder``; reads only files that came since the last run.

    ``columns`` names the columns to profile and their types.  If a file that
    was read before has changed or gone, all files are read again.
    """
    listed, version = _files(spark, path), current_version(spark, folder)
    seen = {tuple(r) for r in spark.read.parquet(f"{version}/files").collect()} if version else set()
    if not seen <= listed:
        seen = set()
    if not version or seen != listed:
        new = spark.read.parquet(*sorted(name for name, _, _ in listed - seen))
        sketches = sketch_columns(new.select([F.col(c).cast(t).alias(c) for c, t in columns]))
        if seen:
            sketches = merge_sketches(sketches.unionByName(spark.read.parquet(f"{version}/sketches")))
        version = replace_tables(spark, folder, {
            "sketches": sketches, "files": spark.createDataFrame(sorted(listed), "path string, size bigint, changed bigint")})
    return spark.read.parquet(f"{version}/sketches")
