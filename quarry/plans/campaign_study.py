"""Marketing campaigns: identifiers, attribute-oriented induction at three
levels, characteristic rules, and full and iceberg cubes."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.binning import bin_right_closed
from quarry.functions.text import null_if_nan, strip_ws
from quarry.operators import cleaning as cl
from quarry.operators import cubes as cu
from quarry.operators.segments import frequent_segments
from quarry.session import input_job_folder
from quarry.sources.files import csv_sink
from quarry.sources.tables import read_table

INF = float("inf")
LMH = ["Low", "Medium", "High"]
LH = ["Low", "High"]

# Concept hierarchies: (source column, right-closed edges, labels) per level.
FINE_LEVELS = {
    "subscription_length_group": ("subscription_length", [-1, 6, 18, INF], ["Short", "Medium", "Long"]),
    "revenue_level": ("revenue_generated", [-1, 30000, 70000, INF], LMH),
    "budget_level": ("budget", [-1, 20000, 40000, INF], LMH),
    "roi_level": ("roi", [-1, 1, 2, INF], LMH),
    "bundle_price_level": ("bundle_price", [-1, 250, 400, INF], LMH),
    "discount_level_group": ("discount_level", [-1, 20, 40, INF], LMH),
    "units_sold_group": ("units_sold", [-1, 50, 100, INF], LMH),
    "satisfaction_level": ("customer_satisfaction_post_refund", [0, 2, 3, 5], LMH),
}
COARSE_LEVELS = {
    **FINE_LEVELS,
    "subscription_length_group": ("subscription_length", [-1, 12, INF], ["Short", "Long"]),
    "revenue_level": ("revenue_generated", [-1, 50000, INF], LH),
    "budget_level": ("budget", [-1, 30000, INF], LH),
    "roi_level": ("roi", [-1, 1.5, INF], LH),
    "bundle_price_level": ("bundle_price", [-1, 300, INF], LH),
}
CORE_LEVELS = {
    "subscription_length_group": ("subscription_length", [-1, 12, INF], ["Short", "Long"]),
    "revenue_level": ("revenue_generated", [-1, 50000, INF], LH),
    "roi_level": ("roi", [-1, 1.5, INF], LH),
    "satisfaction_level": ("customer_satisfaction_post_refund", [0, 2, 5], LH),
}
TEN_ATTRIBUTES = ["subscription_tier", "subscription_length_group", "revenue_level", "budget_level",
                  "roi_level", "bundle_price_level", "discount_level_group", "units_sold_group",
                  "satisfaction_level", "common_keywords"]
CORE_ATTRIBUTES = ["subscription_tier", "subscription_length_group", "revenue_level", "roi_level",
                   "satisfaction_level"]

CUBE_DIMS = ["subscription_tier", "subscription_length", "discount_level"]
CUBE_MEASURES = ["budget", "clicks", "conversions", "revenue_generated", "units_sold",
                 "customer_satisfaction_post_refund"]
SWEEP_THRESHOLDS = [0, 2, 5, 10, 20, 50, 100, 200, 500, 1000]


def read_campaigns(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, "campaigns", columns)


def _induce(spark, data_dir, levels, attributes) -> DataFrame:
    df = read_campaigns(spark, data_dir)
    hier = {name: bin_right_closed(src, edges, labels) for name, (src, edges, labels) in levels.items()}
    keep = [a for a in attributes if a not in hier]
    g = cu.generalize(df, hier, keep)
    return cu.attribute_induction(g, attributes).select(*attributes, "n_rows")


def attribute_induction_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _induce(spark, data_dir, FINE_LEVELS, TEN_ATTRIBUTES)


def attribute_induction_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _induce(spark, data_dir, COARSE_LEVELS, TEN_ATTRIBUTES)


def attribute_induction_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return _induce(spark, data_dir, CORE_LEVELS, CORE_ATTRIBUTES).orderBy(F.col("n_rows").desc(), *CORE_ATTRIBUTES)


def characteristic_rules(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    fine = attribute_induction_fine(spark, data_dir)
    order = [F.col("n_rows").desc(), *[F.col(a) for a in TEN_ATTRIBUTES]]
    top = fine.orderBy(*order).limit(n)
    total = fine.agg(F.sum("n_rows").alias("_total"))
    return (top.crossJoin(F.broadcast(total))
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .withColumn("share", F.col("n_rows") / F.col("_total"))
            .select("rank", *TEN_ATTRIBUTES, "n_rows", "share"))


def campaign_identifier_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.identifier_columns(read_campaigns(spark, data_dir))


def campaign_full_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_campaigns(spark, data_dir, CUBE_DIMS + CUBE_MEASURES)
    return cu.full_cube(df, CUBE_DIMS, CUBE_MEASURES)


def campaign_iceberg_cube(spark: SparkSession, data_dir: str, minsup: int = 20) -> DataFrame:
    df = read_campaigns(spark, data_dir, CUBE_DIMS + CUBE_MEASURES)
    return cu.iceberg_cube(df, CUBE_DIMS, CUBE_MEASURES, minsup)


def iceberg_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.iceberg_size_sweep(read_campaigns(spark, data_dir, CUBE_DIMS), CUBE_DIMS, SWEEP_THRESHOLDS)


def campaign_cube_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      minsup: int = 20) -> DataFrame:
    """The campaign study: profile, drop identifiers, generalise at three
    levels, list characteristic rules, build the cubes; write each result.

    Returns one row per written result with its row count.
    """
    out = input_job_folder(spark, "campaign_cubes", data_dir, out_dir)
    campaigns = read_campaigns(spark, data_dir)
    ids = cl.identifier_columns(campaigns)
    results = {
        "profile": cl.profile_columns(campaigns),
        "identifiers": ids,
        "kept_columns": spark.createDataFrame(
            [(c,) for c in cl.drop_identifiers(campaigns).columns], "column_name string"),
        "induction_fine": attribute_induction_fine(spark, data_dir),
        "induction_coarse": attribute_induction_coarse(spark, data_dir),
        "induction_core": attribute_induction_core(spark, data_dir),
        "characteristic_rules": characteristic_rules(spark, data_dir),
        "full_cube": campaign_full_cube(spark, data_dir),
        "iceberg_cube": campaign_iceberg_cube(spark, data_dir, minsup),
        "iceberg_size_sweep": iceberg_size_sweep(spark, data_dir),
    }
    rows = []
    for name, df in results.items():
        path = os.path.join(out, name)
        if name == "full_cube":
            csv_sink(df, path)
        else:
            df.write.mode("overwrite").parquet(path)
        rows.append((name, df.count()))
    return spark.createDataFrame(rows, "result string, n_rows bigint")


def _keywords() -> Column:
    """The distinct keywords of a campaign: trimmed, in lower case."""
    return F.array_distinct(F.filter(F.transform(F.split("common_keywords", ","), lambda k: F.lower(strip_ws(k))), lambda k: k != ""))


def campaign_keyword_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns, clicks, conversions and revenue of each marketing keyword; a campaign counts in full for each of its own."""
    rows = read_campaigns(spark, data_dir, ["common_keywords", "clicks", "conversions", "revenue_generated", "roi"])
    totals = rows.withColumn("keyword", F.explode(_keywords())).groupBy("keyword").agg(
        F.count("*").alias("n_campaigns"), F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"),
        F.sum("revenue_generated").alias("revenue"), F.avg(null_if_nan("roi")).alias("mean_roi"))
    return totals.select("keyword", "n_campaigns", "clicks", "conversions", "revenue",
                         F.try_divide(100.0 * F.col("conversions"), F.col("clicks")).alias("conversion_pct"), "mean_roi")


def campaign_payoff_segments(spark: SparkSession, data_dir: str, least_share: float = 0.01, least_rows: int = 20) -> DataFrame:
    """Combinations of campaign traits with how well their campaigns convert, against all campaigns, and pay back their budget."""
    rows = read_campaigns(spark, data_dir, ["subscription_tier", "subscription_length", "budget", "bundle_price", "discount_level",
                                            "common_keywords", "clicks", "conversions", "revenue_generated"])
    levels = {name: bin_right_closed(*FINE_LEVELS[name]) for name in ("subscription_length_group", "budget_level", "bundle_price_level", "discount_level_group")}
    traits = [F.concat(F.lit(f"{name}="), value) for name, value in {"subscription_tier": F.col("subscription_tier"), **levels}.items()]
    keywords = F.transform(F.coalesce(_keywords(), F.array().cast("array<string>")), lambda k: F.concat(F.lit("keyword="), k))
    paid = null_if_nan("budget").isNotNull() & null_if_nan("revenue_generated").isNotNull()
    rows = rows.select(F.concat(F.array(*traits), keywords).alias("traits"), "clicks", "conversions",
                       F.when(paid, F.col("revenue_generated")).alias("revenue"), F.when(paid, F.col("budget")).alias("budget"))
    overall = rows.agg(F.count("*").alias("n"), F.sum("conversions").alias("conversions"), F.sum("clicks").alias("clicks")).first()
    base = 100.0 * overall["conversions"] / overall["clicks"] if overall["clicks"] else None
    found = frequent_segments(rows, ["clicks", "conversions", "revenue", "budget"], max(least_rows, int(least_share * overall["n"])))
    pct = F.try_divide(100.0 * F.col("conversions"), F.col("clicks"))
    return found.select("traits", F.col("n_rows").alias("n_campaigns"), pct.alias("conversion_pct"),
                        F.try_divide(pct, F.lit(base).cast("double")).alias("conversion_lift"),
                        F.try_divide("revenue", "budget").alias("revenue_ratio"))


# --- independent SQL statements ------------------------------------------------------

def _bin_sql(col: str, edges, labels) -> str:
    parts = []
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        hi_s = "'infinity'::DOUBLE" if hi == INF else str(hi)
        parts.append(f"WHEN {col} > {lo} AND {col} <= {hi_s} THEN '{lab}'")
    return "CASE " + " ".join(parts) + " END"


def _induction_sql(levels, attributes, order=False) -> str:
    sel = ", ".join(f"{_bin_sql(src, e, lab)} AS {name}" for name, (src, e, lab) in levels.items())
    keep = ", ".join(a for a in attributes if a not in levels)
    nn = " AND ".join(f"{a} IS NOT NULL" for a in attributes)
    cols = ", ".join(attributes)
    return (f"WITH g AS (SELECT {keep}, {sel} FROM campaigns)\n"
            f"SELECT {cols}, count(*) AS n_rows FROM g WHERE {nn} GROUP BY {cols}")


ATTRIBUTE_INDUCTION_FINE_SQL = _induction_sql(FINE_LEVELS, TEN_ATTRIBUTES)
ATTRIBUTE_INDUCTION_COARSE_SQL = _induction_sql(COARSE_LEVELS, TEN_ATTRIBUTES)
ATTRIBUTE_INDUCTION_CORE_SQL = _induction_sql(CORE_LEVELS, CORE_ATTRIBUTES) + " ORDER BY n_rows DESC"

CHARACTERISTIC_RULES_SQL = ("WITH f AS (" + ATTRIBUTE_INDUCTION_FINE_SQL + ")\n"
                            "SELECT (row_number() OVER (ORDER BY n_rows DESC, " + ", ".join(TEN_ATTRIBUTES) +
                            "))::INT AS rank, " + ", ".join(TEN_ATTRIBUTES) +
                            ", n_rows, n_rows / (SELECT sum(n_rows) FROM f)::DOUBLE AS share FROM f "
                            "ORDER BY rank LIMIT 10")

_CUBE_SQL = """
SELECT CASE WHEN grouping(subscription_tier) = 1 THEN 'ALL' ELSE subscription_tier END AS subscription_tier,
       CASE WHEN grouping(subscription_length) = 1 THEN 'ALL' ELSE CAST(subscription_length AS VARCHAR) END AS subscription_length,
       CASE WHEN grouping(discount_level) = 1 THEN 'ALL' ELSE CAST(discount_level AS VARCHAR) END AS discount_level,
       count(*) AS n_rows, sum(budget) AS budget, sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
       sum(revenue_generated) AS revenue_generated, sum(units_sold)::BIGINT AS units_sold,
       sum(customer_satisfaction_post_refund) AS customer_satisfaction_post_refund
FROM campaigns GROUP BY CUBE (subscription_tier, subscription_length, discount_level)
"""

CAMPAIGN_FULL_CUBE_SQL = _CUBE_SQL
CAMPAIGN_ICEBERG_CUBE_SQL = "SELECT * FROM (" + _CUBE_SQL + ") c WHERE n_rows >= 20"
ICEBERG_SIZE_SWEEP_SQL = ("WITH c AS (" + _CUBE_SQL + "), t(minsup) AS (VALUES "
                          + ", ".join(f"({t})" for t in SWEEP_THRESHOLDS) + ")\n"
                          "SELECT minsup::INT AS minsup, (SELECT count(*) FROM c WHERE n_rows >= minsup) AS n_cells FROM t")

CAMPAIGN_KEYWORD_RESULTS_SQL = """
WITH k AS (SELECT DISTINCT campaign_id, unnest(list_transform(string_split(common_keywords, ','), lambda x: lower(trim(x)))) AS keyword FROM campaigns)
SELECT keyword, count(*) AS n_campaigns, sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions, sum(revenue_generated) AS revenue,
       CASE WHEN sum(clicks) <> 0 THEN 100.0 * sum(conversions) / sum(clicks) END AS conversion_pct, avg(CASE WHEN NOT isnan(roi) THEN roi END) AS mean_roi
FROM k JOIN campaigns USING (campaign_id) WHERE keyword <> '' GROUP BY keyword"""
