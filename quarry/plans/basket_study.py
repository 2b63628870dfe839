"""Grocery basket mining: baskets, split, frequent itemsets, one-to-many
rules, top rule lists, and the rule recommender with its evaluation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import baskets as bk
from quarry.session import cut_lineage, input_job_folder
from quarry.sources.files import text_sink
from quarry.sources.tables import read_table
from quarry.sources.versions import replace_tables

MIN_SUPPORT = 0.003
MIN_CONFIDENCE = 0.05
SWEEP_SUPPORTS = [0.001, 0.002, 0.003, 0.005, 0.0075, 0.01]
SWEEP_CONFIDENCES = [0.01, 0.03, 0.05, 0.07, 0.1]


def basket_build(spark: SparkSession, data_dir: str, eval_set: str = "train") -> DataFrame:
    lines = read_table(spark, data_dir, "basket_lines", ["order_id", "eval_set", "product_id", "add_to_cart_order"])
    # rows equal in (order_id, add_to_cart_order) are exact copies; one shuffle
    # by order_id serves the de-duplication and both basket aggregations
    lines = (lines.where(F.col("eval_set") == eval_set).repartition("order_id")
             .dropDuplicates(["order_id", "add_to_cart_order"]))
    return bk.build_baskets(lines)


def basket_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.split_baskets(basket_build(spark, data_dir)).select("order_id", "split")


def _split_baskets(spark, data_dir) -> DataFrame:
    return bk.split_baskets(basket_build(spark, data_dir))


def _train(spark, data_dir) -> tuple[DataFrame, int]:
    train = _split_baskets(spark, data_dir).where(F.col("split") == "train").select("order_id", "items")
    return train, train.count()


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    train, n = _train(spark, data_dir)
    return bk.frequent_itemsets(train, n, bk.min_count_for(min_support, n))


def association_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    train, n = _train(spark, data_dir)
    sets = bk.frequent_itemsets(train, n, bk.min_count_for(min_support, n))
    return bk.association_rules(sets, n, min_confidence)


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    train, n = _train(spark, data_dir)
    return bk.rule_threshold_sweep(train, n, SWEEP_SUPPORTS, SWEEP_CONFIDENCES)


def top_rules_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.top_rules(association_rules(spark, data_dir), "support", 100)


def top_rules_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.top_rules(association_rules(spark, data_dir), "confidence", 100)


def common_top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = cut_lineage(association_rules(spark, data_dir))
    return bk.common_top_rules(bk.top_rules(rules, "support"), bk.top_rules(rules, "confidence"))


def rules_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = cut_lineage(association_rules(spark, data_dir))
    return bk.rules_text(bk.top_rules(rules, "support"), "support").unionByName(
        bk.rules_text(bk.top_rules(rules, "confidence"), "confidence"))


def basket_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _split_baskets(spark, data_dir).where(F.col("split") == "test")
    return bk.basket_holdout(test)


def _rules_and_holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rules mined on the train part and the held-out test baskets, from one
    build of the split baskets."""
    split = cut_lineage(_split_baskets(spark, data_dir))
    train = split.where(F.col("split") == "train").select("order_id", "items")
    n = train.count()
    rules = bk.association_rules(bk.frequent_itemsets(train, n, bk.min_count_for(MIN_SUPPORT, n)), n, MIN_CONFIDENCE)
    hold = bk.basket_holdout(split.where(F.col("split") == "test"))
    return rules, hold


def recommend_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rules, hold = _rules_and_holdout(spark, data_dir)
    return bk.recommend(rules, hold, k)


def recommender_eval_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, hold = _rules_and_holdout(spark, data_dir)
    return bk.evaluate_at_k(bk.recommend(rules, hold, 10), hold, 10)


def basket_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, hold = _rules_and_holdout(spark, data_dir)
    return bk.basket_curves(bk.recommend(rules, hold, 10), hold, 5, 10)


def basket_rules_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mine rules on the training baskets; write both top-100 lists as text
    and the basket count of each part; return the rules."""
    out = input_job_folder(spark, "basket_rules", data_dir, out_dir)
    split = _split_baskets(spark, data_dir)
    split.write.mode("overwrite").parquet(os.path.join(out, "baskets"))
    split = spark.read.parquet(os.path.join(out, "baskets"))
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n_baskets"))
    counts.write.mode("overwrite").option("header", True).csv(os.path.join(out, "split_counts"))
    train = split.where(F.col("split") == "train").select("order_id", "items")
    n = train.count()
    rules = bk.association_rules(bk.frequent_itemsets(train, n, bk.min_count_for(MIN_SUPPORT, n)), n, MIN_CONFIDENCE)
    rules.write.mode("overwrite").parquet(os.path.join(out, "rules"))
    rules = spark.read.parquet(os.path.join(out, "rules"))
    for by in ("support", "confidence"):
        text_sink(bk.rules_text(bk.top_rules(rules, by), by), os.path.join(out, f"top100_rules_by_{by}"),
                  order_by=["line_no"])
    return rules


def next_basket_recommendations(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Up to ``k`` products for every user to add to their latest basket, as written; a rerun replaces them."""
    lines = read_table(spark, data_dir, "basket_lines", ["user_id", "order_id", "order_number", "product_id"])
    baskets = cut_lineage(bk.latest_baskets(lines))
    out = input_job_folder(spark, "next_baskets", data_dir, out_dir)
    version = replace_tables(spark, out, {"recommendations": bk.recommend_additions(baskets, association_rules(spark, data_dir), k)})
    return spark.read.parquet(os.path.join(version, "recommendations"))


# --- independent SQL statements ------------------------------------------------------

_BASKETS_SQL = """
WITH bl AS (SELECT DISTINCT order_id, product_id, add_to_cart_order FROM basket_lines WHERE eval_set = 'train'),
pi AS (SELECT order_id, product_id, min(add_to_cart_order) AS pos, count(*) AS n FROM bl GROUP BY 1, 2),
baskets AS (SELECT order_id, list(product_id ORDER BY pos) AS items, sum(n)::BIGINT AS n_lines,
                   count(*)::INT AS n_items FROM pi GROUP BY order_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY md5('42|' || order_id::VARCHAR), order_id) - 1 AS rk,
                  count(*) OVER () AS n FROM baskets),
split AS (SELECT *, CASE WHEN rk < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM ranked)
"""

BASKET_BUILD_SQL = _BASKETS_SQL + "SELECT order_id, items, n_lines, n_items FROM baskets"
BASKET_SPLIT_SQL = _BASKETS_SQL + "SELECT order_id, split FROM split"
BASKET_HOLDOUT_SQL = _BASKETS_SQL + """
SELECT order_id, items[1:len(items) // 2] AS input_items, items[len(items) // 2 + 1:] AS truth_items
FROM split WHERE split = 'test' AND len(items) >= 2"""
