"""Basket mining and rule-based recommendation.

Baskets are formed by one shuffle on the order key; frequent itemsets come
from MLlib's parallel FP-growth; rules, recommendations and metrics are joins
and aggregates.  Only the basket count reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import digest_rank
from quarry.session import cut_lineage

CONF_TYPE = "decimal(10,4)"


def build_baskets(lines: DataFrame, order: str = "order_id", item: str = "product_id",
                  position: str = "add_to_cart_order") -> DataFrame:
    """One row per order: its distinct items ordered by first position.

    ``n_lines`` counts the order's lines, ``n_items`` its distinct items.
    A product placed twice appears once, at its first position.
    """
    per_item = lines.groupBy(order, item).agg(F.min(position).alias("_pos"), F.count(F.lit(1)).alias("_n"))
    agg = per_item.groupBy(order).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_pos"), F.col(item)))).alias("_s"),
        F.sum("_n").alias("n_lines"))
    return agg.select(order, F.transform("_s", lambda s: s[item]).alias("items"),
                      F.col("n_lines").cast("bigint"), F.size(F.col("_s")).alias("n_items"))


def split_baskets(baskets: DataFrame, key: str = "order_id", train_ratio: float = 0.8,
                  seed: int = 42, split_col: str = "split") -> DataFrame:
    """Seeded split: in digest order, the first floor(n x ratio) rows train."""
    ranked = digest_rank(baskets, key, seed)
    cut = F.floor(F.col("_group_n") * F.lit(train_ratio))
    return ranked.withColumn(split_col, F.when(F.col("_rank") < cut, "train").otherwise("test")) \
        .drop("_rank", "_group_n")


def min_count_for(min_support: float, n: int) -> int:
    """Absolute support: floor(min_support x n), at least 2."""
    return max(2, math.floor(min_support * n))


def frequent_itemsets(baskets: DataFrame, n: int, min_count: int, items: str = "items",
                      num_partitions: int | None = None) -> DataFrame:
    """Itemsets of any size in at least ``min_count`` baskets (items ascending).

    FP-growth takes the ceiling of support x n, so the support passed is
    (min_count - 0.5) / n, which yields exactly ``min_count``.
    """
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<bigint>, freq bigint, support double")
    fp = FPGrowth(itemsCol=items, minSupport=(min_count - 0.5) / n, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select(F.array_distinct(items).alias(items)))
    # the model's itemsets are an unpersisted RDD: keep them so that rule
    # generation, which reads them three times, does not mine three times
    out = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"),
                                    (F.col("freq") / F.lit(float(n))).alias("support"))
    out = cut_lineage(out)
    out.count()
    return out


def association_rules(itemsets: DataFrame, n: int, min_confidence: float,
                      keep_raw: bool = False) -> DataFrame:
    """One item on the left, all the other items of the set on the right.

    confidence = freq(S) / freq(lhs), kept when >= ``min_confidence`` before
    rounding; lift = confidence / support(rhs).  Metrics are then rounded half
    to even to 4 places.  ``keep_raw`` also returns freq and the unrounded
    confidence.
    """
    sets = itemsets.where(F.size("items") >= 2)
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("_a"), F.col("freq").alias("_fa"))
    rhs_freq = itemsets.select(F.col("items").alias("rhs"), F.col("freq").alias("_fr"))
    r = (sets.select("items", "freq", F.explode("items").alias("_a"))
         .withColumn("rhs", F.array_except("items", F.array("_a")))
         .join(singles, "_a").join(rhs_freq, "rhs"))
    conf = F.col("freq") / F.col("_fa")
    r = r.withColumn("_conf", conf).where(F.col("_conf") >= F.lit(min_confidence))
    out = r.select(F.array("_a").alias("lhs"), "rhs",
                   F.bround(F.col("freq") / F.lit(float(n)), 4).alias("support"),
                   F.bround("_conf", 4).alias("confidence"),
                   F.bround(F.col("_conf") / (F.col("_fr") / F.lit(float(n))), 4).alias("lift"),
                   *(["freq", "_conf"] if keep_raw else []))
    return out


def rule_threshold_sweep(baskets: DataFrame, n: int, supports: Sequence[float],
                         confidences: Sequence[float]) -> DataFrame:
    """Rule counts for every (support, confidence) pair, mined once at the loosest."""
    loosest = min(min_count_for(s, n) for s in supports)
    sets = frequent_itemsets(baskets, n, loosest)
    rules = association_rules(sets, n, min(confidences), keep_raw=True)
    grid = [(s, c) for s in supports for c in confidences]
    aggs = [F.count_if((F.col("freq") >= min_count_for(s, n)) & (F.col("_conf") >= F.lit(c))).alias(f"g{i}")
            for i, (s, c) in enumerate(grid)]
    wide = rules.agg(*aggs)
    stack = ", ".join(f"CAST({s} AS DOUBLE), CAST({c} AS DOUBLE), g{i}" for i, (s, c) in enumerate(grid))
    return wide.selectExpr(f"stack({len(grid)}, {stack}) as (min_support, min_confidence, n_rules)")


def rule_order(primary: str) -> list[Column]:
    secondary = "confidence" if primary == "support" else "support"
    return [F.col(primary).desc(), F.col(secondary).desc(), F.col("lhs")[0], F.col("rhs")]


def top_rules(rules: DataFrame, by: str = "support", n: int = 100) -> DataFrame:
    """The n best rules by rounded ``by`` metric, numbered 1..n."""
    order = rule_order(by)
    top = rules.orderBy(*order).limit(n)
    # numbering at most n rows
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "lhs", "rhs", "support", "confidence", "lift")


def common_top_rules(by_support: DataFrame, by_confidence: DataFrame) -> DataFrame:
    a = by_support.withColumnRenamed("rank", "rank_by_support")
    b = by_confidence.select("lhs", "rhs", F.col("rank").alias("rank_by_confidence"))
    return a.join(b, ["lhs", "rhs"]).select("lhs", "rhs", "support", "confidence", "lift",
                                            "rank_by_support", "rank_by_confidence")


def rules_text(ranked: DataFrame, list_name: str) -> DataFrame:
    """Five lines per rule: rank, LHS, RHS, metrics to 4 places, 60 hyphens."""
    def braces(c):
        return F.concat(F.lit("{"), F.array_join(F.transform(c, lambda x: x.cast("string")), ", "), F.lit("}"))
    lines = F.array(
        F.concat(F.lit("Rule "), F.col("rank").cast("string"), F.lit(":")),
        F.concat(F.lit("LHS → "), braces(F.col("lhs"))),
        F.concat(F.lit("RHS → "), braces(F.col("rhs"))),
        F.format_string("Support: %.4f | Confidence: %.4f | Lift: %.4f", "support", "confidence", "lift"),
        F.lit("-" * 60))
    return ranked.select(F.lit(list_name).alias("list"), "rank", F.posexplode(lines).alias("_j", "line")) \
        .select("list", ((F.col("rank") - 1) * 5 + F.col("_j") + 1).cast("int").alias("line_no"), "line")


def basket_holdout(baskets: DataFrame, key: str = "order_id") -> DataFrame:
    """First floor(m / 2) items are the input, the rest the truth (m >= 2)."""
    m = F.size("items")
    half = F.floor(m / 2).cast("int")
    return (baskets.where(m >= 2)
            .select(key, F.slice("items", F.lit(1), half).alias("input_items"),
                    F.slice("items", half + 1, m).alias("truth_items")))


def recommend(rules: DataFrame, inputs: DataFrame, k: int = 10, key: str = "order_id",
              exclude_seen: bool = False) -> DataFrame:
    """Score items by the summed rounded confidence of the rules each basket fires.

    A rule fires when its left item is among the basket's input items.  Items
    are ranked by score descending, then id; the top ``k`` are returned.
    """
    fired = (inputs.select(key, F.explode("input_items").alias("_lhs"))
             .join(rules.select(F.col("lhs")[0].alias("_lhs"), "rhs",
                                F.col("confidence").cast(CONF_TYPE).alias("_c")), "_lhs"))
    cand = fired.select(key, F.explode("rhs").alias("product_id"), "_c")
    if exclude_seen:
        seen = inputs.select(key, F.explode("input_items").alias("product_id"))
        cand = cand.join(seen, [key, "product_id"], "left_anti")
    scores = cand.groupBy(key, "product_id").agg(F.sum("_c").cast("decimal(20,4)").alias("score"))
    w = Window.partitionBy(key).orderBy(F.col("score").desc(), "product_id")
    return (scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select(key, "rank", "product_id", "score"))


def _rec_lists(recs: DataFrame, holdout: DataFrame, key: str) -> DataFrame:
    lists = recs.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("rank", "product_id"))).alias("_r"))
    lists = lists.select(key, F.transform("_r", lambda s: s["product_id"]).alias("recs"))
    return lists.join(holdout, key)


def latest_baskets(lines: DataFrame) -> DataFrame:
    """``user_id`` and ``product_id`` of the distinct products in every user's latest order."""
    order = F.struct("order_number", "order_id").alias("placed")
    products = lines.select("user_id", order, "product_id").distinct()
    latest = products.groupBy("user_id").agg(F.max("placed").alias("placed"))
    return products.join(latest, ["user_id", "placed"]).select("user_id", "product_id")


def recommend_additions(baskets: DataFrame, rules: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` products per user that rules suggest for their basket and that it lacks.

    ``baskets`` has ``user_id`` and ``product_id``, ``rules`` one item in ``lhs``.
    A product scores the exact sum of the confidences of all rules that lead to it.
    """
    # rules added up by the two products they connect: one row per pair, however many rules there are
    leads = (rules.select(F.col("lhs")[0].alias("product_id"), F.explode("rhs").alias("suggested"), F.col("confidence").cast("decimal(5,4)").alias("c"))
             .groupBy("product_id", "suggested").agg(F.sum("c").alias("c")))
    scores = baskets.join(leads, "product_id").groupBy("user_id", "suggested").agg(F.sum("c").cast("decimal(20,4)").alias("score"))
    new = scores.withColumnRenamed("suggested", "product_id").join(baskets, ["user_id", "product_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "product_id", "score")


def evaluate_at_k(recs: DataFrame, holdout: DataFrame, max_k: int = 10, key: str = "order_id") -> DataFrame:
    """Mean precision (over the number recommended), recall and F1 per k.

    Baskets without recommendations are left out; with none, means are 0.
    """
    j = _rec_lists(recs, holdout, key).select(key, "recs", "truth_items",
                                               F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k"))
    top = F.slice("recs", 1, F.col("k"))
    hits = F.size(F.filter(top, lambda x: F.array_contains("truth_items", x)))
    m = j.select("k", hits.alias("_h"), F.size(top).alias("_nr"), F.size("truth_items").alias("_nt"))
    m = m.select("k", (F.col("_h") / F.col("_nr")).alias("p"), (F.col("_h") / F.col("_nt")).alias("r"))
    m = m.withColumn("f", F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r")))
                     .otherwise(0.0))
    agg = m.groupBy("k").agg(F.count(F.lit(1)).alias("n_baskets"), F.avg("p").alias("precision"),
                             F.avg("r").alias("recall"), F.avg("f").alias("f1"))
    spark = recs.sparkSession
    # k = 1..max_k: a parameter-sized frame
    ks = spark.range(1, max_k + 1).select(F.col("id").cast("int").alias("k"))
    return ks.join(agg, "k", "left").select(
        "k", F.coalesce("n_baskets", F.lit(0)).cast("bigint").alias("n_baskets"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")])


def basket_curves(recs: DataFrame, holdout: DataFrame, n_baskets: int = 5, max_k: int = 10,
                  key: str = "order_id") -> DataFrame:
    """Precision (over k) and recall at each k for sample baskets: in key
    order, every basket with a hit plus the first without, until n."""
    j = _rec_lists(recs, holdout, key)
    hit = F.exists("recs", lambda x: F.array_contains("truth_items", x))
    j = j.withColumn("_hit", hit)
    chosen = (j.where("_hit").orderBy(key).limit(n_baskets)
              .unionByName(j.where(~F.col("_hit")).orderBy(key).limit(1))
              .orderBy(key).limit(n_baskets))
    e = chosen.select(key, "recs", "truth_items", F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k"))
    top = F.slice("recs", 1, F.col("k"))
    hits = F.size(F.filter(top, lambda x: F.array_contains("truth_items", x)))
    return e.select(key, F.col("k").cast("int"), (hits / F.col("k")).alias("precision_at_k"),
                    (hits / F.size("truth_items")).alias("recall_at_k"))
