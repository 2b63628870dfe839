"""Customer clustering study: per-customer features from the warehouse,
k-means with seeded starts, inertia and silhouette, profiles and PCA."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cluster as cu
from quarry.operators import warehouse as wh
from quarry.plans.warehouse_reports import load_fact
from quarry.session import cut_lineage, input_job_folder, session_memo
from quarry.sources.tables import read_table

FEATURES = ["age", "family_size", "married", "n_orders", "total_spend", "recency_days"]
REFERENCE_DATE = dt.date(2019, 1, 1)
K = 5
K_SWEEP = [2, 5, 7, 9]


def shopper_cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers = read_table(spark, data_dir, "shoppers", ["shopper_id", "age", "family_size", "ever_married"]) \
        .where(F.col("age").isNotNull() & F.col("family_size").isNotNull())
    fact = load_fact(spark, data_dir)
    per = fact.groupBy(F.col("customer_id").alias("shopper_id")).agg(
        F.count_distinct("order_id").alias("n_orders"),
        # a shopper whose lines all lack a quantity has spent nothing
        F.coalesce(F.sum(wh.line_revenue()).cast("double"), F.lit(0.0)).alias("total_spend"),
        F.max("order_date").alias("_last"))
    df = shoppers.join(per, "shopper_id").select(
        "shopper_id", F.col("age").cast("double").alias("age"), F.col("family_size").cast("double"),
        F.when(F.col("ever_married") == "Yes", 1).otherwise(0).alias("married"),
        F.col("n_orders").cast("bigint"), "total_spend",
        F.datediff(F.lit(REFERENCE_DATE), F.col("_last")).cast("int").alias("recency_days"))
    return cu.standardize(df, FEATURES)


def _points(spark, data_dir) -> DataFrame:
    return session_memo(spark, ("cluster_points",), data_dir,
                        lambda: cut_lineage(shopper_cluster_features(spark, data_dir)))


def _fitted(spark, data_dir, k: int):
    """k-means on the customer points, fitted once per session and k."""
    return session_memo(spark, ("kmeans", k), data_dir, lambda: cu.kmeans(_points(spark, data_dir), k, "shopper_id"))


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    assigned, _, _ = _fitted(spark, data_dir, k)
    return assigned


def cluster_inertia(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    pts = _points(spark, data_dir)
    _, cents, _ = _fitted(spark, data_dir, k)
    return spark.createDataFrame([(k, cu.inertia(pts, cents))], "k int, inertia double")


def cluster_silhouette(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    pts = _points(spark, data_dir)
    assigned, _, _ = _fitted(spark, data_dir, k)
    s = cu.silhouette(pts.join(assigned, "shopper_id"), key="shopper_id")
    return spark.createDataFrame([(k, s)], "k int, silhouette double")


def k_sweep(spark: SparkSession, data_dir: str, ks=tuple(K_SWEEP)) -> DataFrame:
    pts = _points(spark, data_dir)
    rows = []
    for k, (assigned, cents, _) in cu.kmeans_sweep(pts, ks, "shopper_id").items():
        rows.append((k, cu.inertia(pts, cents), cu.silhouette(pts.join(assigned, "shopper_id"), key="shopper_id")))
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


def cluster_profile(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    pts = _points(spark, data_dir)
    assigned, _, _ = _fitted(spark, data_dir, k)
    j = pts.join(assigned, "shopper_id")
    return j.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("age").alias("mean_age"),
        F.avg("family_size").alias("mean_family_size"), F.avg("married").alias("share_married"),
        F.avg("n_orders").alias("mean_n_orders"), F.avg("total_spend").alias("mean_total_spend"),
        F.avg("recency_days").alias("mean_recency_days"))


def pca_projection(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    pts = _points(spark, data_dir)
    comps, mean, _ = cu.principal_components(pts, "features", len(FEATURES))
    assigned, _, _ = _fitted(spark, data_dir, k)
    return cu.pca_project(pts, "features", comps, mean).join(assigned, "shopper_id") \
        .select("shopper_id", "pc1", "pc2", "cluster")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    comps, _, ratios = cu.principal_components(pts, "features", len(FEATURES))
    rows = [(f, float(comps[0][i]), float(comps[1][i]), ratios[0], ratios[1]) for i, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "feature string, pc1 double, pc2 double, explained_1 double, explained_2 double")


def customer_clustering_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            k: int = K) -> DataFrame:
    """Features, k sweep, k-means with the chosen k, profiles and projection.

    Features are written once and read back so every later pass starts from
    a stored table.  Returns one row per written result with its row count.
    """
    out = input_job_folder(spark, "customer_clusters", data_dir, out_dir)
    feat_path = os.path.join(out, "features")
    shopper_cluster_features(spark, data_dir).write.mode("overwrite").parquet(feat_path)
    pts = cut_lineage(spark.read.parquet(feat_path))
    sweep = []
    fits = cu.kmeans_sweep(pts, sorted({k, *K_SWEEP}), "shopper_id")
    for kk in K_SWEEP:
        a, c, _ = fits[kk]
        sweep.append((kk, cu.inertia(pts, c), cu.silhouette(pts.join(a, "shopper_id"), key="shopper_id")))
    assigned = fits[k][0]
    j = pts.join(assigned, "shopper_id")
    comps, mean, ratios = cu.principal_components(pts, "features", len(FEATURES))
    results = {
        "k_sweep": spark.createDataFrame(sweep, "k int, inertia double, silhouette double"),
        "clusters": assigned,
        "profile": j.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_rows"),
                                            *[F.avg(f).alias(f"mean_{f}") for f in FEATURES]),
        "projection": cu.pca_project(j, "features", comps, mean).select("shopper_id", "pc1", "pc2", "cluster"),
        "loadings": spark.createDataFrame(
            [(f, float(comps[0][i]), float(comps[1][i]), ratios[0], ratios[1]) for i, f in enumerate(FEATURES)],
            "feature string, pc1 double, pc2 double, explained_1 double, explained_2 double"),
    }
    rows = []
    for name, df in results.items():
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "result string, n_rows bigint")
