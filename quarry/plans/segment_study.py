"""Customer segment classification: profile preparation, stratified
splits and folds, RBF SVMs (one-vs-all, one-vs-one), the balanced forest,
tuning, evaluation and batch scoring of unlabelled customers."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import classify as clf
from quarry.operators import features as fe
from quarry.operators import forest as fo
from quarry.operators.ordering import fill_directional
from quarry.session import cut_lineage, input_job_folder, session_memo
from quarry.sources.tables import read_table
from quarry.sources.versions import current_version, new_version, publish_version, replace_tables, write_tables

PROFILE = ["gender", "ever_married", "age", "graduated", "profession", "work_experience",
           "spending_score", "family_size", "var_1"]
BINARY_CODES = {"gender": {"Male": 1, "Female": 0}, "ever_married": {"Yes": 1, "No": 0},
                "graduated": {"Yes": 1, "No": 0}}
CATEGORICAL = ["profession", "spending_score", "var_1"]
OVA_GRID = [(c, g) for c in (50.0, 100.0, 200.0) for g in (0.01, 0.005, 0.001)]
OVO_GRID = [(c, g) for c in (10.0, 50.0, 100.0) for g in (0.001, 0.01)]
# Trees, depth range, share of features and share of rows of the forest used for scoring.
FOREST = (80, (6, 15), 0.5, 0.8)
FOREST_GRID = [(d, f, s) for d, f, s in product([(6, 12), (8, 18), (10, 22)], [0.4, 0.5, 0.6], [0.7, 0.8])]


def read_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers", ["shopper_id", *PROFILE, "segmentation"])


def fit_preparation(fit_rows: DataFrame) -> dict:
    """Vocabularies of the categorical fields and scaler of the nine features."""
    codes = fe.fit_label_codes(fit_rows, CATEGORICAL)
    encoded = encode(fit_rows, {"codes": codes})
    return {"codes": codes, "scaler": fe.fit_scaler(encoded, PROFILE)}


def encode(df: DataFrame, state: dict) -> DataFrame:
    cols = {c: fe.map_encode(c, m) for c, m in BINARY_CODES.items()}
    cols.update({c: fe.label_encode(c, state["codes"][c]) for c in CATEGORICAL})
    return df.withColumns(cols)


def apply_preparation(filled: DataFrame, state: dict) -> DataFrame:
    out = fe.standardize(encode(filled, state), PROFILE, state["scaler"])
    return out.select("shopper_id", "features", F.col("segmentation").alias("label"))


def fill(df: DataFrame, sources: Column | None = None) -> DataFrame:
    """Forward fill in shopper order, then back fill leading gaps, from all rows or from ``sources`` only."""
    return fill_directional(df, PROFILE, "shopper_id", backfill=True, sources=sources)


def segment_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = cut_lineage(fill(read_shoppers(spark, data_dir)))
    state = fit_preparation(filled.where(F.col("segmentation").isNotNull()))
    return apply_preparation(filled, state)


def segment_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = read_shoppers(spark, data_dir).where(F.col("segmentation").isNotNull())
    return fe.stratified_split(labelled, "shopper_id", "segmentation", 0.2, 42).select(
        "shopper_id", "segmentation", "split")


def segment_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train = segment_stratified_split(spark, data_dir).where(F.col("split") == "train")
    return fe.stratified_folds(train, "shopper_id", "segmentation", 3, 42).select("shopper_id", "segmentation", "fold")


def prepared_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) with features; both are filled, coded and scaled by the
    train part only.  Built once per session."""
    return session_memo(spark, ("segment_split",), data_dir,
                        lambda: _prepare_split(spark, data_dir))


def _prepare_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    shoppers = read_shoppers(spark, data_dir)
    split = segment_stratified_split(spark, data_dir).select("shopper_id", "split")
    in_train = F.col("split") == "train"
    filled = cut_lineage(fill(shoppers.join(split, "shopper_id"), in_train))
    state = fit_preparation(filled.where(in_train))
    return (cut_lineage(apply_preparation(filled.where(in_train), state)),
            cut_lineage(apply_preparation(filled.where(~in_train), state)))


def _classes(train: DataFrame) -> list[str]:
    return sorted(r[0] for r in train.select("label").distinct().collect())


def _rows(pred: DataFrame) -> DataFrame:
    return pred.select("shopper_id", F.col("label").alias("segmentation"), "prediction")


def svm_one_vs_all(spark: SparkSession, data_dir: str, c: float = 100.0, gamma: float = 0.01) -> DataFrame:
    train, test = prepared_split(spark, data_dir)
    model = clf.fit_svm_one_vs_all(train, "features", "label", _classes(train), c, gamma)
    return _rows(clf.predict_svm(model, test, "features"))


def svm_one_vs_one(spark: SparkSession, data_dir: str, c: float = 50.0, gamma: float = 0.01) -> DataFrame:
    train, test = prepared_split(spark, data_dir)
    model = clf.fit_svm_one_vs_one(train, "features", "label", _classes(train), c, gamma)
    return _rows(clf.predict_svm(model, test, "features"))


def balanced_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-part predictions of the balanced forest, fitted once per session."""
    def build():
        train, test = prepared_split(spark, data_dir)
        data = fo.bin_rows(train)
        trees = fo.grow_trees(data, fo.plan_trees(len(PROFILE), *FOREST))
        return cut_lineage(_rows(fo.predict_forest(trees, data.cuts, data.classes, test)))
    return session_memo(spark, ("forest_predictions",), data_dir, build)


def _forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_forest(spark, data_dir)


def segment_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.confusion_matrix(_forest_predictions(spark, data_dir), "segmentation")


def segment_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.classification_report(_forest_predictions(spark, data_dir), "segmentation")


def svm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = prepared_split(spark, data_dir)
    inner = fe.stratified_split(train, "shopper_id", "label", 0.25, 42)
    fit_rows = cut_lineage(inner.where(F.col("split") == "train").drop("split"))
    hold = cut_lineage(inner.where(F.col("split") == "test").drop("split"))
    classes = _classes(fit_rows)
    jobs = [(name, c, g) for name, grid in (("one_vs_all", OVA_GRID), ("one_vs_one", OVO_GRID)) for c, g in grid]
    models = clf.fit_svms(fit_rows, "features", "label", classes, jobs)

    # settings are scored by independent small jobs: run a few at once to keep the cluster busy
    with ThreadPoolExecutor(4) as pool:
        scores = list(pool.map(lambda model: clf.accuracy(clf.predict_svm(model, hold, "features"), "label"), models))
    rows = []
    for name in ("one_vs_all", "one_vs_one"):
        mine = [(j, s) for j, s in zip(jobs, scores) if j[0] == name]
        best = max(range(len(mine)), key=lambda i: (mine[i][1], -i))
        rows += [(*j, s, i == best) for i, (j, s) in enumerate(mine)]
    return spark.createDataFrame(rows, "model string, c double, gamma double, accuracy double, is_best boolean")


def forest_grid_cv(spark: SparkSession, data_dir: str, n_trees: int = 60, refit_trees: int = 150,
                   out_dir: str | None = None) -> DataFrame:
    """Three-fold tuning of the balanced forest, then a refit of the best setting on the whole train part.

    The trees of all settings and folds are grown together.  The refitted ones are
    saved under ``out_dir`` (default: a shared folder for this input).
    """
    train, _ = prepared_split(spark, data_dir)
    data = fo.bin_rows(fe.stratified_folds(train, "shopper_id", "label", 3, 42), fold="fold")
    jobs = [(setting, fold) for setting in FOREST_GRID for fold in range(3)]
    plans = [plan for i, (setting, fold) in enumerate(jobs)
             for plan in fo.plan_trees(len(PROFILE), n_trees, *setting, seed=42 + i, held_out=fold)]
    trees = fo.grow_trees(data, plans)
    accuracies = fo.fold_accuracies(data, [(fold, trees[i * n_trees:(i + 1) * n_trees]) for i, (_, fold) in enumerate(jobs)])
    rows = [(*depths, features, share, sum(accuracies[3 * i:3 * i + 3]) / 3) for i, (depths, features, share) in enumerate(FOREST_GRID)]
    best = max(range(len(rows)), key=lambda i: (rows[i][4], -i))
    refit = fo.grow_trees(data, fo.plan_trees(len(PROFILE), refit_trees, *FOREST_GRID[best]))
    out = input_job_folder(spark, "tuned_forest", data_dir, out_dir)
    replace_tables(spark, out, {"trees": fo.trees_table(spark, refit)})
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "depth_min int, depth_max int, feature_ratio double, sample_ratio double, "
                                 "mean_accuracy double, is_best boolean")


def score_with_saved_model(spark: SparkSession, customers: DataFrame, model_dir: str) -> DataFrame:
    """Predicted segment of every customer by the model in ``model_dir``, a version that ``segment_batch_score`` saved.

    ``customers`` has ``shopper_id`` and the profile columns.  Their gaps are
    filled from the saved training profiles, never from each other; nothing is
    fitted.
    """
    state = fe.load_state(os.path.join(model_dir, "preparation"), spark)
    known = spark.read.parquet(os.path.join(model_dir, "profiles")).withColumn("known", F.lit(True))
    new = customers.select("shopper_id", *PROFILE).withColumn("known", F.lit(False))
    filled = fill(known.unionByName(new), F.col("known")).where(~F.col("known")).withColumn("segmentation", F.lit(None).cast("string"))
    trees = fo.read_trees(spark.read.parquet(os.path.join(model_dir, "trees")))
    return (fo.predict_forest(trees, state["cuts"], state["classes"], apply_preparation(filled, state))
            .select("shopper_id", "prediction"))


def segment_batch_score(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on every labelled customer; predict every unlabelled one.

    Writes a new version under ``out_dir`` (default: a shared folder for this
    input): the preparation, the training profiles that gaps are filled from, the
    trees and the predictions keyed by shopper.  It becomes current once complete.
    """
    out = input_job_folder(spark, "segment_scores", data_dir, out_dir)
    version = new_version(out)
    shoppers, is_labelled = read_shoppers(spark, data_dir), F.col("segmentation").isNotNull()
    filled = cut_lineage(fill(shoppers, is_labelled).where(is_labelled))
    state = fit_preparation(filled)
    data = fo.bin_rows(apply_preparation(filled, state))
    trees = fo.grow_trees(data, fo.plan_trees(len(PROFILE), *FOREST))
    fe.save_state({**state, "classes": data.classes, "cuts": data.cuts}, os.path.join(version, "preparation"), spark)
    write_tables({"trees": fo.trees_table(spark, trees), "profiles": shoppers.where(is_labelled).drop("segmentation")}, version)
    write_tables({"predictions": score_with_saved_model(spark, shoppers.where(~is_labelled), version)}, version)
    publish_version(spark, out, version)
    return spark.read.parquet(os.path.join(version, "predictions"))


def segment_batch_score_from_saved(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict every unlabelled customer by the model saved last for this input; only without one is a model fitted.

    The predictions are written beside the model, replacing those of the previous run.
    """
    out = input_job_folder(spark, "segment_scores", data_dir, out_dir)
    if current_version(spark, out) is None:
        segment_batch_score(spark, data_dir, out)
    customers = read_shoppers(spark, data_dir).where(F.col("segmentation").isNull())
    scored = replace_tables(spark, os.path.join(out, "scored"), {
        "predictions": score_with_saved_model(spark, customers, current_version(spark, out))})
    return spark.read.parquet(os.path.join(scored, "predictions"))


def main(argv: list[str] | None = None) -> None:
    """Standalone scoring job: ``python -m quarry.plans.segment_study DATA_DIR OUT_DIR``."""
    import sys

    from quarry.session import local_session
    args = argv if argv is not None else sys.argv[1:]
    spark = local_session("segment-scores")
    n = segment_batch_score(spark, args[0], args[1]).count()
    print(f"scored {n} customers into {args[1]}")


if __name__ == "__main__":
    main()
