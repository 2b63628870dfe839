"""Quality floors on generated data, and plan checks."""
import contextlib
import io
import math
import random

import numpy as np
import pytest

from quarry.operators import classify as clf
from quarry.operators import forest as fo
from quarry.plans import census_survey as cs
from quarry.plans import listings_study as ls
from quarry.plans import warehouse_reports as wr


def _rings(spark, n_per_class=150, seed=1):
    rng = random.Random(seed)
    rows = []
    for label, radius in (("a", 1.0), ("b", 3.0), ("c", 5.0)):
        for i in range(n_per_class):
            t = rng.uniform(0, 2 * math.pi)
            r = radius + rng.gauss(0, 0.25)
            rows.append((len(rows), [r * math.cos(t), r * math.sin(t)], label, i % 4 == 0))
    df = spark.createDataFrame(rows, "id int, features array<double>, label string, held_out boolean")
    return df.where("not held_out"), df.where("held_out")


def test_rbf_svms_separate_rings(spark):
    train, test = _rings(spark)
    classes = ["a", "b", "c"]
    ova = clf.fit_svm_one_vs_all(train, "features", "label", classes, c=100.0, gamma=1.0)
    ovo = clf.fit_svm_one_vs_one(train, "features", "label", classes, c=100.0, gamma=1.0)
    assert clf.accuracy(clf.predict_svm(ova, test, "features"), "label") >= 0.9
    assert clf.accuracy(clf.predict_svm(ovo, test, "features"), "label") >= 0.9
    # a linear model cannot separate rings: near-zero gamma makes the features almost linear
    flat = clf.fit_svm_one_vs_all(train, "features", "label", classes, c=100.0, gamma=1e-6)
    assert clf.accuracy(clf.predict_svm(flat, test, "features"), "label") < 0.7


def test_svms_of_many_settings_share_their_passes(spark):
    train, test = _rings(spark)
    settings = [(kind, c, gamma) for kind in ("one_vs_all", "one_vs_one") for c in (10.0, 100.0) for gamma in (0.5, 1.0)]

    def fitted(chosen):
        group = f"svm-passes-{len(chosen)}"
        spark.sparkContext.setJobGroup(group, group)
        models = clf.fit_svms(train, "features", "label", ["a", "b", "c"], chosen, max_iter=30)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return models, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    models, jobs = fitted(settings)
    alone, jobs_alone = fitted(settings[-1:])
    assert jobs < 2 * jobs_alone + 50                        # eight settings with 24 SVMs
    assert all(clf.accuracy(clf.predict_svm(model, test, "features"), "label") >= 0.9 for model in models)
    assert models[-1]["pairs"] == alone[0]["pairs"]
    assert np.allclose(models[-1]["w"], alone[0]["w"])


def test_balanced_forest_learns_blobs(spark):
    rng = random.Random(2)
    rows = []
    for label, (cx, cy), n in (("a", (0, 0), 300), ("b", (4, 0), 120), ("c", (0, 4), 40)):
        for i in range(n):
            rows.append((len(rows), [rng.gauss(cx, 0.8), rng.gauss(cy, 0.8), rng.random()], label, i % 4 == 0))
    df = spark.createDataFrame(rows, "id int, features array<double>, label string, held_out boolean")
    data = fo.bin_rows(df.where("not held_out"))
    trees = fo.grow_trees(data, fo.plan_trees(3, 12, (3, 6), 0.67, 0.8))
    pred = fo.predict_forest(trees, data.cuts, data.classes, df.where("held_out"))
    assert clf.accuracy(pred, "label") >= 0.85
    report = {r.segment: r for r in clf.classification_report(pred, "label").collect()}
    assert report["c"].recall > 0
    cm = clf.confusion_matrix(pred, "label").collect()
    assert len(cm) == 9 and sum(r.n_rows for r in cm) == pred.count()


def test_every_class_is_drawn_equally_often():
    rng = np.random.default_rng(3)
    blocks = [np.column_stack([np.zeros((n, 2), int), rng.choice(3, n, p=[0.1, 0.3, 0.6]), rng.integers(0, 2, n)]) for n in (900, 40, 500)]
    sizes = np.array([[[((b[:, 2] == c) & (b[:, 3] == f)).sum() for c in range(3)] for f in range(2)] for b in blocks])
    for held_out in (-1, 1):
        plan = fo.TreePlan(5, [0], 3, 0.8, held_out)
        times = [fo.draws(plan, sizes, i, b) for i, b in enumerate(blocks)]
        seen = sum(len(b) for b in blocks) if held_out < 0 else sum((b[:, 3] == 0).sum() for b in blocks)
        for c in range(3):
            assert sum(t[b[:, 2] == c].sum() for t, b in zip(times, blocks)) == int(0.8 * seen / 3)
        assert all((t[b[:, 3] == held_out] == 0).all() for t, b in zip(times, blocks))
        assert all((t == fo.draws(plan, sizes, i, b)).all() for i, (t, b) in enumerate(zip(times, blocks)))


def test_splits_equal_a_search_over_all_cuts():
    rng = np.random.default_rng(4)
    cells, counts = rng.integers(0, 6, (80, 3)), rng.integers(0, 9, (80, 2)).astype(float)
    tree = fo.grow(cells, counts, fo.TreePlan(0, [4, 5, 7], 3, 1.0, -1), min_leaf=4)

    def entropy(c):
        n = c.sum()
        return -sum(x * math.log2(x / n) for x in c if x)

    def check(node, inside, level):
        here = counts[inside].sum(axis=0)
        gains = {(f, b): entropy(here) - entropy(counts[inside & (cells[:, f] <= b)].sum(axis=0)) - entropy(counts[inside & (cells[:, f] > b)].sum(axis=0))
                 for f in range(3) for b in range(5)
                 if min(counts[inside & (cells[:, f] <= b)].sum(), counts[inside & (cells[:, f] > b)].sum()) >= 4}
        assert tree.label[node] == here.argmax()
        if level == 3 or max(gains.values(), default=0) <= 1e-9:
            assert tree.feature[node] == -1
            return 1
        f, b = [4, 5, 7].index(tree.feature[node]), tree.cut[node]
        assert gains[f, b] == pytest.approx(max(gains.values()))
        left = tree.left[node]
        return 1 + check(left, inside & (cells[:, f] <= b), level + 1) + check(left + 1, inside & (cells[:, f] > b), level + 1)

    assert check(0, np.full(80, True), 0) == len(tree.feature) > 7


def test_ties_go_to_the_class_voted_for_first():
    def says(label):
        return fo.Tree(*[np.array([v]) for v in (-1, 0, 0, label)])
    row = np.zeros((1, 1), np.uint8)
    for votes, winner in (([2, 1, 1, 2], 2), ([1, 2, 2, 1], 1), ([0, 2, 2, 1, 1], 2), ([0, 1, 1], 1)):
        assert fo.vote([says(v) for v in votes], row, 3)[0] == winner


def test_folds_are_scored_by_trees_that_never_saw_them(spark):
    # the label says nothing but is fixed per row: only trees that saw a row can know it
    rng = np.random.default_rng(6)
    rows = [(rng.normal(size=4).tolist(), str(rng.integers(0, 2)), i % 2) for i in range(400)]
    data = fo.bin_rows(spark.createDataFrame(rows, "features array<double>, label string, fold int").repartition(3), fold="fold")
    plans = [p for fold in (0, 1, -1) for p in fo.plan_trees(4, 25, (9, 9), 1.0, 1.0, held_out=fold)]
    trees = fo.grow_trees(data, plans)
    unseen0, unseen1, seen = fo.fold_accuracies(data, [(0, trees[:25]), (1, trees[25:50]), (0, trees[50:])])
    assert unseen0 < 0.65 and unseen1 < 0.65 and seen > 0.8


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("fn", [wr.revenue_time_rollup, wr.cube_category_store_year, cs.census_missing_flags,
                                ls.city_price_stats, ls.commercial_mix_by_city],
                         ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Scan parquet" in plan


@pytest.mark.parametrize("fn", [wr.revenue_time_rollup, ls.city_price_stats, ls.commercial_mix_by_city],
                         ids=lambda f: f.__name__)
def test_filters_reach_the_scan(spark, small_dir, fn):
    pushed = [line for line in _plan(fn(spark, small_dir)).splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull" in line for line in pushed)


def test_projection_reaches_the_scan(spark, small_dir):
    plan = _plan(ls.city_price_stats(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("description" not in s for s in schemas)
