"""End-to-end checks against brute force, NumPy and restartable streams."""
import hashlib
import math
import os
import tempfile
from collections import Counter

import numpy as np
import pytest

from quarry.plans import basket_study as bs
from quarry.plans import census_survey as cs
from quarry.plans import customer_clusters as cc
from quarry.plans import warehouse_reports as wr
from quarry.streaming import fact_append as fa
from quarry.streaming import order_upsert as ou

from .conftest import duck_views
from .helpers import rows_equal


def _levelwise(baskets, min_count):
    freq, cnt = {}, Counter(x for b in baskets for x in b)
    level = {(x,): v for x, v in cnt.items() if v >= min_count}
    while level:
        freq.update(level)
        items = sorted({x for c in level for x in c})
        cands = {c + (x,) for c in level for x in items if x > c[-1]
                 and all(tuple(y for y in c + (x,) if y != z) in level for z in c + (x,))}
        level = {}
        for c in cands:
            v = sum(1 for b in baskets if set(c) <= b)
            if v >= min_count:
                level[c] = v
    return freq


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_rules_match_brute_force(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    split = {r.order_id: r.split for r in bs.basket_split(spark, d).collect()}
    baskets = {r.order_id: r.items for r in bs.basket_build(spark, d).collect()}
    train = [set(baskets[o]) for o in baskets if split[o] == "train"]
    n = len(train)
    freq = _levelwise(train, max(2, math.floor(0.003 * n)))
    got = {tuple(r.items): r.freq for r in bs.frequent_itemsets(spark, d).collect()}
    assert got == freq
    expected = set()
    for s, f in freq.items():
        for a in s if len(s) > 1 else ():
            rhs = tuple(x for x in s if x != a)
            conf = f / freq[(a,)]
            if conf >= 0.05:
                expected.add(((a,), rhs, round(f / n, 4), round(conf, 4), round(conf / (freq[rhs] / n), 4)))
    rules = {(tuple(r.lhs), tuple(r.rhs), r.support, r.confidence, r.lift) for r in bs.association_rules(spark, d).collect()}
    assert rules == expected
    sweep = {(r.min_support, r.min_confidence): r.n_rules for r in bs.rule_threshold_sweep(spark, d).collect()}
    assert sweep[(0.003, 0.05)] == len(expected)


def test_kmeans_and_pca_match_numpy(spark, small_dir):
    feats = cc.shopper_cluster_features(spark, small_dir).orderBy("shopper_id").collect()
    ids = [r.shopper_id for r in feats]
    x = np.array([r.features for r in feats])
    order = sorted(range(len(ids)), key=lambda i: (hashlib.md5(f"42|{ids[i]}".encode()).hexdigest(), ids[i]))
    c = x[order[:5]].copy()
    for _ in range(100):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
        new = c.copy()
        for k in range(5):
            if (lab == k).any():
                new[k] = x[lab == k].mean(0)
        moved, c = np.abs(new - c).max(), new
        if moved < 1e-4:
            break
    got = {r.shopper_id: r.cluster for r in cc.kmeans_clusters(spark, small_dir).collect()}
    assert [got[i] for i in ids] == list(lab)
    inertia = cc.cluster_inertia(spark, small_dir).collect()[0].inertia
    assert inertia == pytest.approx(((x - c[lab]) ** 2).sum(), rel=1e-6)
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(xc.T @ xc / len(x))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] *= -1
    load = cc.pca_loadings(spark, small_dir).collect()
    assert np.allclose([[r.pc1, r.pc2] for r in load], top, atol=1e-6)


def test_streams_restart_without_duplicates(spark, small_dir):
    out = tempfile.mkdtemp(prefix="quarry-stream-")
    con = duck_views(small_dir)
    first = ou.store_order_stream_upsert(spark, small_dir, os.path.join(out, "orders")).collect()
    again = ou.store_order_stream_upsert(spark, small_dir, os.path.join(out, "orders")).collect()
    assert rows_equal(first, con.execute(wr.STORE_ORDER_UPSERT_SQL).fetchall())
    assert rows_equal(again, first)
    fact = fa.fact_stream_append(spark, small_dir, os.path.join(out, "fact")).collect()
    fact2 = fa.fact_stream_append(spark, small_dir, os.path.join(out, "fact")).collect()
    assert rows_equal(fact, con.execute(wr.STAR_SCHEMA_FACT_SQL).fetchall())
    assert rows_equal(fact2, fact)


def test_upsert_stream_survives_a_stop_midway(spark, small_dir):
    import glob
    import time

    work = tempfile.mkdtemp(prefix="quarry-feed-")
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    parts = os.path.join(work, "parts")
    orders = spark.read.parquet(os.path.join(small_dir, "store_orders.parquet"))
    # split the feed into several files so the stream sees several micro-batches
    orders.repartition(6).write.parquet(parts)
    for i, f in enumerate(sorted(glob.glob(os.path.join(parts, "part-*.parquet")))):
        os.rename(f, os.path.join(feed_dir, f"store_orders_{i}.parquet"))
    table = os.path.join(work, "current")
    q = ou.run_order_upsert_stream(spark, feed_dir, table, files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and len(q.recentProgress) < 2:
        time.sleep(0.5)
    q.stop()
    partial = ou.read_current(spark, table).count()
    q2 = ou.run_order_upsert_stream(spark, feed_dir, table, files_per_trigger=1)
    q2.awaitTermination()
    con = duck_views(small_dir)
    final = ou.read_current(spark, table).collect()
    assert partial <= len(final)
    assert rows_equal(final, con.execute(wr.STORE_ORDER_UPSERT_SQL).fetchall())
    ou.compact(spark, table)
    assert rows_equal(ou.read_current(spark, table).collect(), final)


def test_approx_profile_within_error(spark, small_dir):
    from quarry.plans import census_survey as cs

    exact = {r.column_name: r for r in cs.census_profile(spark, small_dir).collect()}
    approx = {r.column_name: r for r in cs.approx_census_profile(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        assert (a.data_type, a.null_count) == (e.data_type, e.null_count)
        if e.distinct_count < 100:
            assert a.distinct_estimate == e.distinct_count
        else:
            assert abs(a.distinct_estimate - e.distinct_count) <= 0.05 * e.distinct_count


def test_olap_export_writes_headed_csv_with_empty_nulls(spark, small_dir):
    out = tempfile.mkdtemp(prefix="quarry-olap-")
    summary = {r.report: r.n_rows for r in wr.olap_report_export(spark, small_dir, out).collect()}
    assert summary["revenue_time_rollup"] == wr.revenue_time_rollup(spark, small_dir).count()
    lines = []
    folder = os.path.join(out, "revenue_time_rollup")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".csv"):
            lines += open(os.path.join(folder, f)).read().splitlines()
    assert lines[0] == "year,quarter,month,total_revenue"
    assert any(line.startswith(",,,") for line in lines)


def test_census_report_lists_every_cleaning_step(spark, small_dir):
    from quarry.plans import census_survey as cs

    out = tempfile.mkdtemp(prefix="quarry-census-")
    rows = {r.result: r.n_rows for r in cs.census_weighted_report(spark, small_dir, out).collect()}
    steps = [k for k in rows if k.startswith("clean_step:")]
    assert len(steps) == 9
    raw = spark.read.parquet(os.path.join(small_dir, "census.parquet")).count()
    kept = spark.read.parquet(os.path.join(out, "census_clean")).count()
    assert raw - sum(rows[k] for k in steps) == kept
    assert rows["education_hierarchy_rollup"] == 23 and rows["capital_gain_histogram"] == 50
    assert rows["net_capital_by_band"] > 0 and rows["capital_box_stats"] > 0
    assert cs.census_clean(spark, small_dir, out).count() == kept
    removed = spark.read.parquet(os.path.join(out, "removed_rows")).orderBy("position").collect()
    assert [(f"clean_step:{r.step}", r.n_rows) for r in removed] == [(k, rows[k]) for k in steps]


def test_basket_job_writes_both_rule_lists(spark, small_dir):
    out = tempfile.mkdtemp(prefix="quarry-rules-")
    rules = bs.basket_rules_job(spark, small_dir, out)
    n_rules = rules.count()
    for by in ("support", "confidence"):
        lines = [r.value for r in spark.read.text(os.path.join(out, f"top100_rules_by_{by}")).collect()]
        assert len(lines) == 5 * min(100, n_rules)
        if lines:
            assert lines[0] == "Rule 1:" and lines[4] == "-" * 60
    counts = {r.split: int(r.n_baskets) for r in spark.read.option("header", True).csv(os.path.join(out, "split_counts")).collect()}
    total = counts.get("train", 0) + counts.get("test", 0)
    assert counts.get("train", 0) == math.floor(0.8 * total)


def test_census_report_cleans_once(spark, small_dir, tmp_path, monkeypatch):
    calls, clean = [], cs.clean_census_steps
    monkeypatch.setattr(cs, "clean_census_steps", lambda *a, **k: calls.append(a) or clean(*a, **k))
    report = {r["result"]: r["n_rows"] for r in cs.census_weighted_report(spark, small_dir, str(tmp_path / "report")).collect()}
    assert len(calls) == 1 and report["capital_box_stats"] == 2
