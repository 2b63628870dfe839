"""Hand-made cases for the operators; expected values follow from their definitions."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.binning import bin_right_closed, hours_group
from quarry.functions.text import extract_year, normalize_name
from quarry.operators import baskets as bk
from quarry.operators import cleaning as cl
from quarry.operators import compare as cmp
from quarry.operators import cubes as cb
from quarry.operators import features as fe
from quarry.operators import weighted as wt
from quarry.operators.ordering import digest_rank, fill_directional
from quarry.operators.quantiles import quantiles
from quarry.operators.stats import box_stats


def test_missing_tokens_untrimmed(spark):
    df = spark.createDataFrame([(None,), ("  ",), ("N/A",), (" ?",), ("ok",)], "v string")
    flags = [r.is_missing for r in cl.flag_missing(df, "v").collect()]
    assert flags == [True, True, True, False, False]
    trimmed = [r.is_missing for r in cl.flag_missing(df, "v", trim=True).collect()]
    assert trimmed == [True, True, True, True, False]


def test_iqr_fences_and_mean_repair(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "x double")
    assert cl.iqr_fences(df, "x", 5.0) == (-8.0, 14.0)
    flagged = cl.outliers_iqr(df, "x", 5.0)
    fixed = cl.impute_mean(flagged, "x", flag="is_outlier")
    assert [r.x for r in fixed.collect()] == [1, 2, 3, 4, 22]


def test_duplicates_flag_every_copy(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    assert sorted(r.is_duplicate for r in cl.flag_duplicates(df, ["k"]).collect()) == [False, True, True]
    g = cl.duplicate_groups(df)
    assert [(r.k, r.n_copies) for r in g.collect()] == [("a", 2)]


def test_fill_directional_from_source_rows_only(spark):
    rows = [(1, None, False), (2, 20, False), (3, 30, True), (4, 40, False), (5, None, False), (6, None, True), (7, 70, True)]
    df = spark.createDataFrame(rows, "id int, v int, train boolean")
    out = fill_directional(df, ["v"], "id", n_buckets=3, sources=F.col("train")).orderBy("id")
    assert [r.v for r in out.collect()] == [30, 20, 30, 40, 30, 30, 70]


def test_fill_directional_any_partitioning(spark):
    df = spark.createDataFrame([(1, None), (2, 1.0), (3, None), (4, 3.0), (5, None)], "id int, v double")
    for parts in (1, 3, 5):
        out = fill_directional(df.repartition(parts), ["v"], "id", n_buckets=4).orderBy("id")
        assert [r.v for r in out.collect()] == [1.0, 1.0, 1.0, 3.0, 3.0]


def test_right_closed_bins_and_rules(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,), (6.0,)], "x double")
    labs = [r.b for r in df.select(bin_right_closed("x", [0, 1, 4, 6], ["a", "b", "c"]).alias("b")).collect()]
    assert labs == [None, "a", "b", "c"]
    hrs = spark.createDataFrame([(19.0,), (20.0,), (40.0,), (41.0,)], "h double")
    assert [r.g for r in hrs.select(hours_group("h").alias("g")).collect()] == \
        ["Part-time", "Full-time", "Full-time", "Over-time"]


def test_weighted_median_and_mode(spark):
    df = spark.createDataFrame([(float(x), 1) for x in (1, 2, 3, 4)], "x double, w int")
    r = wt.weighted_median_mode(df, "x", "w").collect()[0]
    assert (r.weighted_median, r.weighted_mode) == (2.0, 1.0)


def test_flag_uplift_and_constant_correlation(spark):
    df = spark.createDataFrame([("c", 150.0, 1), ("c", 250.0, 1), ("c", 50.0, 0), ("c", 150.0, 0)],
                               "city string, price double, f int")
    u = cmp.flag_uplift(df, ["city"], ["f"], ["price"]).collect()[0]
    assert u.uplift_pct == pytest.approx(100.0)
    const = spark.createDataFrame([("c", 1.0, 1), ("c", 2.0, 1)], "city string, price double, f int")
    assert cmp.flag_correlation(const, ["city"], ["f"], "price").count() == 0


def test_flag_uplift_takes_odd_rows_and_orders_only_values_near_medians(spark, monkeypatch):
    import random
    from statistics import median

    rng = random.Random(4)
    odd = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
    rows = [(rng.choice(["a", "b", None]), rng.choice(odd) if rng.random() < 0.1 else rng.lognormvariate(5, 1),
             rng.choice([0, 1, 1, None]), rng.choice([0, 1])) for _ in range(6000)]
    rows += [("only NaN with it", math.nan, 1, 0), ("only NaN with it", 5.0, 0, 0), ("two", 4.0, 1, 0), ("two", 2.0, 0, 1)] * 2
    ordered = []

    def seen(values, *args, **kw):
        ordered.append(values.count())
        return quantiles(values, *args, **kw)

    monkeypatch.setattr(cmp, "quantiles", seen)
    df = spark.createDataFrame(rows, "g string, x double, f int, k int").repartition(3)
    got = {(r.g, r.amenity): (r.n_with, r.n_without, r.median_with, r.median_without)
           for r in cmp.flag_uplift(df, ["g"], ["f", "k"], ["x"]).collect()}
    expected = {}
    for g in {r[0] for r in rows} - {None}:
        for at, flag in ((2, "f"), (3, "k")):
            sides = [[r[1] for r in rows if r[0] == g and r[at] == side and r[1] is not None] for side in (1, 0)]
            medians = [median(known) if (known := [x for x in side if not math.isnan(x)]) else None for side in sides]
            if all(sides) and (medians[1] or 0) > 0:
                expected[g, flag] = (*map(len, sides), *medians)
    assert got == expected and len(got) == 7
    assert sum(ordered) < len(rows) / 10


def test_title_case_and_placeholders(spark):
    # developer names made up for the test
    df = spark.createDataFrame([(" o'neil a-b ",), ("n/a",), ("NOT available",), ("",)], "d string")
    assert [r.n for r in df.select(normalize_name("d").alias("n")).collect()] == ["O'Neil A-B", None, None, None]


def test_extract_year(spark):
    vals = ["Dec '25", "Jan 30", "Jan 31", "Dec 2025", "NA", "soon", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r.y for r in df.select(extract_year("s").alias("y")).collect()] == \
        [2025, 2030, 1931, 2025, None, None, None]


def test_cube_null_is_not_all(spark):
    df = spark.createDataFrame([("x", 1.0), (None, 2.0)], "d string, m double")
    cells = {(r.d, r.n_rows) for r in cb.full_cube(df, ["d"], ["m"]).collect()}
    assert cells == {("x", 1), (None, 1), ("ALL", 2)}


def test_iceberg_equals_filtered_cube(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], "d1 string, d2 string")
    ice = {(r.d1, r.d2, r.n_rows) for r in cb.iceberg_cube(df, ["d1", "d2"], [], 2).collect()}
    assert ice == {("a", "ALL", 2), ("ALL", "ALL", 3)}
    rows = [(f"t{i % 3}", i % 5, i % 7) for i in range(200)] + [(None, 1, 1)] * 30
    big = spark.createDataFrame(rows, "a string, b int, c int")
    for minsup in (1, 5, 20, 40):
        pruned = {tuple(r) for r in cb.iceberg_cube(big, ["a", "b", "c"], [], minsup).collect()}
        direct = {tuple(r) for r in cb.full_cube(big, ["a", "b", "c"], []).where(F.col("n_rows") >= minsup).collect()}
        assert pruned == direct


def test_itemsets_and_rules(spark):
    baskets = spark.createDataFrame([([1, 2, 3],)] * 2 + [([1],)] * 8, "items array<bigint>")
    n = 10
    sets = bk.frequent_itemsets(baskets, n, bk.min_count_for(0.25, n))
    assert sets.count() == 7
    rules = {(tuple(r.lhs), tuple(r.rhs)): r for r in bk.association_rules(sets, n, 0.0).collect()}
    r = rules[((2,), (1, 3))]
    assert (r.confidence, r.lift) == (1.0, 5.0)


def test_precision_recall_at_k(spark):
    recs = spark.createDataFrame([(1, 1, 7, None)], "order_id bigint, rank int, product_id bigint, score decimal(20,4)")
    hold = spark.createDataFrame([(1, [5], [7, 8])], "order_id bigint, input_items array<bigint>, truth_items array<bigint>")
    ev = {r.k: r for r in bk.evaluate_at_k(recs, hold, 3).collect()}
    assert ev[3].precision == 1.0 and ev[3].recall == 0.5
    cur = {r.k: r for r in bk.basket_curves(recs, hold, 5, 3).collect()}
    assert cur[3].precision_at_k == pytest.approx(1 / 3) and cur[3].recall_at_k == 0.5


def test_label_codes_unseen_zero(spark):
    fit = spark.createDataFrame([("b",), ("b",), ("a",)], "v string")
    vocab = fe.fit_label_codes(fit, ["v"])["v"]
    score = spark.createDataFrame([("b",), ("z",)], "v string")
    assert [r.c for r in score.select(fe.label_encode("v", vocab).alias("c")).collect()] == [1, 0]


def test_population_scaling(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 4, 6)], "x double")
    m, s = fe.fit_scaler(df, ["x"])["x"]
    assert m == 2.75 and s == pytest.approx(2.3848, abs=1e-4)


def test_digest_rank_is_global_order(spark):
    import hashlib
    df = spark.range(500).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g")).repartition(7)
    got = {r.k: r._rank for r in digest_rank(df, "k", 42, by=["g"]).collect()}
    for g in range(3):
        keys = sorted((k for k in range(500) if k % 3 == g), key=lambda k: (hashlib.md5(f"42|{k}".encode()).hexdigest(), k))
        assert [got[k] for k in keys] == list(range(len(keys)))


def test_bucketed_quantiles_equal_percentile(spark):
    import random

    from quarry.operators.quantiles import quantiles

    rng = random.Random(7)
    rows = []
    for g, n in enumerate([1, 2, 7, 3000]):
        for _ in range(n):
            rows.append((g, rng.choice([rng.random() * 100, float(rng.randint(0, 5)), None, float("nan")])))
    rows += [(9, 5.0)] * 500
    df = spark.createDataFrame(rows, "g int, x double").repartition(5)
    probs = [0, 0.01, 0.25, 0.33, 0.5, 0.66, 0.75, 0.99, 1]
    bucketed = {r.g: r for r in quantiles(df, "x", probs, ["g"], in_task_limit=0).collect()}
    direct = {r.g: r for r in quantiles(df, "x", probs, ["g"]).collect()}
    assert set(bucketed) == set(direct)
    for g in direct:
        for i in range(len(probs)):
            assert bucketed[g][f"q{i}"] == pytest.approx(direct[g][f"q{i}"], abs=1e-9)
    whole = quantiles(df, "x", probs, in_task_limit=0).collect()[0]
    ref = quantiles(df, "x", probs).collect()[0]
    assert [whole[f"q{i}"] for i in range(len(probs))] == pytest.approx([ref[f"q{i}"] for i in range(len(probs))])


def test_rank_by_matches_sorting(spark):
    import random

    from quarry.operators.ordering import rank_by

    rng = random.Random(3)
    rows = [(i, float(rng.randint(0, 40)) if i % 11 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(4)
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    for limit in (0, 10_000):
        got = {r.k: r.rank for r in rank_by(df, "v", True, ["k"], n_buckets=8, single_task_limit=limit).collect()}
        assert [got[k] for k, _ in expected] == list(range(1, len(rows) + 1))


def test_weighted_median_bucketed_equals_window(spark):
    import random

    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 300)), rng.randint(1, 9)) for g in range(3) for _ in range(400)]
    df = spark.createDataFrame(rows, "g int, x double, w int")
    small = {r.g: (r.weighted_median, r.weighted_mode) for r in wt.weighted_median_mode(df, "x", "w", ["g"]).collect()}
    big = {r.g: (r.weighted_median, r.weighted_mode)
           for r in wt.weighted_median_mode(df, "x", "w", ["g"], in_task_limit=0, buckets=16).collect()}
    assert small == big
    for g in range(3):
        vals = sorted((x, w) for gg, x, w in rows if gg == g)
        total, cum = sum(w for _, w in vals), 0
        for x, w in vals:
            cum += w
            if 2 * cum >= total:
                assert small[g][0] == x
                break


def test_approx_quantiles_exact_rank_for_small_groups(spark, small_dir):
    from quarry.plans import listings_study as ls

    got = {(r.city, r.q): r.unit_price for r in ls.approx_unit_price_quantiles(spark, small_dir).collect()}
    rows = ls._unit_prices(spark, small_dir).where(F.col("city").isNotNull()).select("city", "unit_price").collect()
    by_city = {}
    for r in rows:
        by_city.setdefault(r.city, []).append(r.unit_price)
    for city, vals in by_city.items():
        vals.sort()
        n = len(vals)
        for q in (0.25, 0.5, 0.75, 0.95, 0.99):
            rank = max(1, -(-int(round(q * n * 1e9)) // int(1e9)))
            if n < 100:
                assert got[(city, q)] == vals[rank - 1]
            else:
                lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
                assert got[(city, q)] in vals[max(lo - 1, 0):hi]


@pytest.mark.parametrize("figures", [lambda df: box_stats(df, "x", ["g"]), lambda df: quantiles(df, "x", [0.3], ["g"], in_task_limit=0)])
def test_rows_are_read_once_for_quantiles(spark, figures):
    read = spark.sparkContext.accumulator(0)

    def seen(i):
        read.add(1)
        return float(i % 17)

    df = spark.range(500).select((F.col("id") % 3).alias("g"), F.udf(seen, "double").asNondeterministic()("id").alias("x"))
    assert figures(df).count() == 3 and read.value == 500
