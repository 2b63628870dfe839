"""Next-basket recommendations and frequent segments against plain Python."""
import decimal
import itertools
import random
from collections import defaultdict

import pytest

from quarry.operators import baskets as bk
from quarry.operators.segments import frequent_segments
from quarry.plans import basket_study as bs
from quarry.plans import campaign_study as cm


def by_hand(lines, rules, k):
    """``lines`` are (user, order number, order, product); ``rules`` (lhs, rhs, confidence)."""
    baskets = {}
    for user in {u for u, *_ in lines}:
        latest = max((n, o) for u, n, o, _ in lines if u == user)
        baskets[user] = {p for u, n, o, p in lines if u == user and (n, o) == latest}
    rows = set()
    for user, basket in baskets.items():
        score = defaultdict(decimal.Decimal)
        for (item,), rhs, confidence in rules:
            for product in rhs:
                if item in basket and product not in basket:
                    score[product] += decimal.Decimal(str(confidence))
        best = sorted(score.items(), key=lambda s: (-s[1], s[0]))[:k]
        rows |= {(user, i, product, s) for i, (product, s) in enumerate(best, 1)}
    return rows


def test_additions_to_latest_baskets(spark):
    rng = random.Random(1)
    lines = [(u, rng.randrange(1, 4), rng.randrange(1, 9), rng.randrange(12)) for u in range(40) for _ in range(14)]
    rules = [([a], sorted(rng.sample([p for p in range(14) if p != a], rng.choice([1, 1, 2]))), round(rng.random(), 4)) for a in range(12) for _ in range(6)]
    table = spark.createDataFrame(lines + lines[:50], "user_id bigint, order_number int, order_id bigint, product_id bigint")
    rule_table = spark.createDataFrame(rules, "lhs array<bigint>, rhs array<bigint>, confidence double")
    found = bk.recommend_additions(bk.latest_baskets(table), rule_table, 3).collect()
    assert {tuple(r) for r in found} == by_hand(lines, rules, 3) and len(found) > 60


def test_recommendations_of_stored_orders(spark, small_dir, tmp_path):
    found = bs.next_basket_recommendations(spark, small_dir, out_dir=str(tmp_path)).collect()
    lines = [tuple(r) for r in spark.read.parquet(f"{small_dir}/basket_lines.parquet")
             .select("user_id", "order_number", "order_id", "product_id").distinct().collect()]
    rules = [(r["lhs"], r["rhs"], r["confidence"]) for r in bs.association_rules(spark, small_dir).collect()]
    assert {tuple(r) for r in found} == by_hand(lines, rules, 10) and found


@pytest.mark.parametrize("least", [1, 4, 30])
def test_segments_equal_all_combinations(spark, least):
    rng = random.Random(2)
    rows = [([rng.choice(["a=1", "a=2", None]), rng.choice(["b=1", "b=2"]), *rng.sample(["k=x", "k=y", "k=z", "k=é"], rng.randrange(4)), "k=x"],
             rng.choice([1, 2, None]), rng.random()) for _ in range(200)] + [([], 1, 1.0), (None, 1, 1.0)]
    expected = defaultdict(lambda: [0, None, 0.0])
    for traits, n, v in rows:
        own = sorted({t for t in traits or [] if t})
        for size in range(1, len(own) + 1):
            for segment in itertools.combinations(own, size):
                e = expected[segment]
                e[0], e[1], e[2] = e[0] + 1, e[1] if n is None else (e[1] or 0) + n, e[2] + v
    found = frequent_segments(spark.createDataFrame(rows, "traits array<string>, n bigint, v double"), ["n", "v"], least).collect()
    assert {tuple(r["traits"]): [r["n_rows"], r["n"], pytest.approx(r["v"])] for r in found} == {s: e for s, e in expected.items() if e[0] >= least}
    assert len(found) == len({tuple(r["traits"]) for r in found})


def test_parts_of_a_paying_segment_are_listed_too(spark, medium_dir):
    found = {tuple(r["traits"]): r for r in cm.campaign_payoff_segments(spark, medium_dir).collect()}
    assert max(map(len, found)) >= 3
    for traits, row in found.items():
        for i in range(len(traits) if len(traits) > 1 else 0):
            assert found[traits[:i] + traits[i + 1:]]["n_campaigns"] >= row["n_campaigns"]
