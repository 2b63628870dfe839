"""Listing repair and breakdowns against plain Python on small made-up tables."""
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators.places import keywords_found, matching_places
from quarry.operators.repair import RepairStep, repair_chain
from quarry.operators.stats import two_way_table
from quarry.plans import listings_study as ls
from quarry.plans import listings_tables as lt
from quarry.sources.tables import SCHEMAS

PRICES = [None, float("nan"), 5.0, 6.0, 7.0, 8.0, 9.0, 7.0, 7.5, 900.0, -800.0, 6.5]
CITIES = ["A", " ", None, "n/a", "A", " ?", "B", "B", "A", "MISSING", "A", "A"]


def by_hand(outlier, missing):
    """The chain on PRICES and CITIES, step by step."""
    rows = [(i, None if p is None or np.isnan(p) else p, c, None) for i, (p, c) in enumerate(zip(PRICES, CITIES))]
    report = []
    for name, action in (("price outlier", outlier), ("price missing", missing)):
        present = [p for _, p, _, _ in rows if p is not None]
        low, high = np.percentile(present, [25, 75])
        reach = 5 * (high - low)
        value = {"mean": np.mean(present), "median": np.median(present), "delete": None}[action]
        found = {i for i, p, _, _ in rows if (p is None if name == "price missing" else p is not None and not low - reach <= p <= high + reach)}
        report.append(len(found))
        rows = [(i, value, c, name) if i in found else (i, p, c, m) for i, p, c, m in rows if action != "delete" or i not in found]
    kept = [r for r in rows if r[2] is not None and r[2].strip() and r[2].lower() not in ("n/a", "missing")]
    return kept, [*report, len(rows) - len(kept)]


@pytest.mark.parametrize("outlier,missing", list(itertools.product(["mean", "median", "delete"], repeat=2)))
def test_repair_steps_build_on_each_other(spark, outlier, missing):
    table = spark.createDataFrame(list(zip(range(12), PRICES, CITIES)), "id int, price double, city string")
    repaired = repair_chain(table, [RepairStep("price outlier", "price", outlier, outliers=5.0),
                                    RepairStep("price missing", "price", missing), RepairStep("city missing", "city", "delete")])
    got = sorted(repaired.rows.collect())
    expected, counts = by_hand(outlier, missing)
    assert [r["id"] for r in got] == [e[0] for e in expected]
    for r, (_, price, city, mark) in zip(got, expected):
        assert r["city"] == city and r["price"] == pytest.approx(price)
        assert (r["price_repair"] if "price_repair" in r else None) == mark
    assert [r["n_rows"] for r in repaired.report().orderBy("step").collect()] == counts


def test_repair_of_some_rows_only_and_bad_actions(spark):
    table = spark.createDataFrame([(i, None if i % 2 else 1.0, "x") for i in range(10)], "id int, v double, t string")
    some = repair_chain(table, [RepairStep("in range", "v", "delete", within=F.col("id").between(3, 5)),
                                RepairStep("listed", "v", "mean", within=F.col("id").isin(1, 2))])
    assert {(r["id"], r["v"]) for r in some.rows.collect()} == {(i, 1.0) for i in (0, 1, 2, 4, 6, 8)} | {(7, None), (9, None)}
    assert [r["n_rows"] for r in some.report().collect()] == [2, 1]
    for step in (RepairStep("text", "t", "mean"), RepairStep("other", "v", "drop")):
        with pytest.raises(ValueError):
            repair_chain(table, [step])
    nothing = repair_chain(table.where("v is null"), [RepairStep("no values", "v", "median")])
    assert nothing.rows.where("v is null").count() == 5 and nothing.report().first()["n_rows"] == 0


def test_two_way_table_fills_gaps(spark):
    table = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 3.0), ("b", "z", 5.0), (None, "x", 1.0), ("b", None, 1.0)],
                                  "r string, c string, v double")
    got = {tuple(r) for r in two_way_table(table, "r", "c", ["x", "y"], "v").collect()}
    assert got == {("a", "x", 2, 2.0, 2), ("a", "y", 0, None, 2), ("b", "x", 0, None, 0), ("b", "y", 0, None, 0)}


@pytest.fixture
def listings(spark, tmp_path):
    """Writes made-up listings; columns not given are null."""
    def write(**columns):
        n = len(next(iter(columns.values())))
        frame = pd.DataFrame({name: columns.get(name, [None] * n) for name, _ in SCHEMAS["listings"]})
        rows = [tuple(None if pd.isna(v) else v for v in r) for r in frame.astype(object).itertuples(index=False)]
        spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in SCHEMAS["listings"])).write.parquet(f"{tmp_path}/listings.parquet")
        return str(tmp_path)
    return write


def test_prime_places_written_out(spark, listings):
    cases = [("Varesh", "hira layout", True), ("Varesh", " Neel Park Phase 2 ", True), ("Varesh", "Park", True), ("Varesh", "Ratna Colony", False),
             ("Tanjora", "GULMOHAR NAGAR", True), ("Tanjora", "Sky Heights East", True), ("Tanjora", " ", False), ("Tanjora", None, False),
             ("Elsewhere", "Sky Heights", False), ("varesh", "Neel Park", False)]
    data_dir = listings(listing_id=list(range(len(cases))), city=[c for c, _, _ in cases], area_name=[a for _, a, _ in cases])
    got = {r["listing_id"]: r["is_prime"] for r in ls.prime_location_flags(spark, data_dir).collect()}
    assert got == {i: prime for i, (_, _, prime) in enumerate(cases)}


def test_developer_footprint(spark, listings):
    developers = ["acme "] * 4 + ["ACME"] * 3 + ["Best"] * 5 + ["Few"] * 4 + ["unknown"] * 9
    n = len(developers)
    cities = ["X", "Y", None, "X", "X", "X", "X"] + ["Z"] * 5 + ["W"] * (n - 12)
    data_dir = listings(listing_id=list(range(n)), developer=developers, city=cities, property_type=["flat"] * n, price=[1.0] * n)
    got = {tuple(r) for r in lt.developer_footprint(spark, data_dir).collect()}
    assert got == {("city", "Acme", "X", 1, 5, 6), ("city", "Acme", "Y", 1, 1, 6), ("city", "Acme", "Z", 1, 0, 6),
                   ("city", "Best", "X", 2, 0, 5), ("city", "Best", "Y", 2, 0, 5), ("city", "Best", "Z", 2, 5, 5),
                   ("property_type", "Acme", "flat", 1, 7, 7), ("property_type", "Best", "flat", 2, 5, 5)}


def test_prime_segments_compare_amenities(spark, listings):
    n = 100
    places = ["Neel Park" if i % 4 == 0 else "Low Road" for i in range(n)]
    data_dir = listings(listing_id=list(range(n)), city=["Varesh"] * n, area_name=places, price=[float(i + 1) for i in range(n)],
                        carpet_area=[1.0] * n, lift=["1" if i >= 90 else "Y" for i in range(n)])
    frame = pd.DataFrame({"i": range(n), "prime": [p == "Neel Park" for p in places]})[:99]        # the dearest unit price goes
    frame["segment"] = np.where(frame.i + 1 <= np.percentile(frame.i + 1, 75), "Other",
                                np.where(frame.prime, "Prime High-Budget", "Non-Prime High-Budget"))
    expected = {s: (len(g), 100 * (g.i >= 90).mean()) for s, g in frame.groupby("segment")}
    got = lt.prime_segment_amenities(spark, data_dir).collect()
    assert len(got) == 45
    assert {r["segment"]: (r["n_rows"], pytest.approx(r["rate_pct"])) for r in got if r["amenity"] == "lift"} == expected


def test_large_gazetteer_equals_trying_every_entry(spark):
    rng = np.random.default_rng(8)
    syllables = ["ra", "tna", "ne", "el", " park", "hi", "é", "o", " road", "vi", "har"]

    def names(n, longest):
        return ["".join(rng.choice(syllables, rng.integers(1, longest))) for _ in range(n)]

    places = list(zip(rng.choice(["A", "B", "C"], 1500).tolist(), names(1500, 9)))
    entries = list(zip(rng.choice(["A", "B"], 100_000, p=[0.995, 0.005]).tolist(), [n + str(i % 997) * (i % 50 != 0) for i, n in enumerate(names(100_000, 7))]))
    odd = [("A", None), (None, "park"), ("A", "")]
    got = matching_places(spark.createDataFrame(places + odd, "city string, place string"),
                          spark.createDataFrame(entries + odd, "city string, place string"))
    of_city = {c: [e for city, e in set(entries) if city == c] for c in "ABC"}
    expected = {(c, p) for c, p in set(places) if any(e in p or p in e for e in of_city[c])}
    assert {tuple(r) for r in got.collect()} == expected and 0 < len(expected) < len(set(places))


def test_thousands_of_keywords_equal_substring_search(spark):
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(list("abcé "), rng.integers(2, 7))) for _ in range(4000)]
    keywords = {f"k{i:03d}": words[i::400] for i in range(400)}
    texts = ["".join(rng.choice(list("abcÉé A"), 60)) for _ in range(50)] + [None, "", "xyz"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = {r["id"]: r["found"] for r in keywords_found(rows, F.col("t"), keywords, "id").collect()}
    assert got == {i: [k for k, ws in sorted(keywords.items()) if t and any(w in t.lower() for w in ws)] for i, t in enumerate(texts)}
    assert max(map(len, got.values())) > 10
