"""Near-duplicate documents and vectors against brute force on small made-up tables."""
import random

import numpy as np
import pytest

from quarry.llm import minhash_dedup
from quarry.llm.components import components
from quarry.llm.minhash_dedup import common_counts, linked_to, near_duplicates, texts_of


def reach(ids, linked):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text, width):
    words = (text or "").lower().split()
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: groups of edited copies, exact copies, short and empty texts."""
    rng, rows = random.Random(4), []
    for group in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(8, 120))]
        for _ in range(rng.randrange(1, 14)):
            words = [w if rng.random() > rng.choice([0, 0.01, 0.05]) else f"x{rng.randrange(9999)}" for w in base]
            rows.append(" ".join(words))
    rows += ["", None, "one", "One", "two words", "  two\twords \n", "a b c", "é É"]
    return [(i * 3 + 1, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("words,similarity", [(3, 0.85), (5, 0.8)])
def test_documents_equal_brute_force(spark, copies, words, similarity, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_DOCS", 8)     # so that cells take several blocks
    table = spark.createDataFrame([(i, t, "clash", 5) for i, t in copies], "doc_id bigint, text string, node string, kept int")
    got = {r["doc_id"]: r for r in near_duplicates(table, words=words, similarity=similarity).collect()}
    sets = {i: shingles(t, words) for i, t in copies}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b])]
    root = reach(sets, linked)
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_documents_with_repeated_and_null_ids(spark):
    text = "a b c d e f g h"
    table = spark.createDataFrame([(5, text), (5, "other words in this one here"), (7, text), (9, "other words in this one here"),
                                   (None, text), (None, None)], "doc_id bigint, text string")
    got = sorted(((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in near_duplicates(table).collect()), key=str)
    assert got == sorted([(5, 5, True), (5, 5, True), (7, 5, False), (9, 5, False), (0, None, True), (0, None, True)], key=str)
    assert near_duplicates(table.limit(0)).count() == 0


def test_block_comparison_counts_common_hashes():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50)).astype(np.uint64)) for _ in range(40)]
    common = common_counts(sets)
    for i in range(40):
        for j in range(i):
            assert common[i, j] == common[j, i] == len(np.intersect1d(sets[i], sets[j]))
    assert (linked_to([np.array([1, 2], np.uint64), np.array([3], np.uint64), np.array([1, 2, 3], np.uint64)], 60)
            == [0, 1, 0]).all()


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7), (300, 100), (None, 4)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100, 300: 100}


def test_stars_need_no_round(spark, monkeypatch):
    kept = []
    in_module = components.__globals__
    cut = in_module["cut_lineage"]
    monkeypatch.setitem(in_module, "cut_lineage", lambda df: kept.append(df) or cut(df))
    stars = spark.createDataFrame([(5, 1), (6, 1), (1, 7), (9, 8)], "a bigint, b bigint")
    assert {tuple(r) for r in components(stars, "a", "b").collect()} == {(1, 1), (5, 1), (6, 1), (7, 1), (8, 8), (9, 8)}
    assert len(kept) == 1
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)], "a bigint, b bigint")
    assert {tuple(r) for r in components(chain, "a", "b").collect()} == {(i, 0) for i in range(21)}


def test_texts_of_other_documents_stay_behind(spark):
    texts = spark.range(-3000, 3000).selectExpr("id as node", "concat('text ', id) as text")
    texts = texts.union(texts.where("node = 7")).union(spark.sql("select cast(null as bigint), 'no id'"))
    members = spark.range(-50, 50).selectExpr("id as node")
    got = [tuple(r) for r in texts_of(texts, members).collect()]
    assert {(i, f"text {i}") for i in range(-50, 50)} <= set(got) and got.count((7, "text 7")) == 2
    assert len(got) < 110
