"""Exact deduplication against a plain grouping of made-up texts."""
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import corpus_exact_duplicates, exact_duplicates

ROWS = [(1, "a"), (1, "a"), (2, "b"), (None, "b"), (None, None), (None, ""), (5, "c" * 300_000), (6, "c" * 300_000),
        (3, "d"), (3, "D"), (9, "z"), (10, "z "), (11, "é"), (12, "é")]
COLUMNS = "doc_id bigint, text string, digest string, row int, kept int"


def groups(rows):
    ids = defaultdict(list)
    for i, text in rows:
        ids[text or ""].append(i)
    return sorted(((i, max((x for x in ids[t or ""] if x is not None), default=None), len(ids[t or ""])) for i, t in rows), key=str)


def check(found, rows):
    found = found.collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in found), key=str) == groups(rows)
    assert sum(r["kept"] for r in found) == len({t or "" for _, t in rows})
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


def store(spark, rows, path, mode="error"):
    # columns whose names the job uses itself
    table = spark.createDataFrame([(i, t, "x", 1, 0) for i, t in rows], COLUMNS)
    table.repartition(3).write.mode(mode).parquet(path)


def test_groups_and_later_files(spark, tmp_path):
    table, state = str(tmp_path / "table"), str(tmp_path / "state")
    store(spark, ROWS, table)
    check(exact_duplicates(spark, table, state), ROWS)
    more = [(77, "z"), (4, "a"), (5, "new")]
    store(spark, more, table, "append")
    check(exact_duplicates(spark, table, state), ROWS + more)


def test_texts_that_share_a_digest_are_told_apart(spark, tmp_path):
    store(spark, ROWS, str(tmp_path / "table"))
    found = exact_duplicates(spark, str(tmp_path / "table"), str(tmp_path / "state"), digest=lambda text: F.unhex(F.lit("07")))
    check(found, ROWS)


def test_empty_table(spark, tmp_path):
    store(spark, [], str(tmp_path / "table"))
    assert exact_duplicates(spark, str(tmp_path / "table"), str(tmp_path / "state")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_documents_equal_sql(spark, folder):
    from tests.conftest import data_root, duck_views
    expected = duck_views(f"{data_root()}/{folder}").execute("""
        SELECT doc_id, max(doc_id) OVER same, count(*) OVER same, doc_id = max(doc_id) OVER same, sha256(coalesce(text, ''))
        FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))""").fetchall()
    found = corpus_exact_duplicates(spark, f"{data_root()}/{folder}").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
