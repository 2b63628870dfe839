"""Answers after a table's files were replaced, and tables stored as folders of files."""
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from quarry.operators.sketches import DISTINCT_ERROR, RANK_ERROR
from quarry.plans import basket_study, census_survey, customer_clusters, listings_study, warehouse_reports
from quarry.streaming.fact_append import fact_stream_append
from quarry.streaming.order_upsert import store_order_stream_upsert


@pytest.fixture
def own_dir(small_dir, tmp_path):
    """A copy of the small tables that a test may change."""
    for name in os.listdir(small_dir):
        shutil.copyfile(os.path.join(small_dir, name), tmp_path / name)
    return tmp_path


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("query,table", [
    (listings_study.city_price_stats, "listings"), (listings_study.amenity_uplift, "listings"),
    (census_survey.census_clean, "census"), (basket_study.recommender_eval_at_k, "basket_lines"),
    (customer_clusters.kmeans_clusters, "shoppers")])
def test_replaced_table_gives_new_answer(spark, own_dir, tmp_path_factory, query, table):
    before = rows(query(spark, str(own_dir)))
    path = own_dir / f"{table}.parquet"
    changed = pq.read_table(path)
    changed = changed.slice(0, changed.num_rows * 2 // 3)
    if table == "listings":
        price = changed.schema.get_field_index("price")
        changed = changed.set_column(price, "price", pc.multiply(changed["price"], 10.0))
    pq.write_table(changed, path)
    spark.catalog.refreshByPath(str(path))
    after = rows(query(spark, str(own_dir)))
    # another path: nothing kept from the first call can be used
    fresh = tmp_path_factory.mktemp("fresh")
    for name in os.listdir(own_dir):
        if name.endswith(".parquet"):
            shutil.copyfile(own_dir / name, fresh / name)
    assert after == rows(query(spark, str(fresh))) and after != before


def test_streams_read_tables_stored_as_folders(spark, own_dir, tmp_path):
    for table in ("store_orders", "order_lines"):
        whole = pq.read_table(own_dir / f"{table}.parquet")
        os.rename(own_dir / f"{table}.parquet", own_dir / f"whole_{table}")
        os.mkdir(own_dir / f"{table}.parquet")
        for i in range(3):
            step = whole.num_rows // 3 + 1
            pq.write_table(whole.slice(i * step, step), own_dir / f"{table}.parquet" / f"part-{i}.parquet")
    orders = store_order_stream_upsert(spark, str(own_dir), str(tmp_path / "out_orders"))
    batch = warehouse_reports.store_order_upsert(spark, str(own_dir))
    assert rows(orders.select(*batch.columns)) == rows(batch) != []
    fact = fact_stream_append(spark, str(own_dir), str(tmp_path / "out_fact"))
    expected = warehouse_reports.star_schema_load(spark, str(own_dir))
    assert fact.count() == expected.count() > 0


def test_prime_places_exist_in_the_table(spark, medium_dir):
    premium = listings_study.location_premium(spark, medium_dir)
    assert premium.count() > 0


def test_lines_that_come_before_their_order_join_the_fact_later(spark, own_dir, tmp_path):
    path, out = own_dir / "store_orders.parquet", str(tmp_path / "fact")
    expected = rows(warehouse_reports.star_schema_load(spark, str(own_dir), str(tmp_path / "star")))
    feed = pq.read_table(path)
    pq.write_table(feed.slice(0, feed.num_rows // 3), path)
    spark.catalog.refreshByPath(str(path))
    early = fact_stream_append(spark, str(own_dir), out).count()
    pq.write_table(feed, path)
    spark.catalog.refreshByPath(str(path))
    for _ in range(2):                                       # a further run adds nothing
        assert rows(fact_stream_append(spark, str(own_dir), out)) == expected
    assert 0 < early < len(expected)


def test_stored_sketches_read_only_new_files(spark, medium_dir, tmp_path):
    census, table = pq.read_table(os.path.join(medium_dir, "census.parquet")), tmp_path / "census.parquet"
    half = census.num_rows // 2
    os.mkdir(table)
    pq.write_table(census.slice(0, half), table / "a.parquet")
    first = census_survey.census_profile_from_sketches(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r["rows"] for r in first} == {half}
    seen = os.stat(table / "a.parquet")                      # unreadable from now on, with the same size and time
    (table / "a.parquet").write_bytes(b"x" * seen.st_size)
    os.utime(table / "a.parquet", ns=(seen.st_atime_ns, seen.st_mtime_ns))
    pq.write_table(census.slice(half), table / "b.parquet")
    merged = {r["column_name"]: r for r in census_survey.census_profile_from_sketches(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert set(merged) == set(census.column_names)
    for name, got in merged.items():
        assert (got["rows"], got["nulls"]) == (census.num_rows, census[name].null_count)
        different = len(set(map(str, census[name].drop_null().to_pylist())))
        assert abs(got["distinct_estimate"] - different) <= max(1, 4 * DISTINCT_ERROR * different)
        if census[name].type in ("string", "large_string"):
            assert got["median"] is None
            continue
        values = census[name].to_pandas().dropna()
        assert (got["lowest"], got["highest"]) == (values.min(), values.max())
        for mark, at in (("lower_quartile", 0.25), ("median", 0.5), ("upper_quartile", 0.75)):
            assert (values < got[mark]).mean() - 2 * RANK_ERROR <= at <= (values <= got[mark]).mean() + 2 * RANK_ERROR
    os.remove(table / "a.parquet")                           # a file that went is no longer counted
    left = census_survey.census_profile_from_sketches(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r["rows"] for r in left} == {census.num_rows - half}


def drop_quantities(spark, folder):
    """Take the quantity from all lines of one shopper, and return the shopper."""
    path = folder / "order_lines.parquet"
    orders, lines = pq.read_table(folder / "store_orders.parquet"), pq.read_table(path)
    shopper = customer_clusters.shopper_cluster_features(spark, str(folder)).agg({"shopper_id": "min"}).first()[0]
    theirs = pc.is_in(lines["order_id"], orders.filter(pc.equal(orders["shopper_id"], shopper))["order_id"].combine_chunks())
    quantity = pc.if_else(theirs, None, lines["quantity"])
    pq.write_table(lines.set_column(lines.schema.get_field_index("quantity"), "quantity", quantity), path)
    return shopper


def test_shoppers_without_any_quantity_are_clustered(spark, own_dir):
    shopper = drop_quantities(spark, own_dir)
    points = {r["shopper_id"]: r for r in customer_clusters.shopper_cluster_features(spark, str(own_dir)).collect()}
    assert points[shopper]["total_spend"] == 0 and None not in points[shopper]["features"]
    assert -1 <= customer_clusters.cluster_silhouette(spark, str(own_dir)).first()["silhouette"] <= 1


def test_clustering_job_takes_shoppers_without_any_quantity(spark, own_dir, tmp_path):
    drop_quantities(spark, own_dir)
    got = {r["result"]: r["n_rows"] for r in customer_clusters.customer_clustering_job(spark, str(own_dir), str(tmp_path / "job")).collect()}
    assert got["k_sweep"] == 4 and got["clusters"] == got["projection"] == customer_clusters.shopper_cluster_features(spark, str(own_dir)).count()
