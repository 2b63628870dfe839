"""Bicycle-retail warehouse: the star-schema load and the revenue reports.

Each report is a function of ``(spark, data_dir)`` returning a DataFrame.
Revenue is ``quantity x list_price x (1 - discount)`` summed in exact decimal
(``decimal(37,4)``).  The ``*_SQL`` constants state the same results in plain
SQL over the raw tables and serve as independent checks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import warehouse as wh
from quarry.session import input_job_folder
from quarry.sources.files import csv_sink, read_csv_table
from quarry.sources.tables import SCHEMAS, read_table
from quarry.sources.versions import current_version, new_version, publish_version, replace_tables, write_tables

TABLES = ("brands", "categories", "products", "stores", "staffs", "shoppers", "store_orders", "order_lines")


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "order_lines")
    orders = read_table(spark, data_dir, "store_orders")
    products = read_table(spark, data_dir, "products")
    return wh.build_fact(lines, orders, products)


def star_schema_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the warehouse and return its order-line fact as written.

    The fact has the current order state, de-duplicated lines and no orphans;
    dimensions, key violations and orphan lines are written beside it.
    """
    version = run_star_schema_job(spark, data_dir, out_dir)["folder"]
    return spark.read.parquet(os.path.join(version, "fact")).drop("order_year")


def warehouse_csv_load(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the warehouse from headed CSV exports and return its order-line fact.

    ``csv_dir`` holds a file or folder ``<table>.csv`` for each raw table.  Every
    export is read once, strictly (see ``read_csv_table``), into typed tables that
    all other reports can read as well; the star schema is built from those.
    """
    out = input_job_folder(spark, "warehouse_csv", csv_dir, out_dir)
    typed = replace_tables(spark, os.path.join(out, "raw"), {
        f"{name}.parquet": read_csv_table(spark, os.path.join(csv_dir, f"{name}.csv"), SCHEMAS[name]) for name in TABLES})
    return star_schema_load(spark, typed, os.path.join(out, "star_schema"))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.build_date_dimension(read_table(spark, data_dir, "store_orders", ["order_date"]))


def staff_dimension_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed staff table, and beside it the manager ids that name no staff member; return the table."""
    out = input_job_folder(spark, "staff_dimension", data_dir, out_dir)
    version = new_version(out)
    write_tables({"staff": wh.type_staff(read_table(spark, data_dir, "staffs"))}, version)
    typed = spark.read.parquet(os.path.join(version, "staff"))
    unknown = (typed.where(F.col("manager_id").isNotNull())
               .join(typed.select(F.col("staff_id").alias("manager_id")), "manager_id", "left_anti"))
    write_tables({"unknown_managers": unknown.select("staff_id", "manager_id")}, version)
    publish_version(spark, out, version)
    return typed


def store_order_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the current-state table; return the state of the feed's orders.

    The table keeps each order's row with the greatest updated_at among all
    feeds merged so far, so an older feed never takes newer states back, and
    orders absent from a later feed stay.
    """
    out = input_job_folder(spark, "current_orders", data_dir, out_dir)
    feed = read_table(spark, data_dir, "store_orders")
    before = current_version(spark, out)
    known = feed if before is None else feed.unionByName(spark.read.parquet(os.path.join(before, "orders")))
    version = replace_tables(spark, out, {"orders": wh.current_state(known)})
    return spark.read.parquet(os.path.join(version, "orders")).join(feed.select("order_id"), "order_id", "left_semi")


def warehouse_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = [("brands", ["brand_id"]), ("categories", ["category_id"]), ("products", ["product_id"]),
            ("stores", ["store_id"]), ("staffs", ["staff_id"]), ("shoppers", ["shopper_id"]),
            ("order_lines", ["order_id", "item_id"])]
    out = None
    for table, key in keys:
        v = wh.key_violations(read_table(spark, data_dir, table, key), table, key)
        out = v if out is None else out.unionByName(v)
    return out


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.orphan_lines(read_table(spark, data_dir, "order_lines"),
                           read_table(spark, data_dir, "store_orders", ["order_id"]),
                           read_table(spark, data_dir, "products", ["product_id"]))


def revenue_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by year, quarter, month with subtotals and a grand total."""
    daily = wh.with_calendar(wh.revenue_per(load_fact(spark, data_dir), "order_date"))
    return (daily.rollup("year", "quarter", "month").agg(wh.total_revenue())
            .orderBy(F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last(),
                     F.col("month").asc_nulls_last()))


def best_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    f = wh.with_calendar(load_fact(spark, data_dir))
    monthly = f.groupBy("year", "month").agg(wh.sum_revenue())
    return (wh.top_by_window(monthly, ["year"], [F.col("total_revenue").desc_nulls_last(), F.col("month")])
            .select("year", "month", "total_revenue"))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    cats = read_table(spark, data_dir, "categories")
    return (load_fact(spark, data_dir).join(cats, "category_id")
            .groupBy("category_name").agg(wh.sum_revenue())
            .orderBy(F.col("total_revenue").desc_nulls_last(), "category_name"))


def category_product_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    cats = read_table(spark, data_dir, "categories")
    prods = read_table(spark, data_dir, "products", ["product_id", "product_name"])
    f = (wh.revenue_per(load_fact(spark, data_dir), "product_id", "category_id")
         .join(prods, "product_id").join(cats, "category_id"))
    return (f.groupingSets([["category_name", "product_name"], ["category_name"]],
                           "category_name", "product_name")
            .agg(wh.total_revenue())
            .orderBy("category_name", F.col("product_name").asc_nulls_last()))


def cube_brand_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    f = (wh.revenue_per(wh.with_calendar(load_fact(spark, data_dir)), "brand_id", "category_id", "year")
         .join(read_table(spark, data_dir, "brands"), "brand_id")
         .join(read_table(spark, data_dir, "categories"), "category_id"))
    return f.cube("brand_name", "category_name", "year").agg(wh.total_revenue())


def top_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    shoppers = read_table(spark, data_dir, "shoppers", ["shopper_id", "first_name", "last_name"])
    spent = load_fact(spark, data_dir).groupBy("customer_id").agg(wh.sum_revenue("total_spent"))
    return (spent.join(shoppers, spent.customer_id == shoppers.shopper_id)
            .select("customer_id",
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
                    "total_spent")
            .orderBy(F.col("total_spent").desc_nulls_last(), "customer_id")
            .limit(n))


def staff_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    staffs = read_table(spark, data_dir, "staffs", ["staff_id", "first_name", "last_name", "store_id"])
    staffs = staffs.select("staff_id", F.col("store_id").alias("home_store"),
                           F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("staff_name"))
    f = load_fact(spark, data_dir).join(staffs, "staff_id")
    return (f.groupBy(F.col("home_store").alias("store_id"), "staff_name")
            .agg(wh.sum_revenue("staff_sales"))
            .orderBy("store_id", F.col("staff_sales").desc_nulls_last()))


def cube_category_store_year(spark: SparkSession, data_dir: str) -> DataFrame:
    stores = read_table(spark, data_dir, "stores", ["store_id", "store_name"])
    f = (wh.revenue_per(wh.with_calendar(load_fact(spark, data_dir)), "category_id", "store_id", "year")
         .join(read_table(spark, data_dir, "categories"), "category_id")
         .join(stores, "store_id"))
    return f.cube("category_name", "store_name", "year").agg(wh.total_revenue())


REPORTS = {
    "revenue_time_rollup": revenue_time_rollup,
    "best_month_per_year": best_month_per_year,
    "revenue_by_category": revenue_by_category,
    "category_product_drilldown": category_product_drilldown,
    "cube_brand_category_year": cube_brand_category_year,
    "top_customers": top_customers,
    "staff_sales_by_store": staff_sales_by_store,
    "cube_category_store_year": cube_category_store_year,
}


def run_star_schema_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Load the warehouse: typed dimensions, date dimension, fact by year.

    Writes a new version of the tables under ``out_dir`` (default: a shared
    folder for this input), side by side, and makes it current.  Returns the
    version's folder and the key violations and orphan lines it found.
    """
    out = input_job_folder(spark, "star_schema", data_dir, out_dir)
    dimensions = {name: read_table(spark, data_dir, name) for name in ("brands", "categories", "products", "stores")}
    version = replace_tables(spark, out, dimensions | {
        "staffs": wh.type_staff(read_table(spark, data_dir, "staffs")),
        "customers": read_table(spark, data_dir, "shoppers"),
        "date_dim": date_dimension(spark, data_dir),
        "fact": load_fact(spark, data_dir).withColumn("order_year", F.year("order_date")),
        "key_violations": warehouse_key_violations(spark, data_dir),
        "orphan_lines": orphan_order_lines(spark, data_dir),
    }, {"fact": ["order_year"]})
    found = {name: spark.read.parquet(os.path.join(version, name)).count() for name in ("key_violations", "orphan_lines")}
    return found | {"folder": version}


def olap_report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each revenue report as a headed CSV (nulls as empty fields).

    Returns one row per report with its file folder and row count.
    """
    out = input_job_folder(spark, "olap_reports", data_dir, out_dir)
    rows = []
    for name, fn in REPORTS.items():
        path = os.path.join(out, name)
        csv_sink(fn(spark, data_dir), path)
        rows.append((name, path, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(rows, "report string, path string, n_rows bigint")


# --- independent SQL statements of the same results --------------------------

FACT_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
    FROM store_orders) t WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_lines),
fact AS (
  SELECT l.order_id, l.item_id, l.product_id, p.brand_id, p.category_id,
         o.shopper_id AS customer_id, o.store_id, o.staff_id, o.order_date,
         l.quantity, l.list_price, l.discount,
         l.quantity * l.list_price * (1 - l.discount) AS revenue
  FROM lines l JOIN cur o ON l.order_id = o.order_id
               JOIN products p ON l.product_id = p.product_id)
"""

STAR_SCHEMA_FACT_SQL = FACT_SQL + """
SELECT order_id, item_id, product_id, brand_id, category_id, customer_id, store_id, staff_id,
       order_date, quantity, list_price, discount FROM fact
"""

REVENUE_TIME_ROLLUP_SQL = FACT_SQL + """
SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, month(order_date)::INT AS month,
       CAST(sum(revenue) AS DECIMAL(37,4)) AS total_revenue
FROM fact GROUP BY ROLLUP (year(order_date), quarter(order_date), month(order_date))
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""

BEST_MONTH_PER_YEAR_SQL = FACT_SQL + """
, monthly AS (
  SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
         CAST(sum(revenue) AS DECIMAL(37,4)) AS total_revenue
  FROM fact GROUP BY 1, 2)
SELECT year, month, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_revenue DESC NULLS LAST, month) AS rn
  FROM monthly) t WHERE rn = 1
"""

REVENUE_BY_CATEGORY_SQL = FACT_SQL + """
SELECT c.category_name, CAST(sum(revenue) AS DECIMAL(37,4)) AS total_revenue
FROM fact f JOIN categories c ON f.category_id = c.category_id
GROUP BY c.category_name ORDER BY total_revenue DESC NULLS LAST, category_name
"""

CATEGORY_PRODUCT_DRILLDOWN_SQL = FACT_SQL + """
SELECT c.category_name, p.product_name, CAST(sum(revenue) AS DECIMAL(37,4)) AS total_revenue
FROM fact f JOIN products p ON f.product_id = p.product_id
            JOIN categories c ON f.category_id = c.category_id
GROUP BY GROUPING SETS ((c.category_name, p.product_name), (c.category_name))
"""

CUBE_BRAND_CATEGORY_YEAR_SQL = FACT_SQL + """
SELECT b.brand_name, c.category_name, year(order_date)::INT AS year,
       CAST(sum(revenue) AS DECIMAL(37,4)) AS total_revenue
FROM fact f JOIN brands b ON f.brand_id = b.brand_id
            JOIN categories c ON f.category_id = c.category_id
GROUP BY CUBE (b.brand_name, c.category_name, year(order_date))
"""

TOP_CUSTOMERS_SQL = FACT_SQL + """
SELECT f.customer_id, s.first_name || ' ' || s.last_name AS customer_name,
       CAST(sum(revenue) AS DECIMAL(37,4)) AS total_spent
FROM fact f JOIN shoppers s ON f.customer_id = s.shopper_id
GROUP BY f.customer_id, s.first_name, s.last_name
ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 5
"""

STAFF_SALES_BY_STORE_SQL = FACT_SQL + """
SELECT s.store_id, s.first_name || ' ' || s.last_name AS staff_name,
       CAST(sum(revenue) AS DECIMAL(37,4)) AS staff_sales
FROM fact f JOIN staffs s ON f.staff_id = s.staff_id
GROUP BY 1, 2 ORDER BY store_id, staff_sales DESC NULLS LAST
"""

CUBE_CATEGORY_STORE_YEAR_SQL = FACT_SQL + """
SELECT c.category_name, st.store_name, year(order_date)::INT AS year,
       CAST(sum(revenue) AS DECIMAL(37,4)) AS total_revenue
FROM fact f JOIN categories c ON f.category_id = c.category_id
            JOIN stores st ON f.store_id = st.store_id
GROUP BY CUBE (c.category_name, st.store_name, year(order_date))
"""

DATE_DIMENSION_SQL = """
SELECT DISTINCT order_date, day(order_date)::INT AS day, month(order_date)::INT AS month,
       quarter(order_date)::INT AS quarter, year(order_date)::INT AS year
FROM store_orders WHERE order_date IS NOT NULL
"""

STAFF_DIMENSION_SQL = r"""
SELECT staff_id, first_name, last_name, email, phone,
       CASE active WHEN 1 THEN true WHEN 0 THEN false END AS active, store_id,
       CASE WHEN regexp_matches(trim(manager_id, E' \t\n\r\f\v'), '^[+-]?[0-9]{1,18}$')
            THEN CAST(trim(manager_id, E' \t\n\r\f\v') AS BIGINT) END AS manager_id
FROM staffs
"""

STORE_ORDER_UPSERT_SQL = """
SELECT order_id, shopper_id, order_status, order_date, required_date, shipped_date, store_id,
       staff_id, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
  FROM store_orders) t WHERE rn = 1
"""

ORPHAN_ORDER_LINES_SQL = """
WITH lines AS (SELECT DISTINCT order_id, item_id, product_id FROM order_lines),
t AS (
  SELECT l.*, l.order_id IN (SELECT order_id FROM store_orders) AS has_o,
         l.product_id IN (SELECT product_id FROM products) AS has_p FROM lines l)
SELECT order_id, item_id, product_id,
       CASE WHEN NOT has_o AND NOT has_p THEN 'no_order_no_product'
            WHEN NOT has_o THEN 'no_order' ELSE 'no_product' END AS reason
FROM t WHERE NOT has_o OR NOT has_p
"""

_KEY_VIOLATION_TABLES = [("brands", "brand_id"), ("categories", "category_id"),
                         ("products", "product_id"), ("stores", "store_id"),
                         ("staffs", "staff_id"), ("shoppers", "shopper_id")]

WAREHOUSE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, 'repeated' AS problem, count(*) AS n_rows
FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1
UNION ALL
SELECT '{t}', NULL, 'null', count(*) FROM {t} WHERE {k} IS NULL HAVING count(*) > 0""" for t, k in _KEY_VIOLATION_TABLES]
    + ["""SELECT 'order_lines', CAST(order_id AS VARCHAR) || '|' || CAST(item_id AS VARCHAR), 'repeated', count(*)
FROM order_lines WHERE order_id IS NOT NULL AND item_id IS NOT NULL GROUP BY order_id, item_id HAVING count(*) > 1
UNION ALL
SELECT 'order_lines', NULL, 'null', count(*) FROM order_lines WHERE order_id IS NULL OR item_id IS NULL HAVING count(*) > 0"""]
)


def order_status_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per current status at each store, with the store's share.

    Built on the current state of every order, so late or repeated feed rows
    are counted once, in their newest status.
    """
    cur = wh.current_state(read_table(spark, data_dir, "store_orders",
                                      ["order_id", "order_status", "store_id", "updated_at"]))
    counts = cur.groupBy("store_id", "order_status").agg(F.count(F.lit(1)).alias("n_orders"))
    totals = counts.groupBy("store_id").agg(F.sum("n_orders").alias("_t"))
    return (counts.join(totals, "store_id")
            .withColumn("pct", F.col("n_orders") * 100.0 / F.col("_t")).drop("_t"))


ORDER_STATUS_BY_STORE_SQL = """
WITH cur AS (""" + STORE_ORDER_UPSERT_SQL + """),
c AS (SELECT store_id, order_status, count(*) AS n_orders FROM cur GROUP BY 1, 2)
SELECT store_id, order_status, n_orders, 100.0 * n_orders / sum(n_orders) OVER (PARTITION BY store_id) AS pct FROM c
"""
