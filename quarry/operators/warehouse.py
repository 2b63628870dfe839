"""Star-schema construction and revenue roll-ups.

The fact is built at order-line grain: de-duplicated lines, inner-joined to
each order's current state and to the product catalogue.  Joins are written
fact first and without hints; adaptive execution broadcasts a dimension only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a sort-merge join otherwise, so no side is broadcast unchecked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import parse_integer

FACT_COLUMNS = ["order_id", "item_id", "product_id", "brand_id", "category_id", "customer_id",
                "store_id", "staff_id", "order_date", "quantity", "list_price", "discount"]

REVENUE_TYPE = "decimal(37,4)"


def line_revenue(quantity: str = "quantity", price: str = "list_price",
                 discount: str = "discount") -> Column:
    """quantity x price x (1 - discount) in exact decimal; null quantity gives null."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(price) * (F.lit(1).cast("decimal(1,0)") - F.col(discount))


def sum_revenue(alias: str = "total_revenue") -> Column:
    return F.sum(line_revenue()).cast(REVENUE_TYPE).alias(alias)


def revenue_per(fact: DataFrame, *keys: str) -> DataFrame:
    """Exact revenue per combination of ``keys``: what roll-ups and cubes expand instead of single lines."""
    return fact.groupBy(*keys).agg(F.sum(line_revenue()).alias("revenue"))


def total_revenue(alias: str = "total_revenue") -> Column:
    """Sum over the rows of ``revenue_per``."""
    return F.sum("revenue").cast(REVENUE_TYPE).alias(alias)


def current_state(feed: DataFrame, key: str = "order_id", version: str = "updated_at") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    An aggregate with ``max_by`` (partial aggregation before the shuffle)
    instead of a window sort, so late or repeated rows cost one pass.
    """
    cols = [c for c in feed.columns if c != key]
    latest = feed.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_s"))
    return latest.select(key, *[F.col(f"_s.{c}").alias(c) for c in cols])


def distinct_lines(lines: DataFrame, key: Sequence[str] = ("order_id", "item_id")) -> DataFrame:
    """Exact repeated lines kept once (rows equal on the key are copies)."""
    return lines.dropDuplicates(list(key))


def build_fact(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order-line fact; lines without a current order or a product vanish.

    Only the order columns the fact needs enter the current-state aggregate
    (a struct would otherwise defeat column pruning).  Lines are partitioned
    by order_id once: that shuffle serves both the de-duplication on
    (order_id, item_id) and the join to the orders, which are grouped by
    order_id as well.
    """
    cur = current_state(orders.select("order_id", "shopper_id", "store_id", "staff_id", "order_date",
                                      "updated_at")).select(
        "order_id", F.col("shopper_id").alias("customer_id"), "store_id", "staff_id", "order_date")
    prod = products.select("product_id", "brand_id", "category_id")
    return (distinct_lines(lines.repartition("order_id"))
            .join(cur, "order_id", "inner")
            .join(prod, "product_id", "inner")
            .select(*FACT_COLUMNS))


def build_date_dimension(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """One row per observed date with day, month, quarter and year."""
    d = df.select(F.col(date_col).alias("order_date")).where(F.col("order_date").isNotNull()).distinct()
    return d.select(
        "order_date",
        F.dayofmonth("order_date").alias("day"),
        F.month("order_date").alias("month"),
        F.quarter("order_date").alias("quarter"),
        F.year("order_date").alias("year"),
    )


def with_calendar(fact: DataFrame, date_col: str = "order_date") -> DataFrame:
    return fact.withColumns({
        "year": F.year(date_col), "quarter": F.quarter(date_col), "month": F.month(date_col)})


def type_staff(staffs: DataFrame) -> DataFrame:
    """0/1 activity to boolean; manager id text to an integer id (else null)."""
    return staffs.select(
        "staff_id", "first_name", "last_name", "email", "phone",
        F.when(F.col("active") == 1, F.lit(True)).when(F.col("active") == 0, F.lit(False))
        .cast("boolean").alias("active"),
        "store_id",
        parse_integer("manager_id").alias("manager_id"),
    )


def key_violations(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Repeated and null primary-key values of ``df``.

    Output: table_name, key_value (parts as decimal text joined by '|'),
    problem ('repeated' or 'null'), n_rows.
    """
    key = list(key)
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    kv = F.concat_ws("|", *[F.col(k).cast("string") for k in key]) if len(key) > 1 else F.col(key[0]).cast("string")
    tagged = df.select(any_null.alias("_null"), F.when(~any_null, kv).alias("key_value"))
    repeated = (tagged.where(~F.col("_null")).groupBy("key_value").agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1)
                .select(F.lit(table).alias("table_name"), "key_value", F.lit("repeated").alias("problem"), "n_rows"))
    nulls = (tagged.where(F.col("_null")).groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
             .where(F.col("n_rows") > 0)
             .select(F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("key_value"),
                     F.lit("null").alias("problem"), "n_rows"))
    return repeated.unionByName(nulls)


def orphan_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order or product is unknown, with the reason."""
    known_orders = orders.select("order_id").distinct().withColumn("_o", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    j = (distinct_lines(lines).select("order_id", "item_id", "product_id")
         .join(known_orders, "order_id", "left")
         .join(known_products, "product_id", "left"))
    reason = (F.when(F.col("_o").isNull() & F.col("_p").isNull(), "no_order_no_product")
              .when(F.col("_o").isNull(), "no_order")
              .when(F.col("_p").isNull(), "no_product"))
    return (j.select("order_id", "item_id", "product_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def top_by_window(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """Rows ranked 1..n within each ``by`` group by ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if rank_col:
        return out.withColumnRenamed("_rn", rank_col)
    return out.drop("_rn")


def build_dimension(source: DataFrame, key: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Project a typed dimension: the listed (column, type) pairs, key first.

    Key problems are reported separately by ``key_violations``.
    """
    cols = [(key, dict(columns).get(key, dict(source.dtypes)[key]))] + [(c, t) for c, t in columns if c != key]
    return source.select(*[F.col(c).cast(t).alias(c) for c, t in cols])


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Attach dimensions to the fact with inner joins on their keys, fact first.

    No hints: adaptive execution broadcasts a dimension only when its
    measured size allows, and sort-merges otherwise.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out
