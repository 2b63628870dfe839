"""Declared schemas of the raw inputs and a reader that enforces them.

Each input is one Parquet dataset named after its table inside a data folder.
Reading checks that every declared column is present (a missing column is an
error, not a column of nulls) and casts each column to its declared type, so
downstream operators can rely on exact decimal money and typed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types per raw table, as Spark SQL type names.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "brands": [("brand_id", "bigint"), ("brand_name", "string")],
    "categories": [("category_id", "bigint"), ("category_name", "string")],
    "products": [
        ("product_id", "bigint"), ("product_name", "string"), ("brand_id", "bigint"),
        ("category_id", "bigint"), ("model_year", "int"), ("list_price", "decimal(10,2)"),
    ],
    "stores": [
        ("store_id", "bigint"), ("store_name", "string"), ("phone", "string"), ("email", "string"),
        ("street", "string"), ("city", "string"), ("state", "string"), ("zip_code", "string"),
    ],
    "staffs": [
        ("staff_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
        ("email", "string"), ("phone", "string"), ("active", "int"), ("store_id", "bigint"),
        ("manager_id", "string"),
    ],
    "shoppers": [
        ("shopper_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
        ("email", "string"), ("phone", "string"), ("street", "string"), ("city", "string"),
        ("state", "string"), ("zip_code", "string"), ("gender", "string"),
        ("ever_married", "string"), ("age", "int"), ("graduated", "string"),
        ("profession", "string"), ("work_experience", "double"), ("spending_score", "string"),
        ("family_size", "double"), ("var_1", "string"), ("segmentation", "string"),
    ],
    "store_orders": [
        ("order_id", "bigint"), ("shopper_id", "bigint"), ("order_status", "int"),
        ("order_date", "date"), ("required_date", "date"), ("shipped_date", "date"),
        ("store_id", "bigint"), ("staff_id", "bigint"), ("updated_at", "timestamp_ntz"),
    ],
    "order_lines": [
        ("order_id", "bigint"), ("item_id", "int"), ("product_id", "bigint"), ("quantity", "int"),
        ("list_price", "decimal(10,2)"), ("discount", "decimal(4,2)"),
    ],
    "census": [
        ("respondent_id", "bigint"), ("age", "string"), ("workclass", "string"),
        ("fnlwgt", "bigint"), ("education", "string"), ("education_num", "int"),
        ("marital_status", "string"), ("occupation", "string"), ("sex", "string"),
        ("capital_gain", "bigint"), ("capital_loss", "bigint"), ("hours_per_week", "double"),
    ],
    "listings": [
        ("listing_id", "bigint"), ("city", "string"), ("area_name", "string"),
        ("property_type", "string"), ("price", "double"), ("carpet_area", "double"),
        ("covered_area", "double"), ("bedroom", "int"), ("developer", "string"),
        ("possession_status", "string"), ("availability_starts_from", "string"),
        ("commercial", "string"),
        ("swimming_pool", "string"), ("gymnasium", "string"), ("club_house", "string"),
        ("park", "string"), ("security", "string"), ("lift", "string"),
        ("power_back_up", "string"), ("rain_water_harvesting", "string"), ("parking", "string"),
        ("concierge_services", "string"), ("marble_flooring", "string"),
        ("modular_kitchen", "string"), ("rera", "string"), ("water_storage", "string"),
        ("luxury_flat", "string"), ("maintenance_staff", "string"), ("private_pool", "string"),
        ("description", "string"),
    ],
    "campaigns": [
        ("campaign_id", "bigint"), ("product_id", "bigint"), ("customer_id", "bigint"),
        ("flash_sale_id", "bigint"), ("bundle_id", "bigint"), ("subscription_tier", "string"),
        ("common_keywords", "string"), ("subscription_length", "int"),
        ("discount_level", "int"), ("budget", "double"), ("clicks", "bigint"),
        ("conversions", "bigint"), ("revenue_generated", "double"), ("roi", "double"),
        ("units_sold", "bigint"), ("bundle_price", "double"),
        ("customer_satisfaction_post_refund", "double"),
    ],
    "basket_lines": [
        ("order_id", "bigint"), ("user_id", "bigint"), ("eval_set", "string"),
        ("order_number", "int"), ("order_dow", "int"), ("order_hour_of_day", "int"),
        ("days_since_prior_order", "double"), ("product_id", "bigint"),
        ("add_to_cart_order", "int"), ("reordered", "int"),
    ],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``name`` from ``data_dir`` with its declared schema.

    Raises ``ValueError`` when a declared column is missing.  ``columns``
    narrows the projection so the Parquet scan reads only what is needed.
    """
    declared = SCHEMAS[name]
    raw = spark.read.parquet(table_path(data_dir, name))
    missing = [c for c, _ in declared if c not in raw.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks declared columns {missing}")
    wanted = declared if columns is None else [(c, t) for c, t in declared if c in columns]
    types = dict(raw.dtypes)
    return raw.select([
        F.col(c) if types[c] == t else F.col(c).cast(t).alias(c) for c, t in wanted
    ])


def read_any(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that has no declared schema, as stored."""
    return spark.read.parquet(table_path(data_dir, name))
