"""Repaired listings, and tables that break listings down two ways or by rank.

All count repeated rows, treat a NaN price as null and compare text as stored.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import parse_decimal, strip_ws
from quarry.operators import stats as st
from quarry.operators.places import keywords_found
from quarry.operators.quantiles import quantile_values
from quarry.operators.repair import RepairStep, repair_chain
from quarry.plans import listings_study as ls
from quarry.session import input_job_folder
from quarry.sources.versions import new_version, publish_version, write_tables

PRICE_SEGMENTS = ["Budget", "Mid-range", "Premium"]
MID_RANGE_FROM, PREMIUM_FROM = 5_000_000, 20_000_000
PRICE_BANDS = ["Very Low", "Low", "Medium", "High", "Very High"]
SHOWN_TYPES, SHOWN_DEVELOPERS, DEVELOPER_ROWS = 5, 10, 5
# Words in a description that name an amenity.
AMENITY_KEYWORDS = {"parking": ["parking", "garage"], "modular_kitchen": ["modular kitchen"], "marble_flooring": ["marble"]}
COMPARED_AMENITIES = [a for a in ls.ALL_AMENITIES if a not in ("luxury_flat", "maintenance_staff")]


def listings_repair_job(spark: SparkSession, data_dir: str, outlier_action: str = "median", missing_action: str = "mean",
                        city_action: str = "delete", status_action: str = "delete", out_dir: str | None = None) -> DataFrame:
    """Listings with outlying and missing prices repaired and rows without city or status dropped, as written.

    ``price_repair`` names the step that replaced a price.  Rows whose price is 0
    or less after that are dropped.  A report on the rows that each step changed is
    written beside the listings.
    """
    listings = ls.read_listings(spark, data_dir, ["listing_id", "city", "possession_status", "availability_starts_from", "price"])
    repaired = repair_chain(listings, [
        RepairStep("price outlier", "price", outlier_action, outliers=5.0),
        RepairStep("price missing", "price", missing_action),
        RepairStep("city missing", "city", city_action),
        RepairStep("possession_status missing", "possession_status", status_action),
    ])
    rows = repaired.rows
    if "price_repair" not in rows.columns:
        rows = rows.withColumn("price_repair", F.lit(None).cast("string"))
    out = input_job_folder(spark, "repaired_listings", data_dir, out_dir)
    version = new_version(out)
    write_tables({"listings": rows.where(F.coalesce(F.col("price") > 0, F.lit(True))).select(
        "listing_id", "city", "possession_status", "availability_starts_from", "price", "price_repair")}, version)
    write_tables({"report": repaired.report()}, version)
    publish_version(spark, out, version)
    return spark.read.parquet(os.path.join(version, "listings"))


def possession_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired listings per possession status and price segment, with the status's percentages and mean prices."""
    price = F.col("price")
    segment = F.when(price < MID_RANGE_FROM, PRICE_SEGMENTS[0]).when(price < PREMIUM_FROM, PRICE_SEGMENTS[1]).otherwise(PRICE_SEGMENTS[2])
    rows = listings_repair_job(spark, data_dir).withColumn("price_segment", segment)
    table = st.two_way_table(rows, "possession_status", "price_segment", PRICE_SEGMENTS, "price")
    return table.select("possession_status", "price_segment", "n_rows", (100.0 * F.col("n_rows") / F.col("row_total")).alias("pct"), "mean_price")


def city_type_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per city for each of the most common property types."""
    rows = ls.read_listings(spark, data_dir, ["city", "property_type", "price"]).dropna()
    common = rows.groupBy("property_type").count().orderBy(F.desc("count"), "property_type").limit(SHOWN_TYPES).collect()
    table = st.two_way_table(rows, "city", "property_type", [r["property_type"] for r in common], "price")
    return table.select("city", "property_type", "n_rows", "mean_price", F.col("row_total").alias("city_rows"))


def developer_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of the largest developers in each city and of each property type."""
    rows = ls.developers(spark, data_dir, ("price", "city", "property_type")).where(F.col("price").isNotNull())
    largest = (rows.groupBy("developer").count().where(F.col("count") >= DEVELOPER_ROWS)
               .orderBy(F.desc("count"), "developer").limit(SHOWN_DEVELOPERS).collect())
    names = [r["developer"] for r in largest]
    ranks = F.array_position(F.array(*[F.lit(n) for n in names]).cast("array<string>"), F.col("developer")).cast("int")
    shown, tables = rows.where(F.col("developer").isin(names)), []
    for dimension in ("city", "property_type"):
        # developers are few, values need not be: pair every value with the developers
        table = st.two_way_table(shown, dimension, "developer", names).drop("row_total")
        totals = table.groupBy("developer").agg(F.sum("n_rows").alias("row_total"))
        tables.append(table.join(totals, "developer").select(F.lit(dimension).alias("dimension"), "developer", F.col(dimension).alias("value"),
                                                              ranks.alias("rank"), "n_rows", "row_total"))
    return tables[0].union(tables[1])


def value_for_money_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property types, price bands and each city's localities, ranked by median value score."""
    rows = ls.value_rows(spark, data_dir, ["property_type", "area_name"])
    cuts = quantile_values(rows, "price", [0.2, 0.4, 0.6, 0.8]) or [0.0] * 4
    band = F.lit(PRICE_BANDS[-1])
    for cut, name in reversed(list(zip(cuts, PRICE_BANDS))):
        band = F.when(F.col("price") <= cut, name).otherwise(band)
    rows = rows.withColumn("price_band", band)
    result = None
    for dimension, column, within in (("property_type", "property_type", []), ("price_band", "price_band", []), ("area", "area_name", ["city"])):
        own = rows.where(F.col(column).isNotNull())
        groups = own.groupBy(*within, column).agg(F.count("*").alias("n_rows"))
        groups = st.with_medians(groups, own, [*within, column], [("median_value_score", "value_score")])
        # one row per type, band or locality of a city
        place = Window.partitionBy(*within).orderBy(F.desc("median_value_score"), column)
        part = groups.select(F.lit(dimension).alias("dimension"), F.col("city") if within else F.lit(None).cast("string").alias("city"),
                             F.col(column).alias("value"), F.row_number().over(place).alias("rank"), "n_rows", "median_value_score")
        result = part if result is None else result.union(part)
    return result


def prime_segment_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often prime high-budget, other high-budget and all other listings offer each amenity."""
    rows = ls.flag_prime(ls.typical_places(spark, data_dir, COMPARED_AMENITIES))
    segment = F.when(~F.col("high_budget"), "Other").when(F.col("is_prime"), "Prime High-Budget").otherwise("Non-Prime High-Budget")
    flagged = ls.flags(rows, COMPARED_AMENITIES).withColumn("segment", segment)
    rates = st.flag_rates(flagged, ["segment"], COMPARED_AMENITIES)
    return (rates.join(flagged.groupBy("segment").agg(F.count("*").alias("n_rows")), "segment")
            .select("segment", "amenity", "n_rows", "rate_pct"))


def description_amenity_conflicts(spark: SparkSession, data_dir: str, keywords: Mapping[str, Sequence[str]] = AMENITY_KEYWORDS) -> DataFrame:
    """Amenities that a listing's description names but its own amenity column doesn't confirm."""
    listings = ls.read_listings(spark, data_dir, ["listing_id", "description", *keywords]).dropDuplicates(["listing_id"])
    named = (keywords_found(listings, F.col("description"), keywords, "listing_id").where(F.size("found") > 0)
             .select("listing_id", F.explode("found").alias("amenity")))
    stored = F.create_map(*[part for name in keywords for part in (F.lit(name), F.col(name))])
    flag = F.col("stored_flag")
    confirmed = F.coalesce((parse_decimal(flag) > 0) | (F.upper(strip_ws(flag)) == "Y"), F.lit(False))
    return (named.join(listings, "listing_id").select("listing_id", "amenity", F.element_at(stored, F.col("amenity")).alias("stored_flag"))
            .where(~confirmed))


# --- the same results in plain SQL -------------------------------------------------

_MISSING = "({c} IS NULL OR regexp_full_match({c}, '\\s*') OR lower({c}) IN ('?', 'na', 'n/a', 'none', 'null', 'nan', 'missing', '-', 'undefined'))"

_REPAIRED = f"""l AS (SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price) FROM listings),
f AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS q2, quantile_cont(price, 0.75) AS q3 FROM l),
s1 AS (SELECT l.* REPLACE (CASE WHEN o THEN q2 ELSE price END AS price), CASE WHEN o THEN 'price outlier' END AS price_repair
       FROM (SELECT *, coalesce(price < q1 - 5 * (q3 - q1) OR price > q3 + 5 * (q3 - q1), false) AS o FROM l, f) l),
s2 AS (SELECT * REPLACE (coalesce(price, (SELECT avg(price) FROM s1)) AS price,
                         CASE WHEN price IS NULL THEN 'price missing' ELSE price_repair END AS price_repair) FROM s1),
r AS (SELECT listing_id, city, possession_status, availability_starts_from, price, price_repair FROM s2
      WHERE NOT {_MISSING.format(c='city')} AND NOT {_MISSING.format(c='possession_status')} AND price > 0)"""

LISTINGS_REPAIR_SQL = f"WITH {_REPAIRED} SELECT * FROM r"

POSSESSION_PRICE_SEGMENTS_SQL = f"""WITH {_REPAIRED},
s AS (SELECT *, CASE WHEN price < 5000000 THEN 'Budget' WHEN price < 20000000 THEN 'Mid-range' ELSE 'Premium' END AS price_segment FROM r),
g AS (SELECT * FROM (SELECT DISTINCT possession_status FROM s), (VALUES ('Budget'), ('Mid-range'), ('Premium')) v(price_segment)),
c AS (SELECT g.possession_status, g.price_segment, count(s.price) AS n_rows, avg(s.price) AS mean_price
      FROM g LEFT JOIN s USING (possession_status, price_segment) GROUP BY ALL)
SELECT possession_status, price_segment, n_rows, 100.0 * n_rows / sum(n_rows) OVER (PARTITION BY possession_status) AS pct, mean_price FROM c"""

CITY_TYPE_PRICES_SQL = """WITH l AS (SELECT city, property_type, price FROM listings
           WHERE city IS NOT NULL AND property_type IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
t AS (SELECT property_type FROM l GROUP BY 1 ORDER BY count(*) DESC, property_type LIMIT 5),
c AS (SELECT g.city, g.property_type, count(l.price) AS n_rows, avg(l.price) AS mean_price
      FROM (SELECT * FROM (SELECT DISTINCT city FROM l), t) g LEFT JOIN l USING (city, property_type) GROUP BY ALL)
SELECT *, sum(n_rows) OVER (PARTITION BY city)::BIGINT AS city_rows FROM c"""

VALUE_FOR_MONEY_BREAKDOWN_SQL = f"""WITH {ls.VALUE_ROWS_SQL},
q AS (SELECT quantile_cont(price, [0.2, 0.4, 0.6, 0.8]) AS c FROM v),
b AS (SELECT v.*, CASE WHEN price <= c[1] THEN 'Very Low' WHEN price <= c[2] THEN 'Low' WHEN price <= c[3] THEN 'Medium'
                       WHEN price <= c[4] THEN 'High' ELSE 'Very High' END AS band FROM v, q),
d AS (SELECT 'property_type' AS dimension, NULL AS city, property_type AS value, value_score FROM b
      UNION ALL SELECT 'price_band', NULL, band, value_score FROM b
      UNION ALL SELECT 'area', city, area_name, value_score FROM b),
g AS (SELECT dimension, city, value, count(*) AS n_rows, quantile_cont(value_score, 0.5) AS m FROM d WHERE value IS NOT NULL GROUP BY ALL)
SELECT dimension, city, value, row_number() OVER (PARTITION BY dimension, city ORDER BY m DESC, value)::INT AS rank, n_rows, m FROM g"""

DESCRIPTION_AMENITY_CONFLICTS_SQL = r"""WITH l AS (SELECT DISTINCT listing_id, lower(description) AS d, parking, modular_kitchen, marble_flooring FROM listings),
c AS (SELECT listing_id, 'parking' AS amenity, parking AS stored_flag FROM l WHERE contains(d, 'parking') OR contains(d, 'garage')
      UNION ALL SELECT listing_id, 'modular_kitchen', modular_kitchen FROM l WHERE contains(d, 'modular kitchen')
      UNION ALL SELECT listing_id, 'marble_flooring', marble_flooring FROM l WHERE contains(d, 'marble'))
SELECT * FROM c WHERE NOT coalesce(TRY_CAST(trim(stored_flag) AS DOUBLE) > 0 OR upper(trim(stored_flag)) = 'Y', false)"""
