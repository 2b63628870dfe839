"""Property listings study: price bands, city comparison, location premium,
value for money, amenity impact, possession, availability and developers.

Common rules: price NaN counts as null; ``unit_price = price / carpet_area``
is null when either is missing or the area is 0; an amenity flag is 1 when
its trimmed text reads as a number above 0 (so ``'Y'``, empty and null are 0).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import extract_year, normalize_name, null_if_nan, parse_decimal, positive_flag, strip_ws
from quarry.operators import compare as cmp
from quarry.operators import stats as st
from quarry.operators import transforms as tr
from quarry.operators.ordering import rank_by
from quarry.operators.places import matching_places
from quarry.session import input_job_folder
from quarry.sources.tables import read_table

# Amenity flag columns of the listings table.
ALL_AMENITIES = ["swimming_pool", "gymnasium", "club_house", "park", "security", "lift", "power_back_up",
                 "rain_water_harvesting", "parking", "concierge_services", "marble_flooring",
                 "modular_kitchen", "rera", "water_storage", "luxury_flat", "maintenance_staff", "private_pool"]
AMENITIES = [a for a in ALL_AMENITIES if a != "private_pool"]

# Amenity bundles compared by amenity_bundle_uplift.
BUNDLES = {
    "luxury": ["swimming_pool", "gymnasium", "club_house", "concierge_services", "luxury_flat"],
    "basic": ["security", "lift", "parking", "water_storage", "power_back_up"],
}

# Default gazetteer: the sought-after localities of each city, and keywords that mark one anywhere.
PRIME_PLACES = {
    "Varesh": ["Hira Layout", "Neel Park"],
    "Kolimar": ["Neel Gardens", "Uday Enclave"],
    "Surapet": ["Uday Extension", "Chandra Heights"],
    "Dhanvi Nagar": ["Chandra Nagar", "Kesar Layout"],
    "Port Aravali": ["Kesar Vihar", "Ratna Gardens"],
    "Meruvali": ["Ratna Colony", "Yamuna Extension"],
    "Tanjora": ["Yamuna Park", "Gulmohar Nagar"],
    "Ebrapur": ["Gulmohar Enclave", "Mohan Vihar"],
}
PRIME_KEYWORDS = ["heights"]
DEFAULT_GAZETTEER = [(city, place) for city, places in PRIME_PLACES.items() for place in places]

BAND_LABELS = ["Low", "Medium", "High"]


def read_listings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "listings", columns)
    return df.withColumn("price", null_if_nan("price")) if "price" in df.columns else df


def unit_price():
    return tr.safe_ratio("price", "carpet_area")


def _priced(spark, data_dir, columns=None) -> DataFrame:
    """Rows with city and price present."""
    return read_listings(spark, data_dir, columns).where(F.col("city").isNotNull() & F.col("price").isNotNull())


def flags(df: DataFrame, cols=AMENITIES) -> DataFrame:
    return df.withColumns({c: positive_flag(c) for c in cols})


# --- price bands -----------------------------------------------------------------

def _banded(spark, data_dir, columns) -> DataFrame:
    cols = sorted(set(columns) | {"price"})
    df = read_listings(spark, data_dir, cols).where(F.col("price").isNotNull())
    return tr.bin_percentile(df, "price", BAND_LABELS, (0.33, 0.66), out="price_band").where(
        F.col("price_band").isNotNull())


def price_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _banded(spark, data_dir, ["price", "carpet_area"])
    agg = b.groupBy("price_band").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("stddev_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return st.with_medians(agg, b, ["price_band"], [("median_price", "price"), ("median_carpet_area", "carpet_area")]) \
        .select("price_band", "n_rows", "mean_price", "median_price", "stddev_price", "min_price", "max_price",
                "median_carpet_area")


def price_band_city_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _banded(spark, data_dir, ["city", "price"]).where(F.col("city").isNotNull())
    return st.crosstab_share(b, "city", "price_band", "index", col_values=BAND_LABELS) \
        .select("city", "price_band", "n_rows", "pct")


def amenity_rates_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    b = flags(_banded(spark, data_dir, AMENITIES))
    return st.flag_rates(b, ["price_band"], AMENITIES)


def top_developers_per_band(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    b = _banded(spark, data_dir, ["developer"])
    return st.top_n_per_group(b, ["price_band"], "developer", n).select("price_band", "rank", "developer", "n_rows")


# --- city comparison -------------------------------------------------------------

def city_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.group_stats(_priced(spark, data_dir, ["city", "price"]), ["city"], "price", prefix="price") \
        .select("city", "n_rows", "mean_price", "stddev_price", "min_price", "q1", "median_price", "q3", "max_price")


def _unit_prices(spark, data_dir, extra=()) -> DataFrame:
    df = read_listings(spark, data_dir, ["city", "price", "carpet_area", *extra])
    return df.withColumn("unit_price", unit_price()).where(F.col("unit_price").isNotNull())


def unit_price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    u = _unit_prices(spark, data_dir)
    cut = tr.percentile_edges(u, "unit_price", [0.99])
    rows = u.where(F.col("city").isNotNull() & (F.col("unit_price") < F.lit(cut[0]))) if cut else u.limit(0)
    return st.box_stats(rows, "unit_price", by=["city"])


def unit_price_quantile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    u = _unit_prices(spark, data_dir)
    cut = tr.percentile_edges(u, "unit_price", [0.95])
    rows = u.where(F.col("city").isNotNull() & (F.col("unit_price") < F.lit(cut[0]))) if cut else u.limit(0)
    g = tr.bin_quantile(rows, "carpet_area", 4, out="area_quartile")
    agg = g.groupBy("city", "area_quartile").agg(F.count(F.lit(1)).alias("n_rows"))
    return st.with_medians(agg, g, ["city", "area_quartile"], [("median_unit_price", "unit_price")])


def ratio_of_means_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _priced(spark, data_dir, ["city", "price", "carpet_area"]).where(F.col("carpet_area").isNotNull())
    r = st.ratio_of_means(df, ["city"], "price", "carpet_area")
    return r.select("city", F.col("mean_price"), F.col("mean_carpet_area").alias("mean_area"),
                    F.col("ratio").alias("price_per_area"))


def commercial_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _priced(spark, data_dir, ["city", "price", "commercial"])
    is_com = (F.upper(strip_ws("commercial")) == "Y") | (parse_decimal("commercial") > 0)
    k = df.withColumn("kind", F.when(F.coalesce(is_com, F.lit(False)), "commercial").otherwise("residential"))
    return st.crosstab_share(k, "city", "kind", "index", col_values=["commercial", "residential"]) \
        .select("city", "kind", "n_rows", "pct")


# --- location premium -------------------------------------------------------------

def flag_prime(df: DataFrame, gazetteer=DEFAULT_GAZETTEER, keywords=PRIME_KEYWORDS,
               city: str = "city", place_col: str = "area_name", out: str = "is_prime") -> DataFrame:
    """Mark rows whose place matches its city's gazetteer or a global keyword.

    ``gazetteer`` is a list of (city, place) or a DataFrame with these columns, of
    any size.  Matching ignores case: the trimmed place contains an entry, or is
    contained in one, or contains a keyword.  A city without entries, and a blank
    place, never match.
    """
    if not isinstance(gazetteer, DataFrame):
        gazetteer = df.sparkSession.createDataFrame(list(gazetteer), "city string, place string")
    entries = gazetteer.select("city", F.lower("place").alias("place"))
    rows = df.withColumn("_place", F.lower(strip_ws(place_col)))
    hits = matching_places(rows.select(F.col(city).alias("city"), F.col("_place").alias("place")), entries)
    hits = hits.select(F.col("city").alias("_hit_city"), F.col("place").alias("_hit_place"))
    covered = entries.select(F.col("city").alias("_covered")).distinct()
    keyword = F.lit(False)
    for k in keywords:
        keyword |= F.contains("_place", F.lit(k.lower()))
    prime = F.col("_hit_city").isNotNull() | F.col("_covered").isNotNull() & (F.col("_place") != "") & keyword
    return (rows.join(hits, (F.col(city) == F.col("_hit_city")) & (F.col("_place") == F.col("_hit_place")), "left")
            .join(covered, F.col(city) == F.col("_covered"), "left")
            .select(*df.columns, F.coalesce(prime, F.lit(False)).alias(out)))


def prime_location_flags(spark: SparkSession, data_dir: str, gazetteer=DEFAULT_GAZETTEER,
                         keywords=PRIME_KEYWORDS) -> DataFrame:
    df = read_listings(spark, data_dir, ["listing_id", "city", "area_name"]).dropDuplicates(["listing_id"])
    return flag_prime(df, gazetteer, keywords).select("listing_id", "city", "area_name", "is_prime")


def typical_places(spark, data_dir, extra=()) -> DataFrame:
    """Priced rows of known localities below the 0.99 quantile of unit price; ``high_budget`` marks each city's dearest quarter."""
    df = _priced(spark, data_dir, ["city", "area_name", "price", "carpet_area", *extra]).where(F.col("area_name").isNotNull())
    df = df.withColumn("unit_price", unit_price())
    cut = tr.percentile_edges(df, "unit_price", [0.99])
    rows = df.where(F.col("unit_price") < F.lit(cut[0])) if cut else df.limit(0)
    return st.above_group_quantile(rows, ["city"], "price", 0.75, flag="high_budget")


def location_premium(spark: SparkSession, data_dir: str, gazetteer=DEFAULT_GAZETTEER,
                     keywords=PRIME_KEYWORDS) -> DataFrame:
    step2 = typical_places(spark, data_dir).where("high_budget")
    prime = flag_prime(step2, gazetteer, keywords)
    p = cmp.segment_premium(prime, ["city"], "is_prime", ["price", "unit_price", "carpet_area"], "unit_price")
    return p.select("city", "n_prime", "n_non_prime", "median_price_prime", "median_price_non_prime",
                    "median_unit_price_prime", "median_unit_price_non_prime",
                    F.col("median_carpet_area_prime").alias("median_area_prime"),
                    F.col("median_carpet_area_non_prime").alias("median_area_non_prime"), "uplift_pct")


# --- amenity impact ----------------------------------------------------------------

def _amenity_rows(spark, data_dir) -> DataFrame:
    df = _priced(spark, data_dir, ["city", "price", "carpet_area", *AMENITIES])
    return flags(df).withColumn("unit_price", unit_price())


def amenity_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    u = cmp.flag_uplift(_amenity_rows(spark, data_dir), ["city"], AMENITIES, ["price", "unit_price"])
    return u.select("city", "amenity", "measure", "n_with", "n_without", "median_with", "median_without",
                    "uplift_pct")


def _two_largest_cities(spark, data_dir) -> list[str]:
    top = (_priced(spark, data_dir, ["city", "price"]).groupBy("city").count()
           .orderBy(F.col("count").desc(), "city").limit(2).collect())
    return [r["city"] for r in top]


def amenity_uplift_gap(spark: SparkSession, data_dir: str, city_a: str | None = None,
                       city_b: str | None = None) -> DataFrame:
    if city_a is None or city_b is None:
        top = _two_largest_cities(spark, data_dir)
        if len(top) < 2:
            top = top + [None] * (2 - len(top))
        city_a, city_b = city_a or top[0], city_b or top[1]
    rows = _amenity_rows(spark, data_dir).where(F.col("city").isin(city_a, city_b))
    u = cmp.flag_uplift(rows, ["city"], AMENITIES, ["price"])
    return cmp.uplift_gap(u, "city", "city", city_a, city_b)


def amenity_bundle_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.bundle_uplift(_amenity_rows(spark, data_dir), ["city"], BUNDLES, "price") \
        .select("city", "bundle", "n_high", "n_low", "median_high", "median_low", "uplift_pct")


def amenity_threshold_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tr.flag_count(_amenity_rows(spark, data_dir), AMENITIES, "_total")
    return cmp.threshold_ladder(rows, ["city"], "_total", "price").select("city", "cohort", "n_rows", "median_price")


def amenity_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.flag_correlation(_amenity_rows(spark, data_dir), ["city"], AMENITIES, "price") \
        .select("city", "amenity", "n_rows", "correlation")


# --- possession and availability -------------------------------------------------

def possession_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _priced(spark, data_dir, ["city", "price", "possession_status"])
    g = cmp.group_gap(df, ["city"], "possession_status", "Ready to Move", "Under Construction", "price")
    return g.select("city", F.col("mean_a").alias("mean_ready"), F.col("mean_b").alias("mean_under_construction"),
                    "abs_diff", "pct_diff")


def availability_year_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir, ["availability_starts_from"]).where(
        F.col("availability_starts_from").isNotNull())
    return (df.groupBy("availability_starts_from").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("availability_starts_from", extract_year("availability_starts_from").alias("year"), "n_rows"))


def availability_year_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _priced(spark, data_dir, ["city", "price", "availability_starts_from"]) \
        .withColumn("year", extract_year("availability_starts_from")).where(F.col("year").isNotNull())
    agg = df.groupBy("city", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return st.with_medians(agg, df, ["city", "year"], [("median_price", "price")]).select(
        "city", "year", "n_rows", "mean_price", "median_price", "min_price", "max_price")


# --- value for money -----------------------------------------------------------------

def value_rows(spark, data_dir, extra=()) -> DataFrame:
    df = _priced(spark, data_dir, ["listing_id", "city", "price", "carpet_area", *extra])
    df = df.withColumn("unit_price", unit_price())
    df = df.where(tr.open_range("carpet_area", 100, 10000) & tr.open_range("unit_price", 1000, 50000))
    return df.withColumn("value_score", F.col("carpet_area") / F.col("price") * 1_000_000.0)


def value_for_money_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = value_rows(spark, data_dir)
    agg = rows.groupBy("city").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("value_score").alias("mean_value_score"))
    per = st.with_medians(agg, rows, ["city"], [("median_value_score", "value_score"),
                                                ("median_unit_price", "unit_price")])
    return rank_by(per, "median_value_score", descending=True, tiebreak=["city"]) \
        .select("city", "rank", "n_rows", "median_value_score", "mean_value_score", "median_unit_price")


def top_value_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rows = value_rows(spark, data_dir).dropDuplicates(["listing_id"])
    return st.top_k_rows(rows, [F.col("value_score").desc(), F.col("listing_id")], k) \
        .select("rank", "listing_id", "city", "price", "carpet_area", "value_score")


def best_bedroom_per_city(spark: SparkSession, data_dir: str, n_cities: int = 5, min_rows: int = 10) -> DataFrame:
    rows = value_rows(spark, data_dir, ["bedroom"])
    return st.best_subgroup(rows, "city", "bedroom", "value_score", n_cities, min_rows)


def listing_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir, ["price", "carpet_area", "covered_area", "bedroom"])
    return st.correlation_matrix(df, ["price", "carpet_area", "covered_area", "bedroom"])


def listing_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir, ["listing_id", "city", "price"]).where(F.col("price") > 0)
    top = df.agg(F.max_by(F.struct("listing_id", "city", "price"), F.struct(F.col("price"), -F.col("listing_id"))).alias("mx"),
                 F.min_by(F.struct("listing_id", "city", "price"), F.struct(F.col("price"), F.col("listing_id"))).alias("mn"))
    return top.select(F.inline(F.array(
        F.struct(F.lit("max").alias("extreme"), F.col("mx.listing_id").alias("listing_id"),
                 F.col("mx.city").alias("city"), F.col("mx.price").alias("price")),
        F.struct(F.lit("min").alias("extreme"), F.col("mn.listing_id").alias("listing_id"),
                 F.col("mn.city").alias("city"), F.col("mn.price").alias("price"))))).where(
        F.col("listing_id").isNotNull())


def property_type_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir, ["property_type"])
    return st.value_counts(df, "property_type").orderBy(F.col("n_rows").desc(), "property_type")


def listings_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return tr.sample_n(read_table(spark, data_dir, "listings"), n, seed, tiebreak=["listing_id"])


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str,
                                probs=(0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per-city quantiles from a bounded-memory sketch (rank error <= n / accuracy)."""
    u = _unit_prices(spark, data_dir).where(F.col("city").isNotNull())
    q = u.groupBy("city").agg(F.percentile_approx("unit_price", list(probs), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_q").alias("unit_price"))
    return q.select("city", F.inline(pairs))


# --- developers ------------------------------------------------------------------------

def developer_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_listings(spark, data_dir, ["developer"]).where(F.col("developer").isNotNull())
    return (df.groupBy("developer").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("normalized", normalize_name("developer")))


def developers(spark, data_dir, extra=("price",)) -> DataFrame:
    df = read_listings(spark, data_dir, ["developer", *extra])
    return df.withColumn("developer", normalize_name("developer")).where(F.col("developer").isNotNull())


def developer_premium(spark: SparkSession, data_dir: str, min_rows: int = 5, top: int = 10) -> DataFrame:
    df = developers(spark, data_dir).where(F.col("price").isNotNull())
    kept = st.keep_frequent_groups(df, "developer", min_rows)
    return cmp.premium_vs_overall(kept, "developer", "price", top=top).select(
        "developer", "n_rows", "median_price", "uplift_pct")


def developer_quadrants(spark: SparkSession, data_dir: str, min_rows: int = 3) -> DataFrame:
    df = developers(spark, data_dir).where(F.col("price").isNotNull())
    return cmp.quadrant_matrix(df, "developer", "price", min_rows).select(
        "developer", "n_rows", "median_price", "quadrant")


def developer_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["swimming_pool", "gymnasium", "club_house"]
    df = developers(spark, data_dir, cols)
    return st.completeness_score(df, ["developer"], cols)


# --- the study as a job ---------------------------------------------------------------------

LISTINGS_REPORTS = {
    "price_band_summary": price_band_summary,
    "price_band_city_mix": price_band_city_mix,
    "amenity_rates_by_band": amenity_rates_by_band,
    "top_developers_per_band": top_developers_per_band,
    "city_price_stats": city_price_stats,
    "unit_price_box_stats": unit_price_box_stats,
    "unit_price_quantile_grid": unit_price_quantile_grid,
    "ratio_of_means_by_city": ratio_of_means_by_city,
    "commercial_mix_by_city": commercial_mix_by_city,
    "location_premium": location_premium,
    "value_for_money_ranking": value_for_money_ranking,
    "top_value_listings": top_value_listings,
    "best_bedroom_per_city": best_bedroom_per_city,
    "amenity_uplift": amenity_uplift,
    "amenity_uplift_gap": amenity_uplift_gap,
    "amenity_bundle_uplift": amenity_bundle_uplift,
    "amenity_threshold_ladder": amenity_threshold_ladder,
    "amenity_price_correlation": amenity_price_correlation,
    "possession_price_gap": possession_price_gap,
    "availability_year_prices": availability_year_prices,
    "listing_correlation_matrix": listing_correlation_matrix,
    "listing_price_extremes": listing_price_extremes,
    "developer_premium": developer_premium,
    "developer_quadrants": developer_quadrants,
    "developer_completeness": developer_completeness,
}


def listings_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every listings analysis and write each result as Parquet.

    Returns one row per analysis with its row count.
    """
    out = input_job_folder(spark, "listings_report", data_dir, out_dir)
    rows = []
    for name, fn in LISTINGS_REPORTS.items():
        path = os.path.join(out, name)
        fn(spark, data_dir).write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, n_rows bigint")


# --- independent SQL statements ------------------------------------------------------

_T = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_NUM = ("(CASE WHEN regexp_matches(" + _T + ", '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        "THEN TRY_CAST(" + _T + " AS DOUBLE) END)")
_FLAG = "(CASE WHEN coalesce(" + _NUM + " > 0, false) THEN 1 ELSE 0 END)"
_L = "l AS (SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price) FROM listings)"
_UP = "CASE WHEN carpet_area <> 0 THEN price / carpet_area END"
_BANDS = """q AS (SELECT quantile_cont(price, 0.33) AS p33, quantile_cont(price, 0.66) AS p66, max(price) AS mx
       FROM l WHERE price IS NOT NULL),
b AS (SELECT l.*, CASE WHEN price > 0 AND price <= p33 THEN 'Low' WHEN price > p33 AND price <= p66 THEN 'Medium'
                        WHEN price > p66 AND price <= mx THEN 'High' END AS price_band
      FROM l, q WHERE price IS NOT NULL),
bb AS (SELECT * FROM b WHERE price_band IS NOT NULL)"""
_AMEN = ", ".join(f"{_FLAG.format(c=a)} AS {a}" for a in AMENITIES)

PRICE_BAND_SUMMARY_SQL = f"""WITH {_L}, {_BANDS}
SELECT price_band, count(*) AS n_rows, avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price,
       stddev_samp(price) AS stddev_price, min(price) AS min_price, max(price) AS max_price,
       quantile_cont(carpet_area, 0.5) AS median_carpet_area
FROM bb GROUP BY price_band"""

PRICE_BAND_CITY_MIX_SQL = f"""WITH {_L}, {_BANDS},
c AS (SELECT city, price_band, count(*) AS n FROM bb WHERE city IS NOT NULL GROUP BY 1, 2),
g AS (SELECT DISTINCT city FROM c), k(price_band) AS (VALUES ('Low'), ('Medium'), ('High'))
SELECT g.city, k.price_band, coalesce(c.n, 0) AS n_rows,
       100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.city) AS pct
FROM g CROSS JOIN k LEFT JOIN c ON c.city = g.city AND c.price_band = k.price_band"""

AMENITY_RATES_BY_BAND_SQL = f"""WITH {_L}, {_BANDS},
f AS (SELECT price_band, {_AMEN} FROM bb)
""" + "\nUNION ALL\n".join(f"SELECT price_band, '{a}' AS amenity, 100.0 * avg({a}) AS rate_pct FROM f GROUP BY 1"
                           for a in AMENITIES)

TOP_DEVELOPERS_PER_BAND_SQL = f"""WITH {_L}, {_BANDS},
c AS (SELECT price_band, developer, count(*) AS n_rows FROM bb WHERE developer IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY price_band ORDER BY n_rows DESC, developer) AS rank FROM c)
SELECT price_band, rank::INT AS rank, developer, n_rows FROM r WHERE rank <= 5"""

CITY_PRICE_STATS_SQL = f"""WITH {_L}
SELECT city, count(*) AS n_rows, avg(price) AS mean_price, stddev_samp(price) AS stddev_price,
       min(price) AS min_price, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median_price,
       quantile_cont(price, 0.75) AS q3, max(price) AS max_price
FROM l WHERE city IS NOT NULL AND price IS NOT NULL GROUP BY city"""

UNIT_PRICE_BOX_STATS_SQL = f"""WITH {_L},
u AS (SELECT city, {_UP} AS x FROM l),
cut AS (SELECT quantile_cont(x, 0.99) AS c FROM u WHERE x IS NOT NULL),
v AS (SELECT city, x FROM u, cut WHERE city IS NOT NULL AND x < c),
q AS (SELECT city, count(*) AS n_rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY city),
w AS (SELECT q.city, min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lw,
             max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS uw FROM v JOIN q USING (city) GROUP BY q.city),
o AS (SELECT v.city, count(*) FILTER (WHERE x < lw OR x > uw) AS n_outliers FROM v JOIN w USING (city) GROUP BY v.city)
SELECT city, n_rows, q1, median, q3, lw AS lower_whisker, uw AS upper_whisker, n_outliers
FROM q JOIN w USING (city) JOIN o USING (city)"""

UNIT_PRICE_QUANTILE_GRID_SQL = f"""WITH {_L},
u AS (SELECT city, carpet_area, {_UP} AS x FROM l),
cut AS (SELECT quantile_cont(x, 0.95) AS c FROM u WHERE x IS NOT NULL),
v AS (SELECT city, carpet_area, x FROM u, cut WHERE city IS NOT NULL AND x < c),
e AS (SELECT quantile_cont(carpet_area, 0.25) AS e1, quantile_cont(carpet_area, 0.5) AS e2,
             quantile_cont(carpet_area, 0.75) AS e3 FROM v)
SELECT city, (1 + (carpet_area > e1)::INT + (carpet_area > e2)::INT + (carpet_area > e3)::INT) AS area_quartile,
       count(*) AS n_rows, quantile_cont(x, 0.5) AS median_unit_price
FROM v, e GROUP BY 1, 2"""

RATIO_OF_MEANS_BY_CITY_SQL = f"""WITH {_L}
SELECT city, avg(price) AS mean_price, avg(carpet_area) AS mean_area,
       CASE WHEN avg(carpet_area) <> 0 THEN avg(price) / avg(carpet_area) END AS price_per_area
FROM l WHERE city IS NOT NULL AND price IS NOT NULL AND carpet_area IS NOT NULL GROUP BY city"""

COMMERCIAL_MIX_BY_CITY_SQL = f"""WITH {_L},
k AS (SELECT city, CASE WHEN coalesce(upper({_T.format(c='commercial')}) = 'Y' OR {_NUM.format(c='commercial')} > 0, false)
                   THEN 'commercial' ELSE 'residential' END AS kind
      FROM l WHERE city IS NOT NULL AND price IS NOT NULL),
c AS (SELECT city, kind, count(*) AS n FROM k GROUP BY 1, 2),
g AS (SELECT DISTINCT city FROM k), kinds(kind) AS (VALUES ('commercial'), ('residential'))
SELECT g.city, kinds.kind, coalesce(c.n, 0) AS n_rows,
       100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.city) AS pct
FROM g CROSS JOIN kinds LEFT JOIN c ON c.city = g.city AND c.kind = kinds.kind"""

_AMENITY_ROWS = f"""{_L},
a AS (SELECT city, price, {_UP} AS unit_price, {_AMEN} FROM l WHERE city IS NOT NULL AND price IS NOT NULL)"""

AMENITY_UPLIFT_SQL = f"""WITH {_AMENITY_ROWS},
long AS (""" + "\nUNION ALL\n".join(
    f"SELECT city, '{a}' AS amenity, '{m}' AS measure, {a} AS flag, {m} AS value FROM a WHERE {m} IS NOT NULL"
    for a in AMENITIES for m in ("price", "unit_price")) + """),
g AS (SELECT city, amenity, measure, count(*) FILTER (WHERE flag = 1) AS n_with,
             count(*) FILTER (WHERE flag = 0) AS n_without,
             quantile_cont(value, 0.5) FILTER (WHERE flag = 1) AS median_with,
             quantile_cont(value, 0.5) FILTER (WHERE flag = 0) AS median_without
      FROM long GROUP BY 1, 2, 3)
SELECT *, (median_with - median_without) / median_without * 100 AS uplift_pct
FROM g WHERE n_with > 0 AND n_without > 0 AND median_without > 0"""

AMENITY_BUNDLE_UPLIFT_SQL = f"""WITH {_AMENITY_ROWS},
long AS (""" + "\nUNION ALL\n".join(
    f"SELECT city, '{name}' AS bundle, ({' + '.join(flags)}) >= {len(flags) // 2} AS high, price FROM a"
    for name, flags in BUNDLES.items()) + """),
g AS (SELECT city, bundle, count(*) FILTER (WHERE high) AS n_high, count(*) FILTER (WHERE NOT high) AS n_low,
             quantile_cont(price, 0.5) FILTER (WHERE high) AS median_high,
             quantile_cont(price, 0.5) FILTER (WHERE NOT high) AS median_low FROM long GROUP BY 1, 2)
SELECT *, (median_high - median_low) / median_low * 100 AS uplift_pct
FROM g WHERE n_high > 0 AND n_low > 0 AND median_low > 0"""

AMENITY_THRESHOLD_LADDER_SQL = f"""WITH {_AMENITY_ROWS},
t AS (SELECT city, price, ({' + '.join(AMENITIES)}) AS total FROM a),
long AS (SELECT city, '0' AS cohort, price FROM t WHERE total = 0
         UNION ALL SELECT city, '3+', price FROM t WHERE total >= 3
         UNION ALL SELECT city, '5+', price FROM t WHERE total >= 5
         UNION ALL SELECT city, '7+', price FROM t WHERE total >= 7
         UNION ALL SELECT city, '10+', price FROM t WHERE total >= 10)
SELECT city, cohort, count(*) AS n_rows, quantile_cont(price, 0.5) AS median_price
FROM long GROUP BY 1, 2 HAVING count(*) > 10"""

AMENITY_PRICE_CORRELATION_SQL = f"""WITH {_AMENITY_ROWS},
long AS (""" + "\nUNION ALL\n".join(f"SELECT city, '{a}' AS amenity, {a}::DOUBLE AS f, price FROM a" for a in AMENITIES) + """),
g AS (SELECT city, amenity, count(*) AS n_rows, covar_pop(f, price) AS cv, stddev_pop(f) AS sf, stddev_pop(price) AS sp
      FROM long GROUP BY 1, 2)
SELECT city, amenity, n_rows, greatest(-1.0, least(1.0, cv / (sf * sp))) AS correlation
FROM g WHERE n_rows >= 2 AND sf > 0 AND sp > 0"""

POSSESSION_PRICE_GAP_SQL = f"""WITH {_L},
g AS (SELECT city, avg(price) FILTER (WHERE possession_status = 'Ready to Move') AS mean_ready,
             avg(price) FILTER (WHERE possession_status = 'Under Construction') AS mean_under_construction
      FROM l WHERE city IS NOT NULL AND price IS NOT NULL GROUP BY city)
SELECT city, mean_ready, mean_under_construction, mean_ready - mean_under_construction AS abs_diff,
       CASE WHEN mean_under_construction > 0
            THEN (mean_ready - mean_under_construction) / mean_under_construction * 100 END AS pct_diff
FROM g WHERE mean_ready IS NOT NULL AND mean_under_construction IS NOT NULL"""

_YEAR = """(CASE WHEN length(regexp_extract({c}, '[A-Za-z]{{3}}\\s*''?([0-9]+)', 1)) = 4
      THEN CAST(regexp_extract({c}, '[A-Za-z]{{3}}\\s*''?([0-9]+)', 1) AS INT)
      WHEN length(regexp_extract({c}, '[A-Za-z]{{3}}\\s*''?([0-9]+)', 1)) = 2
      THEN CAST(regexp_extract({c}, '[A-Za-z]{{3}}\\s*''?([0-9]+)', 1) AS INT)
           + CASE WHEN CAST(regexp_extract({c}, '[A-Za-z]{{3}}\\s*''?([0-9]+)', 1) AS INT) <= 30 THEN 2000 ELSE 1900 END
 END)"""

AVAILABILITY_YEAR_PARSE_SQL = f"""
SELECT availability_starts_from, {_YEAR.format(c='availability_starts_from')}::INT AS year, count(*) AS n_rows
FROM listings WHERE availability_starts_from IS NOT NULL GROUP BY 1"""

AVAILABILITY_YEAR_PRICES_SQL = f"""WITH {_L},
y AS (SELECT city, price, {_YEAR.format(c='availability_starts_from')}::INT AS year FROM l)
SELECT city, year, count(*) AS n_rows, avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price,
       min(price) AS min_price, max(price) AS max_price
FROM y WHERE city IS NOT NULL AND price IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2"""

VALUE_ROWS_SQL = f"""{_L},
v0 AS (SELECT *, {_UP} AS unit_price FROM l WHERE city IS NOT NULL AND price IS NOT NULL),
v AS (SELECT *, carpet_area / price * 1000000 AS value_score FROM v0
      WHERE carpet_area > 100 AND carpet_area < 10000 AND unit_price > 1000 AND unit_price < 50000)"""

VALUE_FOR_MONEY_RANKING_SQL = f"""WITH {VALUE_ROWS_SQL},
g AS (SELECT city, count(*) AS n_rows, quantile_cont(value_score, 0.5) AS median_value_score,
             avg(value_score) AS mean_value_score, quantile_cont(unit_price, 0.5) AS median_unit_price
      FROM v GROUP BY city)
SELECT city, (row_number() OVER (ORDER BY median_value_score DESC, city))::INT AS rank, n_rows,
       median_value_score, mean_value_score, median_unit_price FROM g"""

TOP_VALUE_LISTINGS_SQL = f"""WITH {VALUE_ROWS_SQL},
d AS (SELECT DISTINCT listing_id, city, price, carpet_area, value_score FROM v)
SELECT (row_number() OVER (ORDER BY value_score DESC, listing_id))::INT AS rank, listing_id, city, price,
       carpet_area, value_score FROM d ORDER BY value_score DESC, listing_id LIMIT 10"""

BEST_BEDROOM_PER_CITY_SQL = f"""WITH {VALUE_ROWS_SQL},
s AS (SELECT city, count(*) AS n_rows FROM v GROUP BY city ORDER BY n_rows DESC, city LIMIT 5),
t AS (SELECT * FROM s WHERE n_rows > 10),
m AS (SELECT city, bedroom, quantile_cont(value_score, 0.5) AS med FROM v
      WHERE bedroom IS NOT NULL AND city IN (SELECT city FROM t) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY med DESC, bedroom) AS rn FROM m)
SELECT t.city, t.n_rows, r.bedroom, r.med AS median_value_score FROM t LEFT JOIN r ON r.city = t.city AND r.rn = 1"""

_VARS = ["price", "carpet_area", "covered_area", "bedroom"]
LISTING_CORRELATION_MATRIX_SQL = f"WITH {_L}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS x, '{b}' AS y, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_rows,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
        AND stddev_pop(CASE WHEN {b} IS NOT NULL THEN {a}::DOUBLE END) > 0
        AND stddev_pop(CASE WHEN {a} IS NOT NULL THEN {b}::DOUBLE END) > 0
       THEN greatest(-1.0, least(1.0, covar_pop({a}::DOUBLE, {b}::DOUBLE) /
            (stddev_pop(CASE WHEN {b} IS NOT NULL THEN {a}::DOUBLE END) *
             stddev_pop(CASE WHEN {a} IS NOT NULL THEN {b}::DOUBLE END)))) END AS correlation FROM l"""
    for a in _VARS for b in _VARS)

LISTING_PRICE_EXTREMES_SQL = """
(SELECT 'max' AS extreme, listing_id, city, price FROM listings WHERE price > 0 AND NOT isnan(price)
 ORDER BY price DESC, listing_id LIMIT 1)
UNION ALL
(SELECT 'min', listing_id, city, price FROM listings WHERE price > 0 AND NOT isnan(price)
 ORDER BY price, listing_id LIMIT 1)"""

PROPERTY_TYPE_VALUE_COUNTS_SQL = """
SELECT property_type, count(*) AS n_rows, 100.0 * count(*) / (SELECT count(*) FROM listings) AS pct
FROM listings WHERE property_type IS NOT NULL GROUP BY 1 ORDER BY n_rows DESC, property_type"""

PRIME_LOCATION_FLAGS_SQL = """WITH g(city, place) AS (VALUES {values}),
d AS (SELECT DISTINCT listing_id, city, area_name, lower(regexp_replace(area_name, '^\\s+|\\s+$', '', 'g')) AS p
      FROM listings)
SELECT listing_id, city, area_name,
       coalesce(p <> '' AND city IN (SELECT city FROM g) AND (
         EXISTS (SELECT 1 FROM g WHERE g.city = d.city AND (contains(p, lower(g.place)) OR contains(lower(g.place), p)))
         OR {keywords}), false) AS is_prime
FROM d""".format(
    values=", ".join("('{}', '{}')".format(c, p.replace("'", "''")) for c, p in DEFAULT_GAZETTEER),
    keywords=" OR ".join(f"contains(p, '{k}')" for k in PRIME_KEYWORDS))
