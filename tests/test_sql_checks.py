"""Each report equals its plain-SQL statement, run by DuckDB on the same tables."""
import pytest

from quarry.plans import basket_study as bs
from quarry.plans import campaign_study as cm
from quarry.plans import census_survey as cs
from quarry.plans import listings_study as ls
from quarry.plans import listings_tables as lt
from quarry.plans import warehouse_reports as wr

from .conftest import duck_views
from .helpers import rows_equal

CASES = [
    (wr.star_schema_load, wr.STAR_SCHEMA_FACT_SQL), (wr.date_dimension, wr.DATE_DIMENSION_SQL),
    (wr.staff_dimension_load, wr.STAFF_DIMENSION_SQL), (wr.store_order_upsert, wr.STORE_ORDER_UPSERT_SQL),
    (wr.warehouse_key_violations, wr.WAREHOUSE_KEY_VIOLATIONS_SQL), (wr.orphan_order_lines, wr.ORPHAN_ORDER_LINES_SQL),
    (wr.order_status_by_store, wr.ORDER_STATUS_BY_STORE_SQL),
    (wr.revenue_time_rollup, wr.REVENUE_TIME_ROLLUP_SQL), (wr.best_month_per_year, wr.BEST_MONTH_PER_YEAR_SQL),
    (wr.revenue_by_category, wr.REVENUE_BY_CATEGORY_SQL),
    (wr.category_product_drilldown, wr.CATEGORY_PRODUCT_DRILLDOWN_SQL),
    (wr.cube_brand_category_year, wr.CUBE_BRAND_CATEGORY_YEAR_SQL), (wr.top_customers, wr.TOP_CUSTOMERS_SQL),
    (wr.staff_sales_by_store, wr.STAFF_SALES_BY_STORE_SQL),
    (wr.cube_category_store_year, wr.CUBE_CATEGORY_STORE_YEAR_SQL),
    (cs.census_clean, cs.CENSUS_CLEAN_SQL), (cs.census_missing_flags, cs.CENSUS_MISSING_FLAGS_SQL),
    (cs.census_type_coercion, cs.CENSUS_TYPE_COERCION_SQL), (cs.census_outliers_iqr, cs.CENSUS_OUTLIERS_IQR_SQL),
    (cs.census_outliers_zscore, cs.CENSUS_OUTLIERS_ZSCORE_SQL),
    (cs.census_duplicate_flags, cs.CENSUS_DUPLICATE_FLAGS_SQL),
    (cs.census_hours_impute_median, cs.CENSUS_HOURS_IMPUTE_MEDIAN_SQL),
    (cs.census_age_impute_mean, cs.CENSUS_AGE_IMPUTE_MEAN_SQL),
    (cs.education_distribution, cs.EDUCATION_DISTRIBUTION_SQL),
    (cs.education_hierarchy_rollup, cs.EDUCATION_HIERARCHY_ROLLUP_SQL),
    (cs.age_hours_weighted_frequency, cs.AGE_HOURS_WEIGHTED_FREQUENCY_SQL),
    (cs.weighted_age_hours_stats, cs.WEIGHTED_AGE_HOURS_STATS_SQL),
    (cs.age_hours_band_matrix, cs.AGE_HOURS_BAND_MATRIX_SQL),
    (cs.capital_activity_shares, cs.CAPITAL_ACTIVITY_SHARES_SQL),
    (cs.net_capital_by_band, cs.NET_CAPITAL_BY_BAND_SQL),
    (cs.capital_gain_histogram, cs.CAPITAL_GAIN_HISTOGRAM_SQL), (cs.capital_box_stats, cs.CAPITAL_BOX_STATS_SQL),
    (ls.price_band_summary, ls.PRICE_BAND_SUMMARY_SQL), (ls.price_band_city_mix, ls.PRICE_BAND_CITY_MIX_SQL),
    (ls.amenity_rates_by_band, ls.AMENITY_RATES_BY_BAND_SQL),
    (ls.top_developers_per_band, ls.TOP_DEVELOPERS_PER_BAND_SQL), (ls.city_price_stats, ls.CITY_PRICE_STATS_SQL),
    (ls.unit_price_box_stats, ls.UNIT_PRICE_BOX_STATS_SQL),
    (ls.unit_price_quantile_grid, ls.UNIT_PRICE_QUANTILE_GRID_SQL),
    (ls.ratio_of_means_by_city, ls.RATIO_OF_MEANS_BY_CITY_SQL),
    (ls.commercial_mix_by_city, ls.COMMERCIAL_MIX_BY_CITY_SQL), (ls.amenity_uplift, ls.AMENITY_UPLIFT_SQL),
    (ls.amenity_bundle_uplift, ls.AMENITY_BUNDLE_UPLIFT_SQL),
    (ls.amenity_threshold_ladder, ls.AMENITY_THRESHOLD_LADDER_SQL),
    (ls.amenity_price_correlation, ls.AMENITY_PRICE_CORRELATION_SQL),
    (ls.possession_price_gap, ls.POSSESSION_PRICE_GAP_SQL),
    (ls.availability_year_parse, ls.AVAILABILITY_YEAR_PARSE_SQL),
    (ls.availability_year_prices, ls.AVAILABILITY_YEAR_PRICES_SQL),
    (ls.value_for_money_ranking, ls.VALUE_FOR_MONEY_RANKING_SQL),
    (ls.top_value_listings, ls.TOP_VALUE_LISTINGS_SQL), (ls.best_bedroom_per_city, ls.BEST_BEDROOM_PER_CITY_SQL),
    (ls.listing_correlation_matrix, ls.LISTING_CORRELATION_MATRIX_SQL),
    (ls.listing_price_extremes, ls.LISTING_PRICE_EXTREMES_SQL),
    (ls.property_type_value_counts, ls.PROPERTY_TYPE_VALUE_COUNTS_SQL),
    (ls.prime_location_flags, ls.PRIME_LOCATION_FLAGS_SQL),
    (lt.listings_repair_job, lt.LISTINGS_REPAIR_SQL), (lt.possession_price_segments, lt.POSSESSION_PRICE_SEGMENTS_SQL),
    (lt.description_amenity_conflicts, lt.DESCRIPTION_AMENITY_CONFLICTS_SQL),
    (lt.city_type_prices, lt.CITY_TYPE_PRICES_SQL), (lt.value_for_money_breakdown, lt.VALUE_FOR_MONEY_BREAKDOWN_SQL),
    (cm.campaign_keyword_results, cm.CAMPAIGN_KEYWORD_RESULTS_SQL),
    (cm.attribute_induction_fine, cm.ATTRIBUTE_INDUCTION_FINE_SQL),
    (cm.attribute_induction_coarse, cm.ATTRIBUTE_INDUCTION_COARSE_SQL),
    (cm.attribute_induction_core, cm.ATTRIBUTE_INDUCTION_CORE_SQL),
    (cm.characteristic_rules, cm.CHARACTERISTIC_RULES_SQL), (cm.campaign_full_cube, cm.CAMPAIGN_FULL_CUBE_SQL),
    (cm.campaign_iceberg_cube, cm.CAMPAIGN_ICEBERG_CUBE_SQL), (cm.iceberg_size_sweep, cm.ICEBERG_SIZE_SWEEP_SQL),
    (bs.basket_build, bs.BASKET_BUILD_SQL), (bs.basket_split, bs.BASKET_SPLIT_SQL),
    (bs.basket_holdout, bs.BASKET_HOLDOUT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, small_dir, fn, sql):
    con = duck_views(small_dir)
    assert rows_equal(fn(spark, small_dir).collect(), con.execute(sql).fetchall())


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_on_odd_rows(spark, fn, sql):
    """The same checks on a copy of the tables with nulls, repeated rows and keys."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    con = duck_views(odd)
    assert rows_equal(fn(spark, odd).collect(), con.execute(sql).fetchall())
