"""Weighted census survey: cleaning, weighted distributions and capital reports.

Each row of ``census`` stands for ``fnlwgt`` people.  The cleaning job deletes
rows step by step (missing, unparseable or outlying education, weight, age
and hours); the weighted reports run on its surviving rows.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.binning import age_group, hours_group
from quarry.functions.text import is_missing_text, parse_decimal, strip_ws
from quarry.operators import cleaning as cl
from quarry.operators import stats as st
from quarry.operators import weighted as wt
from quarry.operators.sketches import read_profile, refresh_sketches
from quarry.session import input_job_folder
from quarry.sources.tables import SCHEMAS, read_table, table_path

CENSUS_COLUMNS = ["respondent_id", "age", "workclass", "fnlwgt", "education", "education_num",
                  "marital_status", "occupation", "sex", "capital_gain", "capital_loss", "hours_per_week"]

# Sixteen education levels rolled up into seven groups.
EDUCATION_HIERARCHY = [
    ("Elementary Education (until class 8th)", ["Preschool", "1st-4th", "5th-6th", "7th-8th"]),
    ("Secondary Education (class 9th-10th)", ["9th", "10th", "HS-grad"]),
    ("Senior Secondary Education (class 11th-12th)", ["11th", "12th"]),
    ("Associate degree", ["Assoc-acdm", "Assoc-voc"]),
    ("Some college", ["Some-college"]),
    ("Graduation", ["Bachelors"]),
    ("Post-graduation", ["Masters", "Doctorate", "Prof-school"]),
]


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census")


def clean_census_steps(census: DataFrame, factor: float = 5.0,
                       count_steps: bool = True) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Delete rows with missing, unparseable or outlying values, in order.

    Steps: education missing; fnlwgt missing; fnlwgt outlier; age missing;
    age not a number; age outlier; hours missing; hours outlier; fnlwgt
    outlier again.  Each outlier step takes fences over the rows left by the
    previous step.  Returns the surviving rows (age parsed to a number) and
    the rows removed by each step (counted only with ``count_steps``).
    """
    base = census.withColumn("_age_num", parse_decimal("age"))
    # fences are computed on a persisted parse; the returned rows are the
    # source filtered by literal conditions, so nothing stays cached
    df = base.persist(StorageLevel.MEMORY_AND_DISK)
    report: list[tuple[str, int]] = []
    keeps = []
    n_prev = df.count() if count_steps else 0

    def step(name: str, keep, frame: DataFrame) -> DataFrame:
        nonlocal n_prev
        keeps.append(keep)
        out = frame.where(keep)
        if not count_steps:
            return out
        n = out.count()
        report.append((name, n_prev - n))
        n_prev = n
        return out

    def fence_keep(frame: DataFrame, col: str):
        f = cl.iqr_fences(frame, col, factor)
        if f is None:
            return F.lit(True)
        c = F.col(col)
        return c.isNull() | ~((c < F.lit(f[0])) | (c > F.lit(f[1])))

    df = step("education_missing", ~is_missing_text("education"), df)
    df = step("fnlwgt_missing", F.col("fnlwgt").isNotNull(), df)
    df = step("fnlwgt_outlier", fence_keep(df, "fnlwgt"), df)
    df = step("age_missing", ~is_missing_text("age"), df)
    df = step("age_not_number", F.col("_age_num").isNotNull(), df)
    df = step("age_outlier", fence_keep(df, "_age_num"), df)
    df = step("hours_missing", F.col("hours_per_week").isNotNull() & ~F.isnan("hours_per_week"), df)
    df = step("hours_outlier", fence_keep(df, "hours_per_week"), df)
    step("fnlwgt_outlier_again", fence_keep(df, "fnlwgt"), df)
    kept = base
    for keep in keeps:
        kept = kept.where(keep)
    out = kept.select(*[F.col("_age_num").alias("age") if c == "age" else F.col(c) for c in CENSUS_COLUMNS])
    base.unpersist()
    return out, report


def census_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows that survive all cleaning steps; how many each step removed is written to ``removed_rows``."""
    clean, removed = clean_census_steps(read_census(spark, data_dir))
    out = input_job_folder(spark, "census_clean", data_dir, out_dir)
    (spark.createDataFrame([(i, *step) for i, step in enumerate(removed, 1)], "position int, step string, n_rows bigint")
     .coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "removed_rows")))
    return clean


def census_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.profile_columns(read_census(spark, data_dir))


def approx_census_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.profile_columns(read_census(spark, data_dir), approx=True)


def census_profile_from_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts, distinct values and quartiles of every census column, from sketches that only new files are added to."""
    folder = input_job_folder(spark, "census_sketches", data_dir, out_dir)
    return read_profile(refresh_sketches(spark, table_path(data_dir, "census"), SCHEMAS["census"], folder))


def _one_per_respondent(df: DataFrame) -> DataFrame:
    # rows equal in respondent_id are exact copies
    return df.dropDuplicates(["respondent_id"])


def census_missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _one_per_respondent(read_census(spark, data_dir))
    flags = {
        "age_missing": is_missing_text("age"),
        "workclass_missing": is_missing_text("workclass"),
        "occupation_missing": is_missing_text("occupation"),
        "education_missing": is_missing_text("education"),
        "hours_missing": F.col("hours_per_week").isNull() | F.isnan("hours_per_week"),
    }
    out = c.select("respondent_id", *[v.alias(k) for k, v in flags.items()])
    any_missing = F.lit(False)
    for k in flags:
        any_missing = any_missing | F.col(k)
    return out.withColumn("any_missing", any_missing)


def census_type_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _one_per_respondent(read_census(spark, data_dir))
    age_num = parse_decimal("age")
    return c.select("respondent_id", age_num.alias("age_num"),
                    (F.col("age").isNotNull() & age_num.isNull()).alias("age_bad"),
                    F.when(~F.isnan("hours_per_week"), F.col("hours_per_week")).alias("hours_per_week"))


def census_outliers_iqr(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    c = read_census(spark, data_dir).select("respondent_id", "hours_per_week")
    fences = cl.iqr_fences(c, "hours_per_week", factor)
    if fences is None:
        return c.limit(0).select("respondent_id", "hours_per_week",
                                 F.lit(None).cast("double").alias("lower_fence"),
                                 F.lit(None).cast("double").alias("upper_fence"))
    flagged = cl.outliers_iqr(c, "hours_per_week", factor, fences=fences)
    return (_one_per_respondent(flagged.where("is_outlier"))
            .select("respondent_id", "hours_per_week",
                    F.lit(fences[0]).alias("lower_fence"), F.lit(fences[1]).alias("upper_fence")))


def census_outliers_zscore(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    c = read_census(spark, data_dir).select("respondent_id", "capital_gain")
    flagged = cl.outliers_zscore(c, "capital_gain", threshold)
    return _one_per_respondent(flagged.where("is_outlier")).select("respondent_id", "capital_gain", "z")


def census_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.duplicate_groups(read_census(spark, data_dir)).select("respondent_id", "n_copies")


def census_hours_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_census(spark, data_dir).select("respondent_id", "hours_per_week")
    filled = cl.impute_median(c, "hours_per_week")
    return _one_per_respondent(filled).select("respondent_id", "hours_per_week", "imputed")


def census_age_impute_mean(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    c = read_census(spark, data_dir).select("respondent_id", parse_decimal("age").alias("age"))
    flagged = cl.outliers_iqr(c, "age", factor).withColumn(
        "_flag", F.col("age").isNull() | F.col("is_outlier"))
    filled = cl.impute_mean(flagged, "age", flag="_flag")
    return _one_per_respondent(filled).select("respondent_id", "age", "imputed")


# --- weighted reports -----------------------------------------------------------

def _education_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "census", ["education", "fnlwgt"])
    return c.where(~is_missing_text("education")).select(strip_ws("education").alias("education"), "fnlwgt")


def education_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return wt.weighted_frequency(_education_levels(spark, data_dir), ["education"], "fnlwgt")


def education_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    mapping = [(g, lvl) for g, levels in EDUCATION_HIERARCHY for lvl in levels]
    return wt.hierarchy_rollup(_education_levels(spark, data_dir), "education", mapping, "fnlwgt",
                               group_col="education_group", level_col="level")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_census_steps(read_census(spark, data_dir), count_steps=False)[0]


def _measures_long(clean: DataFrame) -> DataFrame:
    return clean.select("fnlwgt", F.col("age").cast("double").alias("age"),
                        F.col("hours_per_week").cast("double").alias("hours_per_week")) \
        .unpivot(["fnlwgt"], ["age", "hours_per_week"], "measure", "value")


def age_hours_weighted_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _measures_long(_clean(spark, data_dir))
    agg = long.groupBy("measure", "value").agg(F.sum("fnlwgt").alias("weight_sum"))
    return wt.with_share(agg, "weight_sum", "share", by=["measure"])


def weighted_age_hours_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _measures_long(_clean(spark, data_dir))
    means = long.groupBy("measure").agg(wt.weighted_mean("value", "fnlwgt").alias("weighted_mean"))
    mm = wt.weighted_median_mode(long, "value", "fnlwgt", by=["measure"])
    return means.join(mm, "measure").select(
        "measure", "weighted_mean", F.col("weighted_median").cast("double"), F.col("weighted_mode").cast("double"))


def _banded(clean: DataFrame) -> DataFrame:
    return clean.withColumns({"age_group": age_group("age"), "hours_group": hours_group("hours_per_week")})


def age_hours_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _banded(_clean(spark, data_dir))
    return b.groupBy("age_group", "hours_group").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("fnlwgt").alias("weight_sum"),
        F.avg("fnlwgt").alias("mean_weight"))


def capital_activity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    gain = F.coalesce(F.col("capital_gain") > 0, F.lit(False))
    loss = F.coalesce(F.col("capital_loss") > 0, F.lit(False))
    return wt.weighted_share(c, {"gain": gain, "loss": loss, "none": ~gain & ~loss}, "fnlwgt")


def net_capital_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _net_capital(_clean(spark, data_dir))


def _net_capital(clean: DataFrame) -> DataFrame:
    b = _banded(clean.where(F.col("capital_gain").isNotNull()))
    net = F.col("capital_gain").cast("double") - F.col("capital_loss").cast("double")
    active = F.when((F.col("capital_gain") > 0) | (F.col("capital_loss") > 0), 1.0).otherwise(0.0)
    return b.groupBy("age_group", "hours_group").agg(
        wt.weighted_mean(net, "fnlwgt").alias("avg_net_capital"),
        wt.weighted_mean(active, "fnlwgt").alias("prop_capital_activity"))


def capital_gain_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return st.histogram(_clean(spark, data_dir), "capital_gain", bins)


def capital_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _capital_box(_clean(spark, data_dir))


def _capital_box(clean: DataFrame) -> DataFrame:
    return st.box_stats(clean.withColumn("capital_gain", F.col("capital_gain").cast("double")), "capital_gain", by=["sex"])


def census_weighted_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The survey job: clean once, write every weighted result set.

    The cleaned rows are written once and each report reads them back, so the
    cleaning steps run a single time.  Returns one row per written result set
    (and per cleaning step) with its row count.
    """
    out = input_job_folder(spark, "census_report", data_dir, out_dir)
    clean, steps = clean_census_steps(read_census(spark, data_dir))
    clean_path = os.path.join(out, "census_clean")
    clean.write.mode("overwrite").parquet(clean_path)
    cleaned = spark.read.parquet(clean_path)
    long = _measures_long(cleaned)
    banded = _banded(cleaned)
    gain = F.coalesce(F.col("capital_gain") > 0, F.lit(False))
    loss = F.coalesce(F.col("capital_loss") > 0, F.lit(False))
    reports = {
        "education_distribution": education_distribution(spark, data_dir),
        "education_hierarchy_rollup": education_hierarchy_rollup(spark, data_dir),
        "age_hours_weighted_frequency": wt.with_share(
            long.groupBy("measure", "value").agg(F.sum("fnlwgt").alias("weight_sum")),
            "weight_sum", "share", by=["measure"]),
        "weighted_age_hours_stats": long.groupBy("measure").agg(
            wt.weighted_mean("value", "fnlwgt").alias("weighted_mean"))
        .join(wt.weighted_median_mode(long, "value", "fnlwgt", by=["measure"]), "measure"),
        "age_hours_band_matrix": banded.groupBy("age_group", "hours_group").agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("fnlwgt").alias("weight_sum"),
            F.avg("fnlwgt").alias("mean_weight")),
        "capital_activity_shares": wt.weighted_share(
            cleaned, {"gain": gain, "loss": loss, "none": ~gain & ~loss}, "fnlwgt"),
        "capital_gain_histogram": st.histogram(cleaned, "capital_gain", 50),
        "net_capital_by_band": _net_capital(cleaned),
        "capital_box_stats": _capital_box(cleaned),
    }
    rows = [(f"clean_step:{name}", removed) for name, removed in steps]
    for name, df in reports.items():
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "result string, n_rows bigint")


# --- independent SQL statements --------------------------------------------------

_MISSING_SQL = ("({c} IS NULL OR regexp_matches({c}, '^\\s*$') OR lower({c}) IN "
                "('?', 'na', 'n/a', 'none', 'null', 'nan', 'missing', '-', 'undefined'))")
_TRIM_SQL = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_NUM_SQL = ("CASE WHEN regexp_matches(" + _TRIM_SQL + ", '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
            "THEN CAST(" + _TRIM_SQL + " AS DOUBLE) END")


def _fence_step(src: str, dst: str, col: str) -> str:
    return f"""{dst} AS (
  SELECT s.* FROM {src} s, (SELECT quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.75) AS q3 FROM {src}) q
  WHERE s.{col} IS NULL OR q.q1 IS NULL OR NOT (s.{col} < q.q1 - 5 * (q.q3 - q.q1) OR s.{col} > q.q3 + 5 * (q.q3 - q.q1)))"""


CENSUS_CLEAN_CTE = f"""
WITH s0 AS (SELECT *, {_NUM_SQL.format(c='age')} AS age_num FROM census),
s1 AS (SELECT * FROM s0 WHERE NOT {_MISSING_SQL.format(c='education')}),
s2 AS (SELECT * FROM s1 WHERE fnlwgt IS NOT NULL),
{_fence_step('s2', 's3', 'fnlwgt')},
s4 AS (SELECT * FROM s3 WHERE NOT {_MISSING_SQL.format(c='age')}),
s5 AS (SELECT * FROM s4 WHERE age_num IS NOT NULL),
{_fence_step('s5', 's6', 'age_num')},
s7 AS (SELECT * FROM s6 WHERE hours_per_week IS NOT NULL AND NOT isnan(hours_per_week)),
{_fence_step('s7', 's8', 'hours_per_week')},
{_fence_step('s8', 's9', 'fnlwgt')},
clean AS (SELECT respondent_id, age_num AS age, workclass, fnlwgt, education, education_num, marital_status,
                 occupation, sex, capital_gain, capital_loss, hours_per_week FROM s9)
"""

CENSUS_CLEAN_SQL = CENSUS_CLEAN_CTE + "SELECT * FROM clean"

EDUCATION_DISTRIBUTION_SQL = f"""
WITH lv AS (SELECT {_TRIM_SQL.format(c='education')} AS education, fnlwgt FROM census
            WHERE NOT {_MISSING_SQL.format(c='education')}),
g AS (SELECT education, sum(fnlwgt)::BIGINT AS weight_sum FROM lv GROUP BY 1)
SELECT education, weight_sum, weight_sum / (SELECT sum(weight_sum) FROM g)::DOUBLE AS share FROM g
"""

EDUCATION_HIERARCHY_ROLLUP_SQL = f"""
WITH lv AS (SELECT {_TRIM_SQL.format(c='education')} AS level, fnlwgt FROM census
            WHERE NOT {_MISSING_SQL.format(c='education')}),
m(education_group, level) AS (VALUES {", ".join(f"('{g}', '{lvl}')" for g, ls in EDUCATION_HIERARCHY for lvl in ls)}),
per AS (SELECT m.education_group, m.level, coalesce(sum(lv.fnlwgt), 0)::BIGINT AS weight_sum
        FROM m LEFT JOIN lv ON m.level = lv.level GROUP BY 1, 2)
SELECT education_group, level, weight_sum FROM per
UNION ALL SELECT education_group, NULL, sum(weight_sum)::BIGINT FROM per GROUP BY 1
"""

AGE_HOURS_WEIGHTED_FREQUENCY_SQL = CENSUS_CLEAN_CTE + """
, long AS (SELECT 'age' AS measure, age AS value, fnlwgt FROM clean
           UNION ALL SELECT 'hours_per_week', hours_per_week, fnlwgt FROM clean),
g AS (SELECT measure, value, sum(fnlwgt)::BIGINT AS weight_sum FROM long GROUP BY 1, 2)
SELECT measure, value, weight_sum, weight_sum / sum(weight_sum) OVER (PARTITION BY measure)::DOUBLE AS share FROM g
"""

WEIGHTED_AGE_HOURS_STATS_SQL = CENSUS_CLEAN_CTE + """
, long AS (SELECT 'age' AS measure, age AS value, fnlwgt FROM clean
           UNION ALL SELECT 'hours_per_week', hours_per_week, fnlwgt FROM clean),
pv AS (SELECT measure, value, sum(fnlwgt) AS w FROM long GROUP BY 1, 2),
cum AS (SELECT *, sum(w) OVER (PARTITION BY measure ORDER BY value ROWS UNBOUNDED PRECEDING) AS c,
               sum(w) OVER (PARTITION BY measure) AS tot FROM pv)
SELECT measure,
       (SELECT sum(value * fnlwgt) / sum(fnlwgt) FROM long l WHERE l.measure = cum.measure) AS weighted_mean,
       min(CASE WHEN c * 2 >= tot THEN value END) AS weighted_median,
       arg_max(value, (w, -value)) AS weighted_mode
FROM cum GROUP BY measure
"""

_BANDS_SQL = """CASE WHEN age < 18 THEN 'Child' WHEN age < 30 THEN 'Youth' WHEN age < 50 THEN 'Adult' ELSE 'Senior' END AS age_group,
  CASE WHEN hours_per_week < 20 THEN 'Part-time' WHEN hours_per_week <= 40 THEN 'Full-time' ELSE 'Over-time' END AS hours_group"""

AGE_HOURS_BAND_MATRIX_SQL = CENSUS_CLEAN_CTE + f"""
SELECT age_group, hours_group, count(*) AS n_rows, sum(fnlwgt)::BIGINT AS weight_sum, avg(fnlwgt) AS mean_weight
FROM (SELECT *, {_BANDS_SQL} FROM clean) t GROUP BY 1, 2
"""

CAPITAL_ACTIVITY_SHARES_SQL = CENSUS_CLEAN_CTE + """
, f AS (SELECT fnlwgt, coalesce(capital_gain > 0, false) AS g, coalesce(capital_loss > 0, false) AS l FROM clean)
SELECT 'gain' AS category, sum(CASE WHEN g THEN fnlwgt ELSE 0 END)::BIGINT AS weight_sum,
       100.0 * sum(CASE WHEN g THEN fnlwgt ELSE 0 END) / sum(fnlwgt) AS pct FROM f
UNION ALL SELECT 'loss', sum(CASE WHEN l THEN fnlwgt ELSE 0 END)::BIGINT,
       100.0 * sum(CASE WHEN l THEN fnlwgt ELSE 0 END) / sum(fnlwgt) FROM f
UNION ALL SELECT 'none', sum(CASE WHEN NOT g AND NOT l THEN fnlwgt ELSE 0 END)::BIGINT,
       100.0 * sum(CASE WHEN NOT g AND NOT l THEN fnlwgt ELSE 0 END) / sum(fnlwgt) FROM f
"""

NET_CAPITAL_BY_BAND_SQL = CENSUS_CLEAN_CTE + f"""
SELECT age_group, hours_group,
       sum(fnlwgt::DOUBLE * (capital_gain - capital_loss)) / sum(fnlwgt) AS avg_net_capital,
       sum(fnlwgt::DOUBLE * CASE WHEN capital_gain > 0 OR capital_loss > 0 THEN 1 ELSE 0 END) / sum(fnlwgt)
         AS prop_capital_activity
FROM (SELECT *, {_BANDS_SQL} FROM clean WHERE capital_gain IS NOT NULL) t GROUP BY 1, 2
"""

CAPITAL_GAIN_HISTOGRAM_SQL = CENSUS_CLEAN_CTE + """
, v AS (SELECT capital_gain::DOUBLE AS x FROM clean WHERE capital_gain IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / ((hi - lo) / 50)), 49) END::INT AS bin,
             count(*) AS n FROM v, b GROUP BY 1)
SELECT r.bin::INT AS bin, lo + r.bin * ((hi - lo) / 50) AS lower, lo + (r.bin + 1) * ((hi - lo) / 50) AS upper,
       coalesce(c.n, 0) AS n_rows
FROM (SELECT range AS bin FROM range(50)) r CROSS JOIN b LEFT JOIN c ON c.bin = r.bin WHERE b.lo IS NOT NULL
"""

CAPITAL_BOX_STATS_SQL = CENSUS_CLEAN_CTE + """
, v AS (SELECT sex, capital_gain::DOUBLE AS x FROM clean WHERE capital_gain IS NOT NULL),
q AS (SELECT sex, count(*) AS n_rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY sex),
w AS (SELECT q.sex, min(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lw,
             max(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS uw FROM v JOIN q USING (sex) GROUP BY q.sex)
SELECT q.sex, n_rows, q1, median, q3, lw AS lower_whisker, uw AS upper_whisker,
       (SELECT count(*) FROM v WHERE v.sex = q.sex AND (x < lw OR x > uw)) AS n_outliers
FROM q JOIN w USING (sex)
"""

CENSUS_MISSING_FLAGS_SQL = f"""
SELECT DISTINCT respondent_id, {_MISSING_SQL.format(c='age')} AS age_missing,
  {_MISSING_SQL.format(c='workclass')} AS workclass_missing,
  {_MISSING_SQL.format(c='occupation')} AS occupation_missing,
  {_MISSING_SQL.format(c='education')} AS education_missing,
  (hours_per_week IS NULL OR isnan(hours_per_week)) AS hours_missing,
  ({_MISSING_SQL.format(c='age')} OR {_MISSING_SQL.format(c='workclass')} OR {_MISSING_SQL.format(c='occupation')}
   OR {_MISSING_SQL.format(c='education')} OR hours_per_week IS NULL OR isnan(hours_per_week)) AS any_missing
FROM census
"""

CENSUS_TYPE_COERCION_SQL = f"""
SELECT DISTINCT respondent_id, {_NUM_SQL.format(c='age')} AS age_num,
  (age IS NOT NULL AND {_NUM_SQL.format(c='age')} IS NULL) AS age_bad,
  CASE WHEN NOT isnan(hours_per_week) THEN hours_per_week END AS hours_per_week
FROM census
"""

CENSUS_OUTLIERS_IQR_SQL = """
WITH v AS (SELECT respondent_id, hours_per_week AS x FROM census WHERE hours_per_week IS NOT NULL AND NOT isnan(hours_per_week)),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT q1 - 5 * (q3 - q1) AS lo, q3 + 5 * (q3 - q1) AS hi FROM q)
SELECT DISTINCT respondent_id, x AS hours_per_week, lo AS lower_fence, hi AS upper_fence FROM v, f WHERE x < lo OR x > hi
"""

CENSUS_OUTLIERS_ZSCORE_SQL = """
WITH s AS (SELECT avg(capital_gain) AS m, stddev_pop(capital_gain) AS sd FROM census)
SELECT DISTINCT respondent_id, capital_gain, (capital_gain - m) / sd AS z
FROM census, s WHERE capital_gain IS NOT NULL AND sd > 0 AND abs((capital_gain - m) / sd) > 3.5
"""

CENSUS_DUPLICATE_FLAGS_SQL = """
SELECT respondent_id, count(*) AS n_copies FROM census
GROUP BY respondent_id, age, workclass, fnlwgt, education, education_num, marital_status, occupation, sex,
         capital_gain, capital_loss, hours_per_week
HAVING count(*) > 1
"""

CENSUS_HOURS_IMPUTE_MEDIAN_SQL = """
WITH m AS (SELECT quantile_cont(hours_per_week, 0.5) AS med FROM census WHERE NOT isnan(hours_per_week))
SELECT DISTINCT respondent_id,
  CASE WHEN (hours_per_week IS NULL OR isnan(hours_per_week)) AND med IS NOT NULL THEN med ELSE hours_per_week END AS hours_per_week,
  ((hours_per_week IS NULL OR isnan(hours_per_week)) AND med IS NOT NULL) AS imputed
FROM census, m
"""

CENSUS_AGE_IMPUTE_MEAN_SQL = f"""
WITH a AS (SELECT respondent_id, {_NUM_SQL.format(c='age')} AS age FROM census),
q AS (SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3, avg(age) AS m FROM a),
f AS (SELECT a.*, (age IS NULL OR age < q1 - 5 * (q3 - q1) OR age > q3 + 5 * (q3 - q1)) AS flag, m FROM a, q)
SELECT DISTINCT respondent_id, CASE WHEN flag THEN m ELSE age END AS age, flag AS imputed FROM f
"""
