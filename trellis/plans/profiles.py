"""Profiling jobs: the tables behind the study's charts and its missing-data audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators import profile as P
from trellis.plans.clinical import (MORTALITY_COHORT_SQL, STAY_COHORT_SQL, build_mortality_cohort,
                                    build_stay_cohort)
from trellis.plans.common import round_results, tables

CLINICAL_TABLES = ("admissions", "patients", "icustays", "diagnoses_icd")
# Descriptive columns of the mortality cohort.
COHORT_FACTORS = ["first_careunit", "admission_location", "insurance", "ethnicity", "gender", "age_band",
                  "disease"]
OUTCOME = "mortality_withinthirtydays"
NUMERIC_COHORT_COLUMNS = ["age", "los", OUTCOME]


def cohort_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every category of the cohort's descriptive columns."""
    return P.value_counts(build_mortality_cohort(spark, data_dir), COHORT_FACTORS + [OUTCOME])


def disease_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each comorbidity class in the cohort."""
    return round_results(P.proportions(build_mortality_cohort(spark, data_dir), "disease"))


def mortality_factor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(factor value given 30-day outcome) for every factor."""
    return round_results(P.conditional_shares(build_mortality_cohort(spark, data_dir), OUTCOME, COHORT_FACTORS))


def mortality_mosaic_by_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurance against 30-day death with mosaic widths and heights."""
    c = build_mortality_cohort(spark, data_dir).withColumnRenamed(OUTCOME, "outcome")
    return round_results(P.mosaic_table(c, "insurance", "outcome"))


def mortality_mosaic_by_location_within_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission location against 30-day death within each insurance group."""
    c = build_mortality_cohort(spark, data_dir).withColumnRenamed(OUTCOME, "outcome")
    return round_results(P.mosaic_table(c, "admission_location", "outcome", facet="insurance"))


def stay_length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of stay length and its square root per id group."""
    c = build_stay_cohort(spark, data_dir).where(F.col("los").isNotNull())
    both = c.select("id_group", F.explode(F.array(
        F.struct(F.lit("los").alias("measure"), F.col("los").alias("v")),
        F.struct(F.lit("sqrt_los").alias("measure"),
                 F.when(F.col("los") >= 0, F.sqrt("los")).alias("v")))).alias("_m")).select("id_group", "_m.*")
    return round_results(P.box_stats(both, "v", ["id_group", "measure"]))


def stay_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts and approximate 50th, 90th and 99th percentiles of stay length per care unit."""
    (stays,) = tables(spark, data_dir, "icustays")
    return P.approx_quantiles(stays, "los", ["first_careunit"], [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def age_histogram_by_id_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects per five-year age band (17 bands) in each id group."""
    return P.grouped_histogram(build_stay_cohort(spark, data_dir), "age", "id_group", 5, 17)


def subject_stay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of subject id (bins of 1000) against stay length (bins of one day)."""
    return P.scatter_density(build_stay_cohort(spark, data_dir), "subject_id", "los", 1000, 1.0)


def cohort_pair_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned counts for every ordered pair of the cohort's numeric columns."""
    return P.pair_histograms(build_mortality_cohort(spark, data_dir), NUMERIC_COHORT_COLUMNS, 10)


def clinical_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or empty text) per column of the clinical tables."""
    parts = [P.null_counts(t, n) for n, t in zip(CLINICAL_TABLES, tables(spark, data_dir, *CLINICAL_TABLES))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def admissions_missing_map(spark: SparkSession, data_dir: str, block: int = 1000) -> DataFrame:
    """Share of missing values per admissions column in blocks of row ids."""
    (adm,) = tables(spark, data_dir, "admissions")
    return round_results(P.missing_map(adm, "row_id", block))


def admissions_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct combinations of missing admissions columns, ranked by frequency."""
    (adm,) = tables(spark, data_dir, "admissions")
    return P.missing_patterns(adm)


def mortality_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day mortality rate of the cohort per adult age band."""
    return round_results(P.outcome_rate(build_mortality_cohort(spark, data_dir), "age_band", OUTCOME))


def mortality_by_comorbidity_and_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day mortality rate of each comorbidity class within each adult age band."""
    rates = build_mortality_cohort(spark, data_dir).groupBy("age_band", "disease").agg(
        F.count(F.lit(1)).alias("n"), F.sum(OUTCOME).cast("bigint").alias("deaths"))
    return round_results(rates.withColumn("rate", F.col("deaths") / F.col("n")))


def stay_length_quartiles_by_care_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and range of stay length per first care unit over all stays."""
    (stays,) = tables(spark, data_dir, "icustays")
    return round_results(P.exact_quartiles(stays, "los", ["first_careunit"]))


def clinical_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, rows and non-null counts of every clinical column."""
    parts = [P.table_profile(t, n) for n, t in zip(CLINICAL_TABLES, tables(spark, data_dir, *CLINICAL_TABLES))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The same results in DuckDB SQL ----------------------------------------------

_FACTOR_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS category FROM m" for c in COHORT_FACTORS + [OUTCOME])

COHORT_VALUE_COUNTS_SQL = f"""
WITH m AS ({MORTALITY_COHORT_SQL}), v AS ({_FACTOR_UNION})
SELECT column_name, category, count(*) AS n FROM v GROUP BY ALL
"""

DISEASE_PROPORTIONS_SQL = f"""
WITH m AS ({MORTALITY_COHORT_SQL}), c AS (SELECT disease, count(*) AS n FROM m WHERE disease IS NOT NULL GROUP BY disease)
SELECT disease, n, round(n / sum(n) OVER (), 6) AS share FROM c
"""

_SHARE_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS factor, {OUTCOME} AS outcome, CAST({c} AS VARCHAR) AS category FROM m" for c in COHORT_FACTORS)

MORTALITY_FACTOR_SHARES_SQL = f"""
WITH m AS ({MORTALITY_COHORT_SQL}), v AS ({_SHARE_UNION}),
c AS (SELECT factor, outcome, category, count(*) AS n FROM v GROUP BY ALL)
SELECT factor, outcome, category, n, round(n / sum(n) OVER (PARTITION BY factor, outcome), 6) AS share FROM c
"""

MORTALITY_MOSAIC_BY_INSURANCE_SQL = f"""
WITH m AS ({MORTALITY_COHORT_SQL}),
c AS (SELECT insurance, {OUTCOME} AS outcome, count(*) AS n FROM m
      WHERE insurance IS NOT NULL AND {OUTCOME} IS NOT NULL GROUP BY ALL)
SELECT insurance, outcome, n, round(sum(n) OVER (PARTITION BY insurance) / sum(n) OVER (), 6) AS width,
  round(n / sum(n) OVER (PARTITION BY insurance), 6) AS height FROM c
"""

MORTALITY_MOSAIC_BY_LOCATION_WITHIN_INSURANCE_SQL = f"""
WITH m AS ({MORTALITY_COHORT_SQL}),
c AS (SELECT insurance, admission_location, {OUTCOME} AS outcome, count(*) AS n FROM m
      WHERE insurance IS NOT NULL AND admission_location IS NOT NULL AND {OUTCOME} IS NOT NULL GROUP BY ALL)
SELECT insurance, admission_location, outcome, n,
  round(sum(n) OVER (PARTITION BY insurance, admission_location) / sum(n) OVER (PARTITION BY insurance), 6) AS width,
  round(n / sum(n) OVER (PARTITION BY insurance, admission_location), 6) AS height FROM c
"""

STAY_LENGTH_BOX_STATS_SQL = f"""
WITH s AS ({STAY_COHORT_SQL}),
v AS (SELECT id_group, 'los' AS measure, los AS v FROM s WHERE los IS NOT NULL
      UNION ALL SELECT id_group, 'sqrt_los', sqrt(los) FROM s WHERE los >= 0),
q AS (SELECT id_group, measure, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT q.id_group, q.measure, n, round(q1, 6) AS q1, round(median, 6) AS median, round(q3, 6) AS q3,
  round(min(v) FILTER (WHERE v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)), 6) AS lower_whisker,
  round(max(v) FILTER (WHERE v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)), 6) AS upper_whisker,
  count(*) FILTER (WHERE NOT v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (id_group, measure) GROUP BY q.id_group, q.measure, n, q1, median, q3
"""

AGE_HISTOGRAM_BY_ID_GROUP_SQL = f"""
WITH s AS (SELECT * FROM ({STAY_COHORT_SQL}) WHERE age IS NOT NULL),
b AS (SELECT id_group, CAST(least(greatest(ceil(age / 5), 1), 17) AS INTEGER) AS band FROM s),
g AS (SELECT DISTINCT id_group FROM s), grid AS (SELECT id_group, unnest(range(1, 18)) AS band FROM g)
SELECT grid.id_group, CAST(grid.band AS INTEGER) AS band, count(b.band) AS n
FROM grid LEFT JOIN b ON b.id_group = grid.id_group AND b.band = grid.band GROUP BY ALL
"""

SUBJECT_STAY_DENSITY_SQL = f"""
SELECT CAST(floor(subject_id / 1000) AS BIGINT) AS x_bin, CAST(floor(los / 1.0) AS BIGINT) AS y_bin, count(*) AS n
FROM ({STAY_COHORT_SQL}) WHERE los IS NOT NULL GROUP BY ALL
"""


def _bin_sql(c: str) -> str:
    lo, hi = f"(SELECT min({c}) FROM m)", f"(SELECT max({c}) FROM m)"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {hi} = {lo} THEN 1 "
            f"ELSE least(CAST(floor(10 * ({c} - {lo}) / ({hi} - {lo})) AS INTEGER) + 1, 10) END")


_PAIRS_UNION = " UNION ALL ".join(
    f"SELECT '{x}' AS col_x, '{y}' AS col_y, {_bin_sql(x)} AS x_bin, {_bin_sql(y)} AS y_bin FROM m"
    for x in NUMERIC_COHORT_COLUMNS for y in NUMERIC_COHORT_COLUMNS)

COHORT_PAIR_HISTOGRAMS_SQL = f"""
WITH m AS ({MORTALITY_COHORT_SQL}), p AS ({_PAIRS_UNION})
SELECT col_x, col_y, CAST(x_bin AS INTEGER) AS x_bin, CAST(y_bin AS INTEGER) AS y_bin, count(*) AS n
FROM p WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL GROUP BY ALL
"""

_CLINICAL_COLUMNS_SQL = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS column_position, data_type
FROM information_schema.columns WHERE table_name IN ('admissions', 'patients', 'icustays', 'diagnoses_icd')
"""


def clinical_null_counts_sql(columns: dict[str, list[tuple[str, bool]]]) -> str:
    """SQL of the null counts, given each table's columns and whether each is text."""
    parts = []
    for t, cols in columns.items():
        for c, is_text in cols:
            miss = f"{c} IS NULL OR {c} = ''" if is_text else f"{c} IS NULL"
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                         f"count(*) FILTER (WHERE {miss}) AS n_missing FROM {t}")
    return " UNION ALL ".join(parts)


# Column layout of the clinical exports, as the tables are described.
CLINICAL_COLUMNS = {
    "admissions": [("row_id", False), ("subject_id", False), ("hadm_id", False), ("admittime", True),
                   ("dischtime", True), ("deathtime", True), ("admission_type", True),
                   ("admission_location", True), ("discharge_location", True), ("insurance", True),
                   ("language", True), ("religion", True), ("marital_status", True), ("ethnicity", True),
                   ("edregtime", True), ("edouttime", True), ("diagnosis", True),
                   ("hospital_expire_flag", False)],
    "patients": [("subject_id", False), ("gender", True), ("dob", True), ("dod", True), ("dod_hosp", True),
                 ("dod_ssn", True), ("expire_flag", False)],
    "icustays": [("row_id", False), ("subject_id", False), ("hadm_id", False), ("icustay_id", False),
                 ("dbsource", True), ("first_careunit", True), ("last_careunit", True),
                 ("first_wardid", False), ("last_wardid", False), ("intime", True), ("outtime", True),
                 ("los", False)],
    "diagnoses_icd": [("row_id", False), ("subject_id", False), ("hadm_id", False), ("seq_num", False),
                      ("icd9_code", True)],
}

CLINICAL_NULL_COUNTS_SQL = clinical_null_counts_sql(CLINICAL_COLUMNS)

CLINICAL_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS column_position, "
    f"'{'categorical' if is_text else 'numeric'}' AS kind, count(*) AS n_rows, count({c}) AS n_non_null FROM {t}"
    for t, cols in CLINICAL_COLUMNS.items() for i, (c, is_text) in enumerate(cols))

_ADM = CLINICAL_COLUMNS["admissions"]
_MISS = {c: (f"({c} IS NULL OR {c} = '')" if is_text else f"({c} IS NULL)") for c, is_text in _ADM}

ADMISSIONS_MISSING_MAP_SQL = " UNION ALL ".join(
    f"SELECT CAST(floor(row_id / 1000) AS BIGINT) AS block_id, '{c}' AS column_name, "
    f"round(avg(CASE WHEN {_MISS[c]} THEN 1.0 ELSE 0.0 END), 6) AS share FROM admissions GROUP BY 1"
    for c, _ in _ADM if c != "row_id")

_TOTALS = " UNION ALL ".join(
    f"SELECT '{c}' AS c, {i} AS pos, count(*) FILTER (WHERE {_MISS[c]}) AS k FROM admissions"
    for i, (c, _) in enumerate(_ADM))

ADMISSIONS_MISSING_PATTERNS_SQL = f"""
WITH t AS ({_TOTALS}),
o AS (SELECT c, row_number() OVER (ORDER BY k DESC, pos) AS r FROM t),
flags AS (SELECT a.row_id AS rid, o.c, o.r FROM admissions a, o WHERE
  CASE o.c {" ".join(f"WHEN '{c}' THEN {_MISS[c]}" for c, _ in _ADM)} END),
p AS (SELECT rid, string_agg(c, ',' ORDER BY r) AS pattern, count(*) AS k FROM flags GROUP BY rid),
all_rows AS (SELECT coalesce(p.pattern, '') AS pattern, coalesce(p.k, 0) AS k
             FROM admissions a LEFT JOIN p ON p.rid = a.row_id),
c AS (SELECT pattern, k, count(*) AS n FROM all_rows GROUP BY ALL)
SELECT pattern, n, CAST(row_number() OVER (ORDER BY n DESC, pattern COLLATE "binary") AS INTEGER) AS pattern_rank,
  CAST(k AS INTEGER) AS n_missing_columns FROM c
"""

MORTALITY_RATE_BY_AGE_BAND_SQL = f"""
SELECT age_band, count(*) AS n, CAST(sum({OUTCOME}) AS BIGINT) AS n_events,
  round(sum({OUTCOME}) / count(*), 6) AS rate
FROM ({MORTALITY_COHORT_SQL}) GROUP BY age_band
"""

MORTALITY_BY_COMORBIDITY_AND_AGE_BAND_SQL = f"""
SELECT age_band, disease, count(*) AS n, CAST(sum({OUTCOME}) AS BIGINT) AS deaths, sum({OUTCOME}) / count(*) AS rate
FROM ({MORTALITY_COHORT_SQL}) GROUP BY age_band, disease
"""

STAY_LENGTH_QUARTILES_BY_CARE_UNIT_SQL = """
SELECT first_careunit, count(*) AS n, round(quantile_cont(los, 0.25), 6) AS q1,
  round(quantile_cont(los, 0.5), 6) AS median, round(quantile_cont(los, 0.75), 6) AS q3,
  round(min(los), 6) AS minimum, round(max(los), 6) AS maximum
FROM icustays WHERE los IS NOT NULL GROUP BY first_careunit
"""
