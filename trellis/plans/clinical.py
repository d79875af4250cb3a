"""Clinical jobs: typed admissions, per-admission derivations and the three cohorts.

Each job takes a session and a folder holding the exports as parquet tables
(admissions, patients, icustays, diagnoses_icd). The SQL constants state the
same results over those tables for DuckDB and are used as tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trellis.operators import cohort as C
from trellis.plans.common import keep, round_results, tables
from trellis.session import fresh_dir
from trellis.sources.text_files import read_export, write_export

# Columns of the clinical exports. Times and codes are text, as exported.
EXPORTS = {
    "admissions": "row_id bigint, subject_id bigint, hadm_id bigint, admittime string, dischtime string, deathtime string, "
                  "admission_type string, admission_location string, discharge_location string, insurance string, language string, "
                  "religion string, marital_status string, ethnicity string, edregtime string, edouttime string, diagnosis string, "
                  "hospital_expire_flag int",
    "patients": "subject_id bigint, gender string, dob string, dod string, dod_hosp string, dod_ssn string, expire_flag int",
    "icustays": "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, dbsource string, first_careunit string, "
                "last_careunit string, first_wardid int, last_wardid int, intime string, outtime string, los double",
    "diagnoses_icd": "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string",
}


def typed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed admissions; rows without a usable admission time go to a quarantine folder."""
    (adm,) = tables(spark, data_dir, "admissions")
    good, bad = C.typed_admissions(adm)
    bad.write.parquet(fresh_dir(spark, "admissions-quarantine"))
    return keep(spark, good, "admissions-typed")


def first_admission_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """First admission by export order next to the earliest by time."""
    (adm,) = tables(spark, data_dir, "admissions")
    return C.first_admission_per_subject(adm)


def thirty_day_mortality_by_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to in-hospital death and the 30-day flag for every admission."""
    (adm,) = tables(spark, data_dir, "admissions")
    return round_results(C.thirty_day_mortality(adm))


def admission_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age at every admission, rounded half to even."""
    adm, pat = tables(spark, data_dir, "admissions", "patients")
    return round_results(C.admission_ages(adm, pat))


def recode_admission_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission location, insurance and ethnicity collapsed into the study's groups."""
    (adm,) = tables(spark, data_dir, "admissions")
    return C.recode_admission_attributes(adm)


def ethnicity_positional_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ethnicity groups by position among the sorted distinct values."""
    (adm,) = tables(spark, data_dir, "admissions")
    return C.ethnicity_positional_recode(adm)


def code_set_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis rows in the heart-failure or malignancy code set."""
    (dx,) = tables(spark, data_dir, "diagnoses_icd")
    return C.code_set_diagnoses(dx)


def comorbidity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comorbidity class per subject."""
    (dx,) = tables(spark, data_dir, "diagnoses_icd")
    return C.comorbidity(dx)


def build_mortality_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mortality cohort, write it, and return the written table."""
    adm, pat, st, dx = tables(spark, data_dir, "admissions", "patients", "icustays", "diagnoses_icd")
    return keep(spark, C.mortality_cohort(adm, pat, st, dx), "mortality-cohort")


def mortality_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adult ICU mortality cohort, written for the profiling and modelling jobs."""
    return round_results(build_mortality_cohort(spark, data_dir))


def mortality_study_from_exports(spark: SparkSession, exports: str, out: str | None = None) -> DataFrame:
    """The mortality cohort from CSV exports, written as the CSV file that the modelling script reads.

    ``exports`` holds one folder or file of CSV with a header per table of
    ``EXPORTS``. The rows returned are read back from ``out``, by default a fresh folder.
    """
    out = out or fresh_dir(spark, "mortality-study")
    cohort = round_results(C.mortality_cohort(*[read_export(spark, f"{exports}/{name}", schema) for name, schema in EXPORTS.items()]))
    write_export(cohort, out)
    return read_export(spark, out, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cohort.schema))


def build_stay_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-age stay cohort as a lazy plan."""
    adm, pat, st = tables(spark, data_dir, "admissions", "patients", "icustays")
    return C.stay_cohort(adm, pat, st)


def stay_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-age cohort of first ICU stays with age bandings and id group."""
    return round_results(build_stay_cohort(spark, data_dir))


def age_band_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five banding schemes applied to the stay cohort's ages."""
    return C.age_band_schemes(build_stay_cohort(spark, data_dir))


def newborn_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """First stays labelled newborn or not."""
    adm, st = tables(spark, data_dir, "admissions", "icustays")
    return C.newborn_cohort(adm, st)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named after the tables.

def _ts(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


def _days(a: str, b: str) -> str:
    return f"(date_diff('second', {a}, {b}) / 86400.0)"


_HEART_FAILURE_SQL = (
    "(icd9_code IN ('39891','40201','40211','40291','40401','40403','40411','40413','40491','40493') "
    "OR (regexp_full_match(icd9_code, '[1-9][0-9]*') AND (try_cast(icd9_code AS BIGINT) BETWEEN 4254 AND 4259 "
    "OR try_cast(icd9_code AS BIGINT) BETWEEN 4280 AND 4289)))")
_MALIGNANCY_SQL = (
    "(icd9_code = '2386' OR (regexp_full_match(icd9_code, '[1-9][0-9]*') AND ("
    "try_cast(icd9_code AS BIGINT) BETWEEN 1400 AND 1729 OR try_cast(icd9_code AS BIGINT) BETWEEN 1740 AND 1958 "
    "OR try_cast(icd9_code AS BIGINT) BETWEEN 2000 AND 2089)))")

_LOCATION_SQL = """CASE WHEN admission_location = 'EMERGENCY ROOM ADMIT' THEN 'Emergencyroom'
  WHEN admission_location IN ('TRANSFER FROM HOSP/EXTRAM','TRANSFER FROM OTHER HEALT','TRANSFER FROM SKILLED NUR','TRSF WITHIN THIS FACILITY') THEN 'Transfer'
  WHEN admission_location IN ('** INFO NOT AVAILABLE **','CLINIC REFERRAL/PREMATURE','HMO REFERRAL/SICK','PHYS REFERRAL/NORMAL DELI') THEN 'Outpatient'
  ELSE admission_location END"""
_INSURANCE_SQL = """CASE WHEN insurance = 'Medicare' THEN 'Medicareonly'
  WHEN insurance IN ('Private','Self Pay') THEN 'Private'
  WHEN insurance IN ('Government','Medicaid') THEN 'Medicaid/other' ELSE insurance END"""
_ETHNICITY_SQL = """CASE WHEN ethnicity IS NULL THEN NULL
  WHEN starts_with(ethnicity, 'ASIAN') THEN 'Asian' WHEN starts_with(ethnicity, 'BLACK') THEN 'Black'
  WHEN starts_with(ethnicity, 'WHITE') THEN 'White'
  WHEN ethnicity IN ('UNABLE TO OBTAIN','UNKNOWN/NOT SPECIFIED') THEN 'Unknown' ELSE 'Other' END"""


def _bands(col: str, edges, labels) -> str:
    parts = " ".join(f"WHEN {col} <= {e} THEN '{lab}'" for e, lab in zip(edges, labels))
    return f"(CASE WHEN {col} IS NULL THEN NULL {parts} ELSE '{labels[-1]}' END)"


_ADULT = ([45, 65, 80], ["<=45", "46-65", "66-80", "81+"])
_ALL = ([18, 45, 65, 80], ["18-", "18-45", "46-65", "66-80", "81+"])
_R1 = ([5, 10, 15, 20, 45, 65, 80], ["5-", "5-10", "10-15", "15-20", "20-45", "46-65", "66-80", "81+"])
_R2 = ([1, 2, 3, 4, 5, 65, 80], ["1-", "1-2", "2-3", "3-4", "4-5", "5-65", "66-80", "81+"])
_R3 = ([1], ["1-", "1+"])

TYPED_ADMISSIONS_SQL = f"""
SELECT row_id, subject_id, hadm_id, {_ts('admittime')} AS admittime, {_ts('dischtime')} AS dischtime,
  {_ts('deathtime')} AS deathtime, {_ts('edregtime')} AS edregtime, {_ts('edouttime')} AS edouttime,
  nullif(admission_type, '') AS admission_type, nullif(admission_location, '') AS admission_location,
  nullif(insurance, '') AS insurance, nullif(language, '') AS language, nullif(religion, '') AS religion,
  nullif(marital_status, '') AS marital_status, nullif(ethnicity, '') AS ethnicity,
  nullif(diagnosis, '') AS diagnosis, hospital_expire_flag
FROM admissions WHERE {_ts('admittime')} IS NOT NULL
"""

FIRST_ADMISSION_PER_SUBJECT_SQL = f"""
WITH t AS (SELECT *, {_ts('admittime')} AS t_admit FROM admissions),
f AS (SELECT subject_id, arg_min(hadm_id, row_id) AS first_hadm_id, count(*) AS n_admissions
      FROM t GROUP BY subject_id),
e AS (SELECT subject_id, hadm_id AS earliest_hadm_id FROM t WHERE t_admit IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY t_admit, row_id) = 1)
SELECT f.subject_id, first_hadm_id, earliest_hadm_id,
  coalesce(first_hadm_id = earliest_hadm_id, false) AS same, n_admissions
FROM f LEFT JOIN e USING (subject_id)
"""

THIRTY_DAY_MORTALITY_BY_ADMISSION_SQL = f"""
SELECT row_id, subject_id, hadm_id,
  round({_days(_ts('admittime'), _ts('deathtime'))}, 6) AS elapsed_days,
  CASE WHEN {_days(_ts('admittime'), _ts('deathtime'))} < 30 THEN 1 ELSE 0 END AS mortality_withinthirtydays
FROM admissions
"""

ADMISSION_AGES_SQL = f"""
SELECT a.row_id, a.subject_id,
  round({_days(_ts('p.dob'), _ts('a.admittime'))}, 6) AS age_days,
  round_even({_days(_ts('p.dob'), _ts('a.admittime'))} / 365.242, 0) AS age
FROM admissions a LEFT JOIN patients p USING (subject_id)
"""

RECODE_ADMISSION_ATTRIBUTES_SQL = f"""
SELECT row_id, {_LOCATION_SQL} AS admission_location, {_INSURANCE_SQL} AS insurance,
  {_ETHNICITY_SQL} AS ethnicity FROM admissions
"""

ETHNICITY_POSITIONAL_RECODE_SQL = """
WITH l AS (SELECT ethnicity, count(*) AS n_rows FROM admissions WHERE ethnicity IS NOT NULL GROUP BY ethnicity),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY ethnicity COLLATE "binary") AS INTEGER) AS level_position FROM l)
SELECT ethnicity, level_position,
  CASE WHEN level_position <= 2 THEN 'Other' WHEN level_position <= 12 THEN 'Asian'
       WHEN level_position <= 16 THEN 'Black' WHEN level_position <= 34 THEN 'Other'
       WHEN level_position <= 36 THEN 'Unknown' WHEN level_position <= 41 THEN 'White'
       ELSE ethnicity END AS ethnicity_group, n_rows
FROM r
"""

CODE_SET_DIAGNOSES_SQL = f"""
SELECT row_id, subject_id, hadm_id, seq_num, icd9_code,
  CASE WHEN {_HEART_FAILURE_SQL} THEN 'Congestive heart failure' ELSE 'Any malignancy' END AS code_set
FROM diagnoses_icd WHERE coalesce({_HEART_FAILURE_SQL} OR {_MALIGNANCY_SQL}, false)
"""

COMORBIDITY_CLASSES_SQL = f"""
WITH f AS (SELECT subject_id, bool_or(coalesce({_HEART_FAILURE_SQL}, false)) AS hf,
                  bool_or(coalesce({_MALIGNANCY_SQL}, false)) AS mal
           FROM diagnoses_icd
           WHERE row_id IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL AND seq_num IS NOT NULL
           GROUP BY subject_id)
SELECT subject_id, CASE WHEN hf AND mal THEN 'BOTH' WHEN hf THEN 'Congestive heart failure'
  WHEN mal THEN 'Any malignancy' ELSE 'OTHER' END AS disease FROM f
"""

_FIRST_STAY_ANY = "SELECT * FROM icustays QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id) = 1"
_FIRST_STAY_QUALIFYING = ("SELECT * FROM icustays WHERE first_careunit IN ('MICU','SICU') "
                          "AND los >= CAST(1 AS DOUBLE) / 6 "
                          "QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id) = 1")
_FIRST_ADMISSION = "SELECT * FROM admissions QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id) = 1"


def _cohort_sql(first_stays: str) -> str:
    return f"""
SELECT s.subject_id, a.hadm_id, s.icustay_id, s.first_careunit, s.los,
  {_LOCATION_SQL.replace('admission_location', 'a.admission_location')} AS admission_location,
  {_INSURANCE_SQL.replace('insurance', 'a.insurance')} AS insurance,
  {_ETHNICITY_SQL.replace('ethnicity', 'a.ethnicity')} AS ethnicity,
  p.gender,
  round_even({_days(_ts('p.dob'), _ts('a.admittime'))} / 365.242, 0) AS age,
  CASE WHEN {_days(_ts('a.admittime'), _ts('a.deathtime'))} < 30 THEN 1 ELSE 0 END AS mortality_withinthirtydays
FROM ({first_stays}) s
JOIN ({_FIRST_ADMISSION}) a ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
JOIN patients p ON p.subject_id = s.subject_id
"""


MORTALITY_COHORT_SQL = f"""
WITH c AS ({_cohort_sql(_FIRST_STAY_QUALIFYING)}),
d AS ({COMORBIDITY_CLASSES_SQL})
SELECT c.subject_id, hadm_id, icustay_id, first_careunit, los, admission_location, insurance, ethnicity,
  gender, age, {_bands('age', *_ADULT)} AS age_band, mortality_withinthirtydays, d.disease
FROM c JOIN d USING (subject_id) WHERE age >= 18
"""

STAY_COHORT_SQL = f"""
WITH c AS ({_cohort_sql(_FIRST_STAY_ANY)})
SELECT subject_id, hadm_id, icustay_id, first_careunit, los, admission_location, insurance, ethnicity,
  gender, age, {_bands('age', *_ALL)} AS age_band, {_bands('age', *_R1)} AS rebin1,
  {_bands('age', *_R2)} AS rebin2, {_bands('age', *_R3)} AS rebin3,
  CAST(CASE WHEN subject_id < 35000 THEN 0 ELSE 1 END AS INTEGER) AS id_group
FROM c
"""

AGE_BAND_SCHEMES_SQL = f"""
WITH c AS ({_cohort_sql(_FIRST_STAY_ANY)})
SELECT subject_id, age, {_bands('age', *_ADULT)} AS adult_band, {_bands('age', *_ALL)} AS age_band,
  {_bands('age', *_R1)} AS rebin1, {_bands('age', *_R2)} AS rebin2, {_bands('age', *_R3)} AS rebin3
FROM c
"""

NEWBORN_COHORT_SQL = f"""
SELECT s.subject_id, s.icustay_id, a.diagnosis,
  CASE WHEN a.diagnosis IS NOT DISTINCT FROM 'NEWBORN' THEN 'NEWBORN' ELSE 'NOT NEWBORN' END AS newborn,
  CAST(CASE WHEN s.subject_id < 35000 THEN 0 ELSE 1 END AS INTEGER) AS id_group
FROM ({_FIRST_STAY_ANY}) s JOIN ({_FIRST_ADMISSION}) a ON s.subject_id = a.subject_id
"""
