"""ICU cohort construction from the admissions, patients, stays and diagnoses exports.

"First" always means export order (lowest ``row_id``), never earliest in
time. All per-subject tables come out of an aggregate keyed by
``subject_id``, and every join is on ``subject_id``, so the joins reuse that
one hash partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.functions import recode as R
from trellis.functions.time import age_years, elapsed_days, event_within, parse_timestamp
from trellis.operators.relational import first_per_key

ADMISSION_TIME_COLUMNS = ["admittime", "dischtime", "deathtime", "edregtime", "edouttime"]
ADMISSION_TEXT_COLUMNS = ["admission_type", "admission_location", "insurance", "language",
                          "religion", "marital_status", "ethnicity", "diagnosis"]

# Columns of the stay and admission rows that the cohorts carry.
STAY_COLUMNS = ["subject_id", "row_id", "hadm_id", "icustay_id", "first_careunit", "los"]
ADMISSION_COLUMNS = ["subject_id", "row_id", "hadm_id", "admittime", "deathtime", "admission_location",
                     "insurance", "ethnicity", "diagnosis"]

# Care units and shortest stay (days) of the mortality cohort.
MORTALITY_CARE_UNITS = ["MICU", "SICU"]
MIN_STAY_DAYS = 1.0 / 6.0
ADULT_AGE = 18


def typed_admissions(admissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split admissions into typed rows and rows whose admission time is unusable.

    Times become zone-less timestamps; empty strings become null. Returns
    ``(typed, quarantine)``; the quarantine keeps the raw row.
    """
    typed = admissions.select(
        "row_id", "subject_id", "hadm_id",
        *[parse_timestamp(c).alias(c) for c in ADMISSION_TIME_COLUMNS],
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ADMISSION_TEXT_COLUMNS],
        "hospital_expire_flag")
    good = typed.where(F.col("admittime").isNotNull())
    bad = admissions.where(parse_timestamp("admittime").isNull())
    return good, bad


def recode_admission_attributes(admissions: DataFrame) -> DataFrame:
    """Collapse admission location, insurance and ethnicity into the study's groups."""
    return admissions.select(
        "row_id",
        R.collapse_levels("admission_location", R.ADMISSION_LOCATION_GROUPS).alias("admission_location"),
        R.collapse_levels("insurance", R.INSURANCE_GROUPS).alias("insurance"),
        R.ethnicity_by_name("ethnicity").alias("ethnicity"))


def ethnicity_positional_recode(admissions: DataFrame) -> DataFrame:
    """Recode ethnicity by 1-based position among the sorted distinct values.

    Positions follow binary string order. The ranking window runs over the
    aggregated levels, one row per distinct value.
    """
    from pyspark.sql import Window
    levels = (admissions.where(F.col("ethnicity").isNotNull())
              .groupBy("ethnicity").agg(F.count(F.lit(1)).alias("n_rows")))
    ranked = levels.withColumn("level_position",
                               F.row_number().over(Window.orderBy("ethnicity")).cast("int"))
    return ranked.select("ethnicity", "level_position",
                         R.group_by_position("level_position", "ethnicity").alias("ethnicity_group"),
                         "n_rows")


def thirty_day_mortality(admissions: DataFrame) -> DataFrame:
    """Days from admission to in-hospital death, and the 30-day death flag."""
    elapsed = elapsed_days(parse_timestamp("admittime"), parse_timestamp("deathtime"))
    return admissions.select("row_id", "subject_id", "hadm_id",
                             elapsed.alias("elapsed_days"),
                             event_within(elapsed).alias("mortality_withinthirtydays"))


def admission_ages(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Age at every admission in days and in rounded years; no patient gives null."""
    p = patients.select("subject_id", parse_timestamp("dob").alias("_dob"))
    a = admissions.select("row_id", "subject_id", parse_timestamp("admittime").alias("_at"))
    j = a.join(p, "subject_id", "left")
    return j.select("row_id", "subject_id",
                    elapsed_days("_dob", "_at").alias("age_days"),
                    age_years("_dob", "_at").alias("age"))


def first_admission_per_subject(admissions: DataFrame) -> DataFrame:
    """First admission in export order next to the earliest in time, per subject."""
    at = parse_timestamp("admittime")
    out = admissions.groupBy("subject_id").agg(
        F.min(F.struct("row_id", "hadm_id")).alias("_first"),
        F.min(F.when(at.isNotNull(), F.struct(at.alias("t"), F.col("row_id"), F.col("hadm_id"))))
        .alias("_earliest"),
        F.count(F.lit(1)).alias("n_admissions"))
    first = F.col("_first.hadm_id")
    earliest = F.col("_earliest.hadm_id")
    return out.select("subject_id", first.alias("first_hadm_id"), earliest.alias("earliest_hadm_id"),
                      F.coalesce(first == earliest, F.lit(False)).alias("same"), "n_admissions")


def code_set_label(code: Column | str) -> Column:
    """Which study code set a diagnosis code is in, or null."""
    return (F.when(R.in_code_set(code, R.HEART_FAILURE_CODES, R.HEART_FAILURE_RANGES), F.lit(R.HEART_FAILURE))
            .when(R.in_code_set(code, R.MALIGNANCY_CODES, R.MALIGNANCY_RANGES), F.lit(R.MALIGNANCY)))


def code_set_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis rows whose code is in the heart-failure or malignancy set."""
    labelled = diagnoses.select("row_id", "subject_id", "hadm_id", "seq_num", "icd9_code",
                                code_set_label("icd9_code").alias("code_set"))
    return labelled.where(F.col("code_set").isNotNull())


def comorbidity(diagnoses: DataFrame) -> DataFrame:
    """One comorbidity class per subject, pooled over all of its admissions.

    Rows count when their ids and ``seq_num`` are present; a missing or
    blank code counts but matches nothing. One aggregate replaces a chain of
    per-set joins.
    """
    counted = diagnoses.where(F.col("row_id").isNotNull() & F.col("subject_id").isNotNull()
                              & F.col("hadm_id").isNotNull() & F.col("seq_num").isNotNull())
    flags = counted.groupBy("subject_id").agg(
        F.bool_or(R.in_code_set("icd9_code", R.HEART_FAILURE_CODES, R.HEART_FAILURE_RANGES)).alias("_hf"),
        F.bool_or(R.in_code_set("icd9_code", R.MALIGNANCY_CODES, R.MALIGNANCY_RANGES)).alias("_mal"))
    disease = (F.when(F.col("_hf") & F.col("_mal"), F.lit("BOTH"))
               .when(F.col("_hf"), F.lit(R.HEART_FAILURE))
               .when(F.col("_mal"), F.lit(R.MALIGNANCY))
               .otherwise(F.lit("OTHER")))
    return flags.select("subject_id", disease.alias("disease"))


def _first_stay_with_first_admission(admissions: DataFrame, stays: DataFrame,
                                     same_admission: bool) -> DataFrame:
    # Only the columns the cohorts use enter the packed rows, so the scans stay pruned.
    first_stay = first_per_key(stays.select(*STAY_COLUMNS), ["subject_id"], ["row_id"])
    first_adm = first_per_key(admissions.select(*ADMISSION_COLUMNS), ["subject_id"], ["row_id"])
    stay_cols = first_stay.select("subject_id", F.col("hadm_id").alias("_stay_hadm"),
                                  "icustay_id", "first_careunit", "los")
    # Both sides are keyed by subject_id alone, so this join needs no new shuffle;
    # the admission match is a filter on the joined row.
    joined = stay_cols.join(first_adm.drop("row_id"), "subject_id", "inner")
    if same_admission:
        joined = joined.where(F.col("_stay_hadm") == F.col("hadm_id"))
    return joined


def _with_age_and_recodes(joined: DataFrame, patients: DataFrame) -> DataFrame:
    p = patients.select("subject_id", "gender", parse_timestamp("dob").alias("_dob"))
    out = joined.join(p, "subject_id", "inner")
    admit = parse_timestamp("admittime")
    return out.withColumns({
        "age": age_years(F.col("_dob"), admit),
        "_mortality": event_within(elapsed_days(admit, parse_timestamp("deathtime"))),
        "admission_location": R.collapse_levels("admission_location", R.ADMISSION_LOCATION_GROUPS),
        "insurance": R.collapse_levels("insurance", R.INSURANCE_GROUPS),
        "ethnicity": R.ethnicity_by_name("ethnicity"),
    })


def mortality_cohort(admissions: DataFrame, patients: DataFrame, stays: DataFrame,
                     diagnoses: DataFrame) -> DataFrame:
    """Adult ICU mortality cohort, one row per subject.

    The stay filter (MICU or SICU, at least four hours) comes before taking
    each subject's first stay; a subject whose first qualifying stay is not
    in its first admission leaves the cohort, as do subjects without a
    counted diagnosis row.
    """
    qualifying = stays.where(F.col("first_careunit").isin(MORTALITY_CARE_UNITS)
                             & (F.col("los") >= F.lit(MIN_STAY_DAYS)))
    joined = _first_stay_with_first_admission(admissions, qualifying, same_admission=True)
    aged = _with_age_and_recodes(joined, patients).where(F.col("age") >= F.lit(ADULT_AGE))
    with_disease = aged.join(comorbidity(diagnoses), "subject_id", "inner")
    edges, labels = R.ADULT_BANDS
    return with_disease.select(
        "subject_id", "hadm_id", "icustay_id", "first_careunit", "los", "admission_location",
        "insurance", "ethnicity", "gender", "age",
        R.bin_values("age", edges, labels).alias("age_band"),
        F.col("_mortality").alias("mortality_withinthirtydays"), "disease")


def stay_cohort(admissions: DataFrame, patients: DataFrame, stays: DataFrame) -> DataFrame:
    """All-age cohort: each subject's first stay of any kind with its first admission."""
    joined = _first_stay_with_first_admission(admissions, stays, same_admission=True)
    aged = _with_age_and_recodes(joined, patients)
    return aged.select(
        "subject_id", "hadm_id", "icustay_id", "first_careunit", "los", "admission_location",
        "insurance", "ethnicity", "gender", "age",
        R.bin_values("age", *R.ALL_AGE_BANDS).alias("age_band"),
        R.bin_values("age", *R.REBIN1).alias("rebin1"),
        R.bin_values("age", *R.REBIN2).alias("rebin2"),
        R.bin_values("age", *R.REBIN3).alias("rebin3"),
        R.id_group("subject_id").alias("id_group"))


def age_band_schemes(cohort: DataFrame) -> DataFrame:
    """Every banding scheme of the study applied to a cohort's ages."""
    return cohort.select(
        "subject_id", "age",
        R.bin_values("age", *R.ADULT_BANDS).alias("adult_band"),
        R.bin_values("age", *R.ALL_AGE_BANDS).alias("age_band"),
        R.bin_values("age", *R.REBIN1).alias("rebin1"),
        R.bin_values("age", *R.REBIN2).alias("rebin2"),
        R.bin_values("age", *R.REBIN3).alias("rebin3"))


def newborn_cohort(admissions: DataFrame, stays: DataFrame) -> DataFrame:
    """First stay per subject labelled newborn or not from the first admission's diagnosis.

    The two are joined on the subject alone, so the diagnosis may belong to
    another admission than the stay. Only the exact text ``NEWBORN`` counts.
    """
    joined = _first_stay_with_first_admission(admissions, stays, same_admission=False)
    newborn = F.when(F.col("diagnosis").eqNullSafe(F.lit("NEWBORN")), F.lit("NEWBORN")) \
        .otherwise(F.lit("NOT NEWBORN"))
    return joined.select("subject_id", "icustay_id", "diagnosis", newborn.alias("newborn"),
                         R.id_group("subject_id").alias("id_group"))
