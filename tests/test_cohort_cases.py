"""Cohorts and profiles on a small hand-made set of exports with known answers.

All rows here are made up for the test; each subject exercises one boundary.
"""

from __future__ import annotations

import pytest

from trellis.operators import cohort as C
from trellis.operators import profile as P

PATIENTS = [(1, "F", "2100-01-01 00:00:00"), (2, "M", "2080-01-01 00:00:00"), (3, "F", "2132-05-01 00:00:00"),
            (4, "M", "1850-01-01 00:00:00"), (5, "F", "2150-01-01 00:00:00"), (6, "M", "2100-01-01 00:00:00"),
            (7, "F", "2100-01-01 00:00:00"), (8, "M", "2100-01-01 00:00:00"), (35000, "F", "2100-01-01 00:00:00")]
ADMISSIONS = [
    (1, 1, 11, "EMERGENCY ROOM ADMIT", "Medicare", "WHITE", "2150-01-01 00:00:00", "2150-01-30 23:59:59", "SEPSIS"),
    (2, 2, 21, "TRANSFER FROM HOSP/EXTRAM", "Medicare", "ASIAN", "2150-01-01 00:00:00", "2150-01-31 00:00:00",
     "PNEUMONIA"),
    (3, 3, 31, "HMO REFERRAL/SICK", "Self Pay", "WHITE", "2150-01-01 00:00:00", None, "FEVER"),
    (4, 4, 41, "EMERGENCY ROOM ADMIT", "Government", "BLACK", "2150-01-01 00:00:00", None, "FALL"),
    (5, 5, 51, "PHYS REFERRAL/NORMAL DELI", "Private", "WHITE", "2150-01-01 00:00:00", None, "NEWBORN"),
    (6, 6, 61, "EMERGENCY ROOM ADMIT", "Medicaid", "WHITE", "2150-01-01 00:00:00", None, "FEVER"),
    (7, 7, 71, "EMERGENCY ROOM ADMIT", "Private", "WHITE", "2150-01-01 00:00:00", None, "ANGINA"),
    (8, 7, 72, "EMERGENCY ROOM ADMIT", "Private", "WHITE", "2149-01-01 00:00:00", None, "SEPSIS"),
    (9, 8, 81, "EMERGENCY ROOM ADMIT", "Private", "WHITE", "2150-01-01 00:00:00", None, "FEVER"),
    (10, 35000, 91, "EMERGENCY ROOM ADMIT", "Private", "WHITE", "2150-01-01 00:00:00", None, "FEVER"),
]
STAYS = [(1, 1, 11, 100, "CCU", 1.0), (2, 1, 11, 101, "MICU", 2.0), (3, 2, 21, 201, "SICU", 0.1667),
         (4, 3, 31, 301, "MICU", 1.0), (5, 4, 41, 401, "MICU", 3.0), (6, 5, 51, 501, "NICU", 20.0),
         (7, 6, 61, 601, "MICU", 0.1666), (8, 7, 71, 701, "CCU", 1.0), (9, 7, 72, 702, "MICU", 1.0),
         (10, 8, 81, 801, "MICU", 1.0), (11, 35000, 91, 901, "MICU", None)]
DIAGNOSES = [(1, 1, 1, "4280"), (2, 2, 1, "1629"), (3, 3, 1, "40201"), (3, 3, 2, "2386"), (4, 4, 1, "42822"),
             (4, 4, 2, "01400"), (5, 5, 1, "V3000"), (6, 6, 1, "4280"), (7, 7, 1, "4280"), (8, 8, None, "4280"),
             (9, 35000, 1, "4280")]


@pytest.fixture()
def tables(spark):
    patients = spark.createDataFrame(PATIENTS, "subject_id bigint, gender string, dob string")
    admissions = spark.createDataFrame(
        ADMISSIONS, "row_id bigint, subject_id bigint, hadm_id bigint, admission_location string, "
                    "insurance string, ethnicity string, admittime string, deathtime string, diagnosis string")
    stays = spark.createDataFrame(
        [(r, s, h, i, u, u, los) for r, s, h, i, u, los in STAYS],
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, first_careunit string, "
        "last_careunit string, los double")
    diagnoses = spark.createDataFrame(
        [(i + 1, s, s * 10 + 1, q, c) for i, (_, s, q, c) in enumerate(DIAGNOSES)],
        "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string")
    return admissions, patients, stays, diagnoses


def test_mortality_cohort(tables):
    got = {r.subject_id: (r.icustay_id, r.mortality_withinthirtydays, r.age, r.age_band, r.disease)
           for r in C.mortality_cohort(*tables).collect()}
    assert got == {
        1: (101, 1, 50.0, "46-65", "Congestive heart failure"),
        2: (201, 0, 70.0, "66-80", "Any malignancy"),
        3: (301, 0, 18.0, "<=45", "BOTH"),
        4: (401, 0, 300.0, "81+", "OTHER"),
    }


def test_blank_code_still_counts(spark, tables):
    admissions, patients, stays, diagnoses = tables
    blank = spark.createDataFrame([(99, 8, 81, 1, "")], diagnoses.schema)
    got = {r.subject_id: r.disease for r in C.mortality_cohort(admissions, patients, stays,
                                                                diagnoses.unionByName(blank)).collect()}
    assert got[8] == "OTHER"


def test_stay_and_newborn_cohorts(tables):
    admissions, patients, stays, _ = tables
    stay = {r.subject_id: r for r in C.stay_cohort(admissions, patients, stays).collect()}
    assert sorted(stay) == [1, 2, 3, 4, 5, 6, 7, 8, 35000]
    assert stay[1].icustay_id == 100
    newborn = {r.subject_id: (r.newborn, r.id_group) for r in C.newborn_cohort(admissions, stays).collect()}
    assert [s for s, (n, _) in newborn.items() if n == "NEWBORN"] == [5]
    assert [s for s, (_, g) in newborn.items() if g == 1] == [35000]


def test_blank_diagnosis_is_not_newborn(spark, tables):
    admissions, _, stays, _ = tables
    blanked = admissions.replace("NEWBORN", "", subset=["diagnosis"])
    assert {r.newborn for r in C.newborn_cohort(blanked, stays).collect()} == {"NOT NEWBORN"}


def test_cohort_profiles(tables):
    cohort = C.mortality_cohort(*tables)
    shares = {(r.outcome, r.category): r.share for r in
              P.conditional_shares(cohort, "mortality_withinthirtydays", ["insurance"]).collect()}
    assert shares[(1, "Medicareonly")] == pytest.approx(1.0)
    for cat in ("Medicareonly", "Private", "Medicaid/other"):
        assert shares[(0, cat)] == pytest.approx(1 / 3)
    mosaic = [r for r in P.mosaic_table(cohort, "insurance", "mortality_withinthirtydays").collect()
              if r.insurance == "Medicareonly"]
    assert len(mosaic) == 2 and all(r.width == pytest.approx(0.5) and r.height == pytest.approx(0.5)
                                    for r in mosaic)


def test_admission_null_profiles(tables):
    admissions = tables[0]
    counts = {r.column_name: r.n_missing for r in P.null_counts(admissions, "admissions").collect()}
    assert counts["deathtime"] == 8 and sum(v for k, v in counts.items() if k != "deathtime") == 0
    patterns = {r.pattern: r.n for r in P.missing_patterns(admissions).collect()}
    assert patterns == {"deathtime": 8, "": 2}
