"""Clinical jobs against their SQL statements and small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_dir
from trellis.plans import clinical as J

CLINICAL = ["admissions", "patients", "icustays", "diagnoses_icd"]

CASES = [
    (J.typed_admissions, J.TYPED_ADMISSIONS_SQL),
    (J.first_admission_per_subject, J.FIRST_ADMISSION_PER_SUBJECT_SQL),
    (J.thirty_day_mortality_by_admission, J.THIRTY_DAY_MORTALITY_BY_ADMISSION_SQL),
    (J.admission_ages, J.ADMISSION_AGES_SQL),
    (J.recode_admission_attributes, J.RECODE_ADMISSION_ATTRIBUTES_SQL),
    (J.ethnicity_positional_recode, J.ETHNICITY_POSITIONAL_RECODE_SQL),
    (J.code_set_diagnoses, J.CODE_SET_DIAGNOSES_SQL),
    (J.comorbidity_classes, J.COMORBIDITY_CLASSES_SQL),
    (J.mortality_cohort, J.MORTALITY_COHORT_SQL),
    (J.stay_cohort, J.STAY_COHORT_SQL),
    (J.age_band_schemes, J.AGE_BAND_SCHEMES_SQL),
    (J.newborn_cohort, J.NEWBORN_COHORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, CLINICAL)
