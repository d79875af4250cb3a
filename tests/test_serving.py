"""Jobs that join one domain's tables with another view of them, against DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, data_dir
from trellis.plans import profiles


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql, tables", [
    (profiles.mortality_by_comorbidity_and_age_band, profiles.MORTALITY_BY_COMORBIDITY_AND_AGE_BAND_SQL,
     ["admissions", "patients", "icustays", "diagnoses_icd"]),
])
def test_job_matches_sql(spark, job, sql, tables, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder), tables)
