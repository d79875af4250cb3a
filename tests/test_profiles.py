"""Profiling jobs against SQL and small worked examples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_dir
from trellis.operators import profile as P
from trellis.plans import profiles as J

CLINICAL = ["admissions", "patients", "icustays", "diagnoses_icd"]
CASES = [
    (J.cohort_value_counts, J.COHORT_VALUE_COUNTS_SQL),
    (J.disease_proportions, J.DISEASE_PROPORTIONS_SQL),
    (J.mortality_factor_shares, J.MORTALITY_FACTOR_SHARES_SQL),
    (J.mortality_mosaic_by_insurance, J.MORTALITY_MOSAIC_BY_INSURANCE_SQL),
    (J.mortality_mosaic_by_location_within_insurance, J.MORTALITY_MOSAIC_BY_LOCATION_WITHIN_INSURANCE_SQL),
    (J.stay_length_box_stats, J.STAY_LENGTH_BOX_STATS_SQL),
    (J.age_histogram_by_id_group, J.AGE_HISTOGRAM_BY_ID_GROUP_SQL),
    (J.subject_stay_density, J.SUBJECT_STAY_DENSITY_SQL),
    (J.cohort_pair_histograms, J.COHORT_PAIR_HISTOGRAMS_SQL),
    (J.clinical_null_counts, J.CLINICAL_NULL_COUNTS_SQL),
    (J.admissions_missing_map, J.ADMISSIONS_MISSING_MAP_SQL),
    (J.admissions_missing_patterns, J.ADMISSIONS_MISSING_PATTERNS_SQL),
    (J.clinical_table_profile, J.CLINICAL_TABLE_PROFILE_SQL),
    (J.mortality_rate_by_age_band, J.MORTALITY_RATE_BY_AGE_BAND_SQL),
    (J.stay_length_quartiles_by_care_unit, J.STAY_LENGTH_QUARTILES_BY_CARE_UNIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, CLINICAL)


def test_box_stats_worked_example(spark):
    df = spark.createDataFrame([(0, float(v)) for v in [1, 2, 3, 4, 5, 100]], "g int, v double")
    r = P.box_stats(df, "v", ["g"]).collect()[0]
    assert (r.q1, r.median, r.q3) == pytest.approx((2.25, 3.5, 4.75))
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers) == (1.0, 5.0, 1)


def test_box_stats_of_large_groups_equal_sorted_values(spark):
    values = {g: sorted((i * i * 37 + g) % 211 / 4 for i in range(n)) for g, n in enumerate([1, 2, 3, 500, 1001])}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in [*vs, None]], "g int, v double")
    got = {r.g: r for r in P.box_stats(df.repartition(5), "v", ["g"]).collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        q1, median, q3 = np.quantile(vs, [0.25, 0.5, 0.75])
        inside = [v for v in vs if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
        assert tuple(got[g])[1:] == pytest.approx((len(vs), q1, median, q3, min(inside), max(inside), len(vs) - len(inside)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_quantiles_rank_bound(spark, folder):
    d = data_dir(folder)
    got = {r.first_careunit: r for r in J.stay_length_quantiles_approx(spark, d).collect()}
    stays = spark.read.parquet(f"{d}/icustays.parquet").where("los IS NOT NULL")
    values = {}
    for r in stays.select("first_careunit", "los").collect():
        values.setdefault(r.first_careunit, []).append(r.los)
    assert set(got) == set(values)
    for unit, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[unit].n == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[unit], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(rk - target) <= 0.01 * n + 1 for rk in ranks), (unit, name)


def test_histogram_keeps_empty_bands(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 5.0), (0, 5.5), (1, 300.0), (1, None)], "g int, age double")
    got = {(r.g, r.band): r.n for r in P.grouped_histogram(df, "age", "g", 5, 17).collect()}
    assert len(got) == 34
    assert got[(0, 1)] == 2 and got[(0, 2)] == 1 and got[(1, 17)] == 1 and sum(got.values()) == 4


def test_mosaic_laws(spark):
    d = data_dir("odd")
    m = J.mortality_mosaic_by_location_within_insurance(spark, d)
    widths = m.select("insurance", "admission_location", "width").distinct() \
        .groupBy("insurance").agg(F.sum("width").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-5 for r in widths)
    heights = m.groupBy("insurance", "admission_location").agg(F.sum("height").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-5 for r in heights)
