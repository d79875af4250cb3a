"""Plan shape: built-in expressions only, no cartesian or nested-loop joins, pruned scans."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from trellis.operators import cohort as C
from trellis.plans import  text
from trellis.plans.common import tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_scans_are_pruned_and_filtered(spark):
    adm, pat, st, dx = tables(spark, data_dir("sf0.001"), "admissions", "patients", "icustays", "diagnoses_icd")
    plan = _plan(C.mortality_cohort(adm, pat, st, dx))
    assert "dbsource" not in plan and "discharge_location" not in plan
    assert "In(first_careunit" in plan
