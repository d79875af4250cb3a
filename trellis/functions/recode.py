"""Recodes, right-closed bins, two-way labels and diagnosis code sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Admission location groups of the mortality study; other values pass through.
ADMISSION_LOCATION_GROUPS: dict[str, list[str]] = {
    "Emergencyroom": ["EMERGENCY ROOM ADMIT"],
    "Transfer": ["TRANSFER FROM HOSP/EXTRAM", "TRANSFER FROM OTHER HEALT",
                 "TRANSFER FROM SKILLED NUR", "TRSF WITHIN THIS FACILITY"],
    "Outpatient": ["** INFO NOT AVAILABLE **", "CLINIC REFERRAL/PREMATURE",
                   "HMO REFERRAL/SICK", "PHYS REFERRAL/NORMAL DELI"],
}

# Insurance groups of the mortality study; other values pass through.
INSURANCE_GROUPS: dict[str, list[str]] = {
    "Medicareonly": ["Medicare"],
    "Private": ["Private", "Self Pay"],
    "Medicaid/other": ["Government", "Medicaid"],
}

# Ethnicity by name: prefixes, then whole values meaning unknown; the rest is Other.
ETHNICITY_PREFIXES: list[tuple[str, str]] = [("ASIAN", "Asian"), ("BLACK", "Black"), ("WHITE", "White")]
ETHNICITY_UNKNOWN: list[str] = ["UNABLE TO OBTAIN", "UNKNOWN/NOT SPECIFIED"]

# Ethnicity by 1-based position among the sorted distinct values (inclusive ranges).
ETHNICITY_POSITIONS: list[tuple[int, int, str]] = [
    (1, 2, "Other"), (3, 12, "Asian"), (13, 16, "Black"), (17, 34, "Other"),
    (35, 36, "Unknown"), (37, 41, "White"),
]

# Age banding schemes: (upper edges, labels); the last label is for ages above every edge.
ADULT_BANDS = ([45, 65, 80], ["<=45", "46-65", "66-80", "81+"])
ALL_AGE_BANDS = ([18, 45, 65, 80], ["18-", "18-45", "46-65", "66-80", "81+"])
REBIN1 = ([5, 10, 15, 20, 45, 65, 80], ["5-", "5-10", "10-15", "15-20", "20-45", "46-65", "66-80", "81+"])
REBIN2 = ([1, 2, 3, 4, 5, 65, 80], ["1-", "1-2", "2-3", "3-4", "4-5", "5-65", "66-80", "81+"])
REBIN3 = ([1], ["1-", "1+"])

# Diagnosis code sets: single codes plus inclusive integer ranges, compared as exact text.
HEART_FAILURE = "Congestive heart failure"
MALIGNANCY = "Any malignancy"
HEART_FAILURE_CODES = ["39891", "40201", "40211", "40291", "40401", "40403", "40411",
                       "40413", "40491", "40493"]
HEART_FAILURE_RANGES = [(4254, 4259), (4280, 4289)]
MALIGNANCY_CODES = ["2386"]
MALIGNANCY_RANGES = [(1400, 1729), (1740, 1958), (2000, 2089)]

# Subjects below this id form group 0, the rest group 1.
ID_GROUP_SPLIT = 35000


def expand_codes(codes: Sequence[str], ranges: Sequence[tuple[int, int]]) -> list[str]:
    """Single codes plus every integer of each inclusive range, as decimal text."""
    out = list(codes)
    for lo, hi in ranges:
        out.extend(str(i) for i in range(lo, hi + 1))
    return out


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_levels(col: Column | str, groups: Mapping[str, Sequence[str]]) -> Column:
    """Many-to-one recode by exact match; unlisted values, blanks included, pass through."""
    col = _col(col)
    expr = None
    for label, values in groups.items():
        cond = col.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return col if expr is None else expr.otherwise(col)


def ethnicity_by_name(col: Column | str) -> Column:
    """Asian, Black and White by prefix, Unknown by value, any other non-null value Other."""
    col = _col(col)
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for prefix, label in ETHNICITY_PREFIXES:
        expr = expr.when(col.startswith(prefix), F.lit(label))
    return expr.when(col.isin(ETHNICITY_UNKNOWN), F.lit("Unknown")).otherwise(F.lit("Other"))


def group_by_position(position: Column | str, value: Column | str,
                      ranges: Sequence[tuple[int, int, str]] = ETHNICITY_POSITIONS) -> Column:
    """Label by position within inclusive ranges; positions outside them keep ``value``."""
    position = _col(position)
    expr = None
    for lo, hi, label in ranges:
        cond = position.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(_col(value))


def bin_values(col: Column | str, upper_edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed labelled bins: the first label whose upper edge is >= the value.

    Values above every edge get the last label; null stays null.
    """
    if len(labels) != len(upper_edges) + 1:
        raise ValueError("need one label more than edges")
    col = _col(col)
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(upper_edges, labels):
        expr = expr.when(col <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def label_rows(predicate: Column, yes, no) -> Column:
    """Two-way label; a null predicate gives null."""
    return F.when(predicate, F.lit(yes)).when(~predicate, F.lit(no))


def id_group(subject_id: Column | str, split: int = ID_GROUP_SPLIT) -> Column:
    """0 for subject ids below ``split``, 1 otherwise."""
    return label_rows(_col(subject_id) < F.lit(split), 0, 1).cast("int")


def in_code_set(code: Column | str, codes: Sequence[str], ranges: Sequence[tuple[int, int]]) -> Column:
    """Exact text membership of a diagnosis code; null matches nothing."""
    return F.coalesce(_col(code).isin(expand_codes(codes, ranges)), F.lit(False))
