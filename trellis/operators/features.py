"""Model table, feature preparation and repeatable splits.

Preparation is fitted on training rows only and applied to any rows: missing
categories become ``missing_value`` and are one-hot encoded over the fitted
values in binary order (an unseen value gives all zeros); missing numbers
take the fitted median, then are centred and divided by the population
standard deviation (1 when that is 0). Only the fitted levels and a few
statistics reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FULL_CATEGORICAL = ["first_careunit", "admission_location", "insurance", "ethnicity", "gender", "disease"]
REDUCED_CATEGORICAL = ["admission_location", "ethnicity", "disease"]
NUMERIC = ["age"]
MISSING_CATEGORY = "missing_value"
# Oldest plausible age; older ages are shifted dates and leave the model table.
MAX_PLAUSIBLE_AGE = 120
TEST_SHARE = 0.33
VALIDATION_SHARE = 0.33
SPLIT_SEED = 42
# Resolution of the hash draws behind splits and folds.
_DRAW_BUCKETS = 1 << 30


def model_table(cohort: DataFrame, outcome: str = "mortality_withinthirtydays") -> DataFrame:
    """Plausible-age rows with the full feature set and a 0/1 label as double."""
    return cohort.where(F.col("age") < F.lit(MAX_PLAUSIBLE_AGE)).select(
        "subject_id", *FULL_CATEGORICAL, "age", F.col(outcome).cast("double").alias("label"))


def uniform_draw(key: Column | str, seed: int, salt: str) -> Column:
    """A repeatable draw in [0, 1) from a row key, a seed and a purpose."""
    key = F.col(key) if isinstance(key, str) else key
    h = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), F.lit(_DRAW_BUCKETS))
    return h / F.lit(float(_DRAW_BUCKETS))


def assign_split(df: DataFrame, key: str = "subject_id", test_share: float = TEST_SHARE,
                 validation_share: float = VALIDATION_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``split``: test, validation or train, from independent draws per row key.

    The choice depends only on the key and the seed, so partitioning, reruns
    and added rows never move a row.
    """
    split = (F.when(uniform_draw(key, seed, "test") < F.lit(test_share), F.lit("test"))
             .when(uniform_draw(key, seed, "validation") < F.lit(validation_share), F.lit("validation"))
             .otherwise(F.lit("train")))
    return df.withColumn("split", split)


def assign_folds(df: DataFrame, folds: int, key: str = "subject_id", seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``fold`` in 0..folds-1 from a repeatable draw per row key."""
    return df.withColumn("fold", F.floor(uniform_draw(key, seed, "fold") * F.lit(folds)).cast("int"))


@dataclass
class Preparation:
    """Fitted preparation: levels per categorical column and numeric statistics."""
    categorical: list[str]
    numeric: list[str]
    levels: dict[str, list[str]]
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]

    @property
    def names(self) -> list[str]:
        return [f"{c}={v}" for c in self.categorical for v in self.levels[c]] + list(self.numeric)

    def features(self) -> Column:
        """The feature array expression for rows with the raw columns."""
        parts = []
        for c in self.categorical:
            filled = F.coalesce(F.col(c), F.lit(MISSING_CATEGORY))
            parts += [(filled == F.lit(v)).cast("double") for v in self.levels[c]]
        for c in self.numeric:
            filled = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
            parts.append((filled - F.lit(self.means[c])) / F.lit(self.scales[c]))
        return F.array(*parts)

    def transform(self, df: DataFrame, keep: Sequence[str] = ("subject_id", "label")) -> DataFrame:
        return df.select(*keep, self.features().alias("features"))


def fit_preparation(train: DataFrame, categorical: Sequence[str] = FULL_CATEGORICAL,
                    numeric: Sequence[str] = NUMERIC) -> Preparation:
    """Fit levels, medians, means and population deviations on ``train``."""
    categorical, numeric = list(categorical), list(numeric)
    levels = {}
    if categorical:
        long = train.select(*[F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias(c) for c in categorical]) \
            .unpivot([], categorical, "column", "value").distinct()
        for r in long.collect():
            levels.setdefault(r.column, []).append(r.value)
    levels = {c: sorted(levels.get(c, []), key=lambda s: s.encode("utf-8")) for c in categorical}
    medians, means, scales = {}, {}, {}
    for c in numeric:
        med = train.agg(F.median(F.col(c).cast("double"))).collect()[0][0]
        medians[c] = float(med) if med is not None else 0.0
        filled = F.coalesce(F.col(c).cast("double"), F.lit(medians[c]))
        row = train.agg(F.avg(filled).alias("m"), F.stddev_pop(filled).alias("s")).collect()[0]
        means[c] = float(row.m) if row.m is not None else 0.0
        scales[c] = float(row.s) if row.s else 1.0
    return Preparation(categorical, numeric, levels, medians, means, scales)


def with_bias(df: DataFrame, degree: int = 1) -> DataFrame:
    """Polynomial expansion with a bias column; degree 1 only prepends 1.0."""
    if degree != 1:
        from pyspark.ml.feature import PolynomialExpansion
        from pyspark.ml.functions import array_to_vector, vector_to_array
        v = df.withColumn("_v", array_to_vector("features"))
        expanded = PolynomialExpansion(degree=degree, inputCol="_v", outputCol="_p").transform(v)
        return expanded.withColumn("features", F.concat(F.array(F.lit(1.0)), vector_to_array("_p"))) \
            .drop("_v", "_p")
    return df.withColumn("features", F.concat(F.array(F.lit(1.0)), F.col("features")))
