"""The regression study on the mortality cohort: features, fits, selection and scores.

The label is the 0/1 thirty-day mortality flag, regressed and scored with
R squared as the study does. Splits and folds are repeatable hashes of the
subject id, so they do not depend on partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce, wraps
from operator import add

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators import features as FE
from trellis.operators import models as M
from trellis.operators.numbering import number_rows, shuffled_column
from trellis.plans.clinical import MORTALITY_COHORT_SQL, build_mortality_cohort
from trellis.plans.common import keep, round_results
from trellis.session import fresh_dir

RIDGE_ALPHA = 1.0
RIDGE_CV_ALPHAS = (0.1, 1.0, 10.0)
FOLDS = 5
K_BEST = 2
# Least absolute lasso weight for a feature to stay selected.
SELECTION_THRESHOLD = 1e-5
SEED = 42
# The deepest trees that Spark ML grows.
TREE_DEPTH = 30
FOREST_TREES = 100
BOOSTING_ROUNDS = 100
BOOSTING_DEPTH = 3
BOOSTING_STEP = 0.1
LINEAR_MODELS = ("linear_regression", "ridge", "elimination_then_ridge", "best_two_then_ridge", "lasso_then_ridge")
TREE_MODELS = ("decision_tree", "random_forest", "gradient_boosting")
GRID_TREES = tuple(range(100, 200, 10))
GRID_FEATURES = tuple(range(10, 20))
PERMUTATION_REPEATS = 10
# Model fits run side by side in model comparison and grid search.
PARALLEL_FITS = 8

class EmptyCohort(ValueError):
    """There is no row to fit a model on."""


def _no_rows_if_empty(schema: str):
    """Let a job return an empty table of ``schema`` when its cohort is empty."""
    def wrap(job):
        @wraps(job)
        def run(spark: SparkSession, *args, **kw) -> DataFrame:
            try:
                return job(spark, *args, **kw)
            except EmptyCohort:
                return spark.createDataFrame([], schema)
        return run
    return wrap


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written model table, derived from the mortality cohort."""
    return keep(spark, FE.model_table(build_mortality_cohort(spark, data_dir)), "model-table")


def _rows_to_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    table = build_model_table(spark, data_dir)
    if table.isEmpty():
        raise EmptyCohort("the model table has no rows")
    return table


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible-age cohort rows with the study's features and 0/1 label."""
    return build_model_table(spark, data_dir)


def _matrix(spark: SparkSession, data_dir: str, categorical=FE.FULL_CATEGORICAL, rows=_rows_to_fit):
    table = rows(spark, data_dir)
    prep = FE.fit_preparation(table, categorical, FE.NUMERIC)
    return table, prep, prep.transform(table)


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features: filled, one-hot encoded categories and standardised age."""
    return round_results(_matrix(spark, data_dir, rows=build_model_table)[2])


def polynomial_features(spark: SparkSession, data_dir: str, degree: int = 1) -> DataFrame:
    """Feature vectors expanded to the given degree with a bias column first."""
    return round_results(FE.with_bias(_matrix(spark, data_dir, rows=build_model_table)[2], degree))


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable test, validation or train label per subject."""
    return FE.assign_split(build_model_table(spark, data_dir)).select("subject_id", "split")


def _fitted(spark: SparkSession, data_dir: str, alpha: float) -> DataFrame:
    _, _, x = _matrix(spark, data_dir)
    b, w = M.fit_linear(M.moments(x)[None], alpha)
    return x.select("subject_id", "label", M.linear_prediction("features", b, w).alias("prediction"))


@_no_rows_if_empty("subject_id bigint, label double, prediction double")
def linear_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fitted values of the label on the feature matrix."""
    return round_results(_fitted(spark, data_dir, 0.0))


@_no_rows_if_empty("subject_id bigint, label double, prediction double")
def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (penalty 1, intercept free) fitted values."""
    return round_results(_fitted(spark, data_dir, RIDGE_ALPHA))


@_no_rows_if_empty("n bigint, r2 double")
def ridge_in_sample_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared of the ridge baseline on its own fitting rows."""
    return round_results(M.r2_score(_fitted(spark, data_dir, RIDGE_ALPHA)))


@_no_rows_if_empty("alpha double, loo_mse double, chosen boolean")
def ridge_cv_alpha(spark: SparkSession, data_dir: str, alphas=RIDGE_CV_ALPHAS) -> DataFrame:
    """Leave-one-out error of each ridge penalty and the chosen one."""
    _, _, x = _matrix(spark, data_dir)
    fits = M.ridge_loo_fits(M.moments(x)[None], alphas)
    errors = M.loo_squared_errors(x, fits).groupBy("alpha").agg(F.avg("sq_error").alias("loo_mse"))
    rows = sorted(((r.alpha, r.loo_mse) for r in errors.collect()), key=lambda t: (t[1], t[0]))
    best = rows[0][0]
    return round_results(spark.createDataFrame([(a, e, a == best) for a, e in sorted(rows)],
                                               "alpha double, loo_mse double, chosen boolean"))


@_no_rows_if_empty("feature_position int, feature string, f_value double, selected boolean")
def select_k_best_features(spark: SparkSession, data_dir: str, k: int = K_BEST) -> DataFrame:
    """Univariate F statistic per feature and the k best."""
    _, prep, x = _matrix(spark, data_dir)
    scores = M.f_scores(M.moments(x)[None])
    chosen = set(_best_scored(scores, k))
    rows = [(i + 1, prep.names[i], scores[i], i in chosen) for i in range(len(scores))]
    return round_results(spark.createDataFrame(
        rows, "feature_position int, feature string, f_value double, selected boolean"))


# Tree models -------------------------------------------------------------------

def _split_vectors(spark: SparkSession, data_dir: str, categorical=FE.FULL_CATEGORICAL):
    table = FE.assign_split(_rows_to_fit(spark, data_dir))
    train_rows = table.where(F.col("split") != F.lit("test"))
    prep = FE.fit_preparation(train_rows, categorical, FE.NUMERIC)
    vec = prep.transform(table, keep=("subject_id", "label", "split")) \
        .withColumn("vec", array_to_vector("features"))
    return vec.where(F.col("split") != F.lit("test")), vec.where(F.col("split") == F.lit("test")), prep


def _tree(kind: str, **kw):
    # Deep trees remember the node of every row; otherwise each level walks all rows down from the root again.
    if kind == "decision_tree":
        return DecisionTreeRegressor(featuresCol="vec", labelCol="label", maxDepth=TREE_DEPTH, cacheNodeIds=True, seed=SEED, **kw)
    if kind == "random_forest":
        params = dict(numTrees=FOREST_TREES, featureSubsetStrategy="all", maxDepth=TREE_DEPTH, cacheNodeIds=True)
        params.update(kw)
        return RandomForestRegressor(featuresCol="vec", labelCol="label", seed=SEED, **params)
    if kind == "gradient_boosting":
        return GBTRegressor(featuresCol="vec", labelCol="label", maxIter=BOOSTING_ROUNDS, maxDepth=BOOSTING_DEPTH,
                            stepSize=BOOSTING_STEP, lossType="squared", seed=SEED, **kw)
    raise ValueError(kind)


def _r2(predictions: DataFrame) -> float | None:
    row = M.r2_score(predictions).collect()[0]
    return row.r2


@_no_rows_if_empty("model string, n_train bigint, n_test bigint, test_r2 double")
def _held_out_score(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    train, test, _ = _split_vectors(spark, data_dir)
    train = train.cache()
    model = _tree(kind).fit(train)
    r2 = _r2(model.transform(test))
    out = spark.createDataFrame([(kind, train.count(), test.count(), r2)],
                                "model string, n_train bigint, n_test bigint, test_r2 double")
    train.unpersist()
    return round_results(out)


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree fitted on non-test rows, R squared on test rows."""
    return _held_out_score(spark, data_dir, "decision_tree")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of 100 trees using all features at each split, R squared on test rows."""
    return _held_out_score(spark, data_dir, "random_forest")


def gradient_boosting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 boosting rounds of depth-3 trees, step 0.1, squared loss, R squared on test rows."""
    return _held_out_score(spark, data_dir, "gradient_boosting")


# Selection -------------------------------------------------------------------

def _best_scored(scores: list, k: int) -> list[int]:
    return sorted(range(len(scores)), key=lambda i: (scores[i] is None, -(scores[i] or 0.0), i))[:k]


def _lasso_by_folds(per_fold: dict) -> tuple[float, np.ndarray]:
    """The lasso penalty with the least held-out error, and the weights of all rows under it."""
    total = reduce(add, per_fold.values())
    alphas = M.lasso_alphas(total)
    mse = np.zeros(len(alphas))
    for held in per_fold.values():
        if total.n - held.n >= 1:
            mse += [M.mse_from_moments(held, b, w) for b, w in M.lasso_path(total - held, alphas)]
    best = alphas[int(np.argmin(mse))]
    return best, M.lasso_path(total, [best])[0][1]


def _leave_one_out_ridge(x: DataFrame, total: M.Moments, selected: list[int]) -> tuple[float, float, np.ndarray]:
    """Penalty with the least leave-one-out error, intercept and weights of ridge on the selected features."""
    sub = x.select("label", F.array(*[F.col("features")[i] for i in selected]).alias("features"))
    fits = M.ridge_loo_fits(total.restrict(selected), RIDGE_CV_ALPHAS)
    errors = M.loo_squared_errors(sub, fits).groupBy("alpha").agg(F.avg("sq_error").alias("e")).collect()
    alpha = min((r.e, r.alpha) for r in errors)[1]
    return alpha, *fits[alpha][:2]


@_no_rows_if_empty("feature_position int, feature string, rank int, kept boolean, n_kept int, mean_cv_r2 double")
def rfe_cv_ranking(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Recursive elimination on least squares, with the kept count chosen by 5-fold R squared."""
    _, prep, x = _matrix(spark, data_dir)
    x = FE.assign_folds(FE.with_bias(x), folds)
    per_fold = M.moments(x, by="fold")
    fold_ids = sorted(per_fold)
    scores, best = M.rfe_cv(per_fold, fold_ids)
    total = None
    for f in fold_ids:
        total = per_fold[f] if total is None else total + per_fold[f]
    kept, dropped = M.eliminate(total, best)
    names = ["bias"] + prep.names
    rank = {i: 1 for i in kept}
    for step, i in enumerate(reversed(dropped)):
        rank[i] = step + 2
    rows = [(i + 1, names[i], rank[i], rank[i] == 1, best, scores[best - 1]) for i in range(len(names))]
    return round_results(spark.createDataFrame(
        rows, "feature_position int, feature string, rank int, kept boolean, n_kept int, mean_cv_r2 double"))


@_no_rows_if_empty("feature_position int, feature string, lasso_weight double, selected boolean, ridge_weight double, lasso_alpha double, ridge_alpha double")
def lasso_select_then_ridge(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Lasso penalty by 5-fold CV, features with weight >= 1e-5 kept, leave-one-out ridge on them."""
    _, prep, x = _matrix(spark, data_dir)
    x = FE.assign_folds(x, folds).cache()
    per_fold = M.moments(x, by="fold")
    best_alpha, lasso_w = _lasso_by_folds(per_fold)
    selected = [i for i, wt in enumerate(lasso_w) if abs(wt) >= SELECTION_THRESHOLD]
    ridge_w = {}
    ridge_alpha = None
    if selected:
        ridge_alpha, _, weights = _leave_one_out_ridge(x, reduce(add, per_fold.values()), selected)
        ridge_w = dict(zip(selected, map(float, weights)))
    x.unpersist()
    rows = [(i + 1, prep.names[i], float(lasso_w[i]), i in ridge_w, ridge_w.get(i), float(best_alpha), ridge_alpha)
            for i in range(len(prep.names))]
    return round_results(spark.createDataFrame(rows, "feature_position int, feature string, "
                         "lasso_weight double, selected boolean, ridge_weight double, lasso_alpha double, "
                         "ridge_alpha double"))


@_no_rows_if_empty("fold int, n_train bigint, n_test bigint, r2 double")
def cross_validated_r2(spark: SparkSession, data_dir: str, folds: int = FOLDS,
                       categorical=FE.FULL_CATEGORICAL) -> DataFrame:
    """Five-fold R squared of ridge, refitting the feature preparation on each training part."""
    table = FE.assign_folds(_rows_to_fit(spark, data_dir), folds).cache()
    rows = []
    for f in range(folds):
        train = table.where(F.col("fold") != f)
        test = table.where(F.col("fold") == f)
        prep = FE.fit_preparation(train, categorical, FE.NUMERIC)
        fitted, scored = (M.moments(prep.transform(part)).get(None) for part in (train, test))
        r2 = M.r2_from_moments(scored, *M.fit_linear(fitted, RIDGE_ALPHA)) if fitted and scored else None
        rows.append((f, *[int(m.n) if m else 0 for m in (fitted, scored)], r2))
    table.unpersist()
    return round_results(spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, r2 double"))


def _r2_by(scored: DataFrame, *keys: str) -> list:
    """R squared of ``prediction`` for each group of rows; null where the labels are all alike."""
    y, p = F.col("label"), F.col("prediction")
    sums = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum((y - p) ** 2).alias("sse"),
                                     F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    spread = F.col("syy") - F.col("sy") ** 2 / F.col("n")
    return sums.select(*keys, F.when(spread > 0, F.lit(1.0) - F.col("sse") / spread).alias("r2")).collect()


def forest_size_scores(model, rows: DataFrame, sizes, held) -> dict:
    """R squared of the forests made of a model's first trees, by (held, size).

    The trees of a forest are independent of each other, so its first n are a
    forest of n trees, and one fit scores every size. ``held`` is a boolean
    column that separates held-out rows from those fitted on. One pass finds the
    leaf of every tree for a row; the leaves' values come from the stored model.
    """
    spark, sizes = rows.sparkSession, list(sizes)
    path = fresh_dir(spark, "forest")
    model.save(path)
    # Nodes are numbered in the order in which the model counts its leaves.
    leaves = spark.read.parquet(f"{path}/data").where("nodeData.leftChild < 0") \
        .select("treeID", "nodeData.id", "nodeData.prediction").toPandas().sort_values(["treeID", "id"])
    starts = np.searchsorted(leaves["treeID"], np.arange(model.getNumTrees))
    values = spark.sparkContext.broadcast(leaves["prediction"].to_numpy())

    @F.pandas_udf("array<double>")
    def predictions(leaf: pd.Series) -> pd.Series:
        votes = values.value[np.vstack(leaf).astype(int) + starts] if len(leaf) else np.zeros((0, len(starts)))
        return pd.Series(list(votes.cumsum(axis=1)[:, np.array(sizes) - 1] / sizes))

    found = model.setLeafCol("leaf").transform(rows).select("label", held.alias("held"), predictions(vector_to_array("leaf")).alias("by_size"))
    scored = found.select("label", "held", F.posexplode("by_size").alias("size", "prediction"))
    scores = {(r.held, sizes[r.size]): r.r2 for r in _r2_by(scored, "held", "size")}
    model.clear(model.leafCol)
    values.destroy()
    return scores


@_no_rows_if_empty("num_trees int, max_features int, cv_r2 double, train_r2 double, best boolean, validation_r2 double, test_r2 double")
def forest_grid_search(spark: SparkSession, data_dir: str, trees=GRID_TREES, features=GRID_FEATURES,
                       folds: int = FOLDS) -> DataFrame:
    """Cross-validated grid over forest size and features per split; best refitted and scored.

    One row per grid point with its mean R squared over the non-empty folds
    of the training rows, on the rows held out (``cv_r2``) and on those fitted
    on (``train_r2``). The best point also carries the validation R squared of
    its forest refitted on all training rows, and the test R squared after
    another refit on all rows but the test rows. The largest forest is fitted
    once per feature count and fold and scores all sizes; fits run side by
    side as independent Spark jobs.
    """
    table = FE.assign_split(_rows_to_fit(spark, data_dir))
    fit_rows = table.where(F.col("split") == F.lit("train"))
    prep = FE.fit_preparation(fit_rows, FE.FULL_CATEGORICAL, FE.NUMERIC)
    vec = prep.transform(table, keep=("subject_id", "label", "split")).withColumn("vec", array_to_vector("features"))
    train = FE.assign_folds(vec.where(F.col("split") == F.lit("train")), folds).cache()
    fold_ids = sorted(r.fold for r in train.select("fold").distinct().collect())
    n_features = len(prep.names)
    grid = [(nt, k) for nt in trees for k in features]

    def forest(nt: int, k: int):
        return _tree("random_forest", numTrees=nt, featureSubsetStrategy=str(min(k, n_features)))

    def run(job):
        k, f = job
        model = forest(max(trees), k).fit(train.where(F.col("fold") != f))
        return forest_size_scores(model, train, trees, F.col("fold") == f)

    jobs = [(k, f) for k in features for f in fold_ids if len(fold_ids) > 1]
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        scores = dict(zip(jobs, pool.map(run, jobs)))

    def over_folds(held: bool) -> dict:
        return {(nt, k): _mean([scores[k, f].get((held, nt)) for f in fold_ids if (k, f) in scores]) for nt, k in grid}

    cv, fitted = over_folds(True), over_folds(False)
    best = max(grid, key=lambda g: (cv[g] if cv[g] is not None else -np.inf, -g[0], -g[1]))
    val_r2 = _r2(forest(*best).fit(train).transform(vec.where(F.col("split") == F.lit("validation"))))
    test_r2 = _r2(forest(*best).fit(vec.where(F.col("split") != F.lit("test")))
                  .transform(vec.where(F.col("split") == F.lit("test"))))
    train.unpersist()
    rows = [(*g, cv[g], fitted[g], g == best, val_r2 if g == best else None, test_r2 if g == best else None) for g in grid]
    return round_results(spark.createDataFrame(rows, "num_trees int, max_features int, cv_r2 double, train_r2 double, "
                                               "best boolean, validation_r2 double, test_r2 double"))


@_no_rows_if_empty("feature string, repeat int, r2_drop double, mean_r2_drop double, importance_rank int")
def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = PERMUTATION_REPEATS) -> DataFrame:
    """Drop in training R squared of the fitted forest when one raw column is shuffled.

    The rows are numbered once in a random order, and every repeat deals a
    column's values out by another permutation of these numbers.
    """
    table = FE.assign_split(_rows_to_fit(spark, data_dir))
    train = table.where(F.col("split") != F.lit("test")).drop("split").cache()
    prep = FE.fit_preparation(train, FE.FULL_CATEGORICAL, FE.NUMERIC)

    def vectors(df):
        return prep.transform(df, keep=("subject_id", "label", "feature", "repeat")) \
            .withColumn("vec", array_to_vector("features"))

    base = train.withColumn("feature", F.lit(None).cast("string")).withColumn("repeat", F.lit(0))
    model = _tree("random_forest").fit(vectors(base))
    numbered = number_rows(train, F.xxhash64(F.lit(SEED), "subject_id"), F.col("subject_id"))
    allv = base
    for col in FE.FULL_CATEGORICAL + FE.NUMERIC:
        allv = allv.unionByName(shuffled_column(numbered, col, repeats, SEED).drop("number").withColumn("feature", F.lit(col)))
    results = _r2_by(model.transform(vectors(allv)), "feature", "repeat")
    train.unpersist()
    baseline = next(r.r2 for r in results if r.feature is None)
    drops = {}
    for r in results:
        if r.feature is not None:
            drops.setdefault(r.feature, []).append((r.repeat, baseline - r.r2))
    means = {f: float(np.mean([d for _, d in v])) for f, v in drops.items()}
    order = sorted(means, key=lambda f: (-means[f], f))
    rows = [(f, rep, d, means[f], order.index(f) + 1) for f, v in drops.items() for rep, d in sorted(v)]
    return round_results(spark.createDataFrame(
        rows, "feature string, repeat int, r2_drop double, mean_r2_drop double, importance_rank int"))


def _linear_score(kind: str, fitted: DataFrame, per_fold: dict, held: M.Moments | None) -> float | None:
    """R squared on the rows behind ``held`` of a linear model of ``fitted``, whose moments by fold are given."""
    if held is None:
        return None
    total = reduce(add, per_fold.values())
    if kind in ("linear_regression", "ridge"):
        return M.r2_from_moments(held, *M.fit_linear(total, RIDGE_ALPHA if kind == "ridge" else 0.0))
    if kind == "elimination_then_ridge":
        selected = M.eliminate(total, M.rfe_cv(per_fold, sorted(per_fold))[1])[0]
    elif kind == "best_two_then_ridge":
        selected = _best_scored(M.f_scores(total), 2)
    else:
        selected = [i for i, w in enumerate(_lasso_by_folds(per_fold)[1]) if abs(w) >= SELECTION_THRESHOLD]
    if not selected:  # the mean alone
        return M.r2_from_moments(held.restrict([]), total.zty[0] / total.n, np.zeros(0))
    return M.r2_from_moments(held.restrict(selected), *_leave_one_out_ridge(fitted, total, selected)[1:])


@_no_rows_if_empty("model string, feature_set string, cv_r2 double, test_r2 double")
def model_comparison(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Cross-validated and test R squared of every model on the full and reduced feature sets.

    Each fold is scored by models that never saw it: the preparation, the
    selected features and the penalties all come from the other folds.
    """
    table = FE.assign_folds(FE.assign_split(_rows_to_fit(spark, data_dir)), folds).cache()
    fit_rows = table.where(F.col("split") != F.lit("test"))
    fold_ids = sorted(r.fold for r in fit_rows.select("fold").distinct().collect())
    parts = {f: (fit_rows.where(F.col("fold") != f), fit_rows.where(F.col("fold") == f)) for f in fold_ids if len(fold_ids) > 1}
    parts[None] = fit_rows, table.where(F.col("split") == F.lit("test"))
    rows = []
    for set_name, cats in (("full", FE.FULL_CATEGORICAL), ("reduced", FE.REDUCED_CATEGORICAL)):
        def prepare(part):
            prep = FE.fit_preparation(parts[part][0], cats, FE.NUMERIC)
            fitted, held = (prep.transform(x, keep=("label", "fold")).withColumn("vec", array_to_vector("features")).cache()
                            for x in parts[part])
            return fitted, held, M.moments(fitted, by="fold"), M.moments(held).get(None)

        def run(job):
            kind, part = job
            fitted, held, per_fold, held_moments = prepared[part]
            if kind in TREE_MODELS:
                return _r2(_tree(kind).fit(fitted).transform(held))
            return _linear_score(kind, fitted, per_fold, held_moments)

        # Fits are independent Spark jobs; run them side by side like a parallel model search.
        jobs = [(kind, part) for kind in LINEAR_MODELS + TREE_MODELS for part in parts]
        with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
            prepared = dict(zip(parts, pool.map(prepare, parts)))
            scores = dict(zip(jobs, pool.map(run, jobs)))
        for fitted, held, *_ in prepared.values():
            fitted.unpersist()
            held.unpersist()
        for kind in LINEAR_MODELS + TREE_MODELS:
            rows.append((kind, set_name, _mean([scores[kind, f] for f in parts if f is not None]), scores[kind, None]))
    table.unpersist()
    return round_results(spark.createDataFrame(rows, "model string, feature_set string, cv_r2 double, test_r2 double"))


def _mean(values):
    vals = [v for v in values if v is not None]
    return float(np.mean(vals)) if vals else None


# The same results in DuckDB SQL ----------------------------------------------

MODEL_TABLE_SQL = f"""
SELECT subject_id, first_careunit, admission_location, insurance, ethnicity, gender, disease, age,
  CAST(mortality_withinthirtydays AS DOUBLE) AS label
FROM ({MORTALITY_COHORT_SQL}) WHERE age < 120
"""
