"""Modelling: linear fits against NumPy, selection on planted signals, split laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_dir
from trellis.operators import features as FE
from trellis.plans import study as J

CLINICAL = ["admissions", "patients", "icustays", "diagnoses_icd"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_table_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_matches_sql(J.model_table(spark, d), J.MODEL_TABLE_SQL, d, CLINICAL)


def _xy(spark, x, y):
    rows = [(i, [float(v) for v in xi], float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "subject_id long, features array<double>, label double")


def _planted(spark, n=400):
    rng = np.random.default_rng(42)
    x = rng.normal(size=(n, 5))
    y = 3 * x[:, 0] - 2 * x[:, 1] + rng.normal(scale=0.5, size=n)
    return _xy(spark, x, y)


def test_first_trees_of_a_forest_score_every_size(spark):
    df = _planted(spark).withColumn("vec", array_to_vector("features")).withColumn("fold", F.col("subject_id") % 4)
    held = F.col("fold") == 0
    model = J._tree("random_forest", numTrees=12).fit(df.where(~held))
    scores = J.forest_size_scores(model, df, (4, 12), held)
    assert set(scores) == {(h, n) for h in (True, False) for n in (4, 12)}
    assert scores[True, 12] == pytest.approx(J._r2(model.transform(df.where(held))))
    assert scores[False, 12] == pytest.approx(J._r2(model.transform(df.where(~held))))
    assert 0.6 < scores[True, 4] < scores[False, 4]


def test_forest_sizes_are_scored_in_one_pass(spark, monkeypatch):
    df = _planted(spark).withColumn("vec", array_to_vector("features"))
    model = J._tree("random_forest", numTrees=6, maxDepth=4).fit(df)
    one_tree = J._r2(model.trees[0].setFeaturesCol("vec").transform(df))
    monkeypatch.setattr(DecisionTreeRegressionModel, "transform", lambda *_: pytest.fail("a pass for a single tree"))
    assert J.forest_size_scores(model, df, (1, 6), F.lit(False))[False, 1] == pytest.approx(one_tree)


def test_forest_grid_search_scores_every_point(spark):
    rows = J.forest_grid_search(spark, data_dir("sf0.001"), trees=(4, 8), features=(3, 5), folds=2).collect()
    assert {(r.num_trees, r.max_features) for r in rows} == {(4, 3), (4, 5), (8, 3), (8, 5)}
    (best,) = [r for r in rows if r.best]
    assert best.cv_r2 == max(r.cv_r2 for r in rows)
    assert all(r.train_r2 > r.cv_r2 for r in rows)
    assert all(r.validation_r2 is None and r.test_r2 is None for r in rows if r is not best)


def test_preparation_fits_on_training_rows(spark):
    train = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("c", 10.0), (None, None)],
                                  "cat string, age double")
    prep = FE.fit_preparation(train, ["cat"], ["age"])
    assert prep.levels["cat"] == ["a", "b", "c", "missing_value"]
    assert prep.medians["age"] == pytest.approx(2.5)
    other = spark.createDataFrame([("c", 4.0), ("zz", None)], "cat string, age double")
    got = [r.features for r in other.select(prep.features().alias("features")).collect()]
    assert got[0][:4] == [0.0, 0.0, 1.0, 0.0] and got[1][:4] == [0.0, 0.0, 0.0, 0.0]
    mean = np.mean([1, 2, 3, 10, 2.5])
    sd = np.std([1, 2, 3, 10, 2.5])
    assert got[0][4] == pytest.approx((4 - mean) / sd) and got[1][4] == pytest.approx((2.5 - mean) / sd)


def test_bias_column(spark):
    df = spark.createDataFrame([(1, [2.0, 3.0])], "subject_id long, features array<double>")
    assert FE.with_bias(df).collect()[0].features == [1.0, 2.0, 3.0]
    assert FE.with_bias(df, 2).collect()[0].features == [1.0, 2.0, 4.0, 3.0, 6.0, 9.0]


def test_split_is_repeatable_and_independent_of_partitioning(spark):
    df = spark.range(20000).withColumnRenamed("id", "subject_id")
    a = FE.assign_split(df)
    b = FE.assign_split(df.repartition(7))
    joined = a.join(b.withColumnRenamed("split", "s2"), "subject_id")
    assert joined.where(F.col("split") != F.col("s2")).count() == 0
    shares = {r.split: r["count"] / 20000 for r in a.groupBy("split").count().collect()}
    assert shares["test"] == pytest.approx(0.33, abs=0.02)
    assert shares["validation"] == pytest.approx(0.67 * 0.33, abs=0.02)


@pytest.mark.parametrize("job", [J.model_feature_matrix, J.polynomial_features, J.train_test_assignment,
                                 J.linear_regression_predictions, J.ridge_predictions, J.ridge_in_sample_r2,
                                 J.ridge_cv_alpha, J.select_k_best_features, J.rfe_cv_ranking,
                                 J.lasso_select_then_ridge, J.cross_validated_r2, J.decision_tree_model])
def test_jobs_run_on_odd_tables(spark, job):
    out = job(spark, data_dir("odd"))
    assert out.count() >= 1


def test_ridge_predictions_match_numpy_on_odd_tables(spark):
    d = data_dir("odd")
    x = J.model_feature_matrix(spark, d).orderBy("subject_id").collect()
    X = np.array([r.features for r in x])
    y = np.array([r.label for r in x])
    z = np.hstack([np.ones((len(X), 1)), X])
    dmat = np.diag([0.0] + [1.0] * X.shape[1])
    beta = np.linalg.solve(z.T @ z + dmat, z.T @ y)
    got = np.array([r.prediction for r in J.ridge_predictions(spark, d).orderBy("subject_id").collect()])
    assert np.allclose(got, z @ beta, atol=1e-5)


def test_comparison_has_every_linear_model_and_prepares_each_fold_anew(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, *[f"{c[0]}{rng.integers(3)}" for c in FE.FULL_CATEGORICAL], None if rng.random() < 0.4 else float(rng.exponential(30)))
            for i in range(240)]
    rows = [(*r, float((r[-1] or 0.0) / 60 + (r[2] == "a1") + rng.normal() / 2 > 0.8)) for r in rows]
    columns = ", ".join(f"{c} string" for c in FE.FULL_CATEGORICAL)
    table = spark.createDataFrame(rows, f"subject_id long, {columns}, age double, label double").cache()
    monkeypatch.setattr(J, "TREE_MODELS", ())
    monkeypatch.setattr(J, "build_model_table", lambda *_: table)
    got = {(r.model, r.feature_set): r for r in J.model_comparison(spark, "").collect()}
    assert set(got) == {(m, s) for s in ("full", "reduced") for m in (
        "linear_regression", "ridge", "elimination_then_ridge", "best_two_then_ridge", "lasso_then_ridge")}
    assert all(r.cv_r2 is not None and r.test_r2 > 0 for r in got.values())
    monkeypatch.setattr(J, "build_model_table", lambda *_: FE.assign_split(table).where("split <> 'test'").drop("split"))
    folds = [r.r2 for r in J.cross_validated_r2(spark, "").collect()]
    assert got["ridge", "full"].cv_r2 == pytest.approx(np.mean(folds), abs=3e-6)


def test_lasso_selection_returns_the_ridge_weights_of_selected_features(spark, monkeypatch):
    rows = [(i, "FM"[i % 2], 30.0 + i % 50, float(i % 2 and i % 10 > 1)) for i in range(200)]
    table = spark.createDataFrame(rows, "subject_id long, gender string, age double, label double").select("*", *[
        F.lit("same").alias(c) for c in FE.FULL_CATEGORICAL if c != "gender"])
    monkeypatch.setattr(J, "build_model_table", lambda *_: table)
    got = J.lasso_select_then_ridge(spark, "").collect()
    assert any(r.selected for r in got)
    assert all((r.ridge_weight is not None) == r.selected for r in got)


@pytest.mark.parametrize("kind", ["decision_tree", "random_forest"])
def test_deep_trees_remember_the_node_of_every_row(spark, kind):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(80, 2))
    rows = _xy(spark, x, x[:, 0] > 0.3 * x[:, 1]).withColumn("vec", array_to_vector("features")).coalesce(1).cache()
    tree = J._tree(kind, **({"numTrees": 5} if kind == "random_forest" else {}))
    assert tree.getCacheNodeIds()
    assert tree.fit(rows).toDebugString.split("\n")[1:] == tree.copy({tree.cacheNodeIds: False}).fit(rows).toDebugString.split("\n")[1:]
