"""Fold scores against direct computation, and the choice among class weights."""

import os

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F
from test_models import make_rows

from contrail import jobs
from contrail.pipeline import FlightWarehouse
from contrail.plans import modeling as M

FOLDS = 3


@pytest.fixture(scope="module")
def folded(spark):
    # Few values only, so that every combination of features occurs in all folds.
    rows = make_rows(spark, 1200).withColumns({"crs_dep_hour": F.when(F.col("crs_dep_hour") < 14, 3).otherwise(20),
                                               "dep_thunderstorm": F.lit(0)})
    return M.assign_folds(rows, FOLDS, M.DEFAULT_SEED).cache()


def f1(pairs):
    tp, wrong = sum(a and b for a, b in pairs), sum(a != b for a, b in pairs)
    return 2 * tp / (2 * tp + wrong) if tp else 0.0


def test_tree_and_logistic_scores(spark, folded):
    got = {m: (k, score) for m, k, score in M.cross_validated_f1(folded, FOLDS, num_trees=5)}
    rows, tree, logistic = folded.select("fold", *M.FEATURES, M.LABEL).collect(), [], []
    for i in range(FOLDS):
        labels = {}
        for r in rows:
            if r.fold != i:
                labels.setdefault(tuple(r[1:-1]), []).append(r[-1])
        tree.append(f1([(r[-1], sum(n := labels.get(tuple(r[1:-1]), [0])) > len(n) / 2) for r in rows if r.fold == i]))
        model = M.fit_logistic(M.grouped(folded.filter(F.col("fold") != i)))
        logistic.append(f1([(r[M.LABEL], r.prediction) for r in M.score(model, folded.filter(F.col("fold") == i)).collect()]))
    assert got["decision_tree"] == (FOLDS, pytest.approx(sum(tree) / FOLDS))
    assert got["logistic_regression"] == (FOLDS, pytest.approx(sum(logistic) / FOLDS))
    assert set(got) == {"decision_tree", "logistic_regression", "random_forest"}


def test_forest_scores_equal_single_fits(spark, folded):
    weights = [(1.0, 1.0), (0.2, 0.8)]
    got = M.forest_fold_f1(M.fold_counts(folded), FOLDS, 7, M.DEFAULT_SEED, weights)
    for pair in weights:
        want = []
        for i in range(FOLDS):
            nodes = M.fit_forest(folded.filter(F.col("fold") != i), 7, M.DEFAULT_SEED, pair)
            want.append(f1([(r[M.LABEL], r.prediction) for r in M.score_forest(nodes, folded.filter(F.col("fold") == i)).collect()]))
        assert got[pair[1]] == pytest.approx(sum(want) / FOLDS) and min(want) > 0


def test_ties_go_to_the_larger_weight(spark, folded):
    clear = folded.withColumn(M.LABEL, (F.col("crs_dep_hour") == 20).cast("int"))
    rows = M.grid_search(clear, "logistic", [0.4, 0.6, 0.5], FOLDS)
    assert [(w1, best) for w1, _, _, _, best in rows] == [(0.4, 0), (0.6, 1), (0.5, 0)]
    assert all(score == 1.0 for *_, score, _ in rows)


def test_registered_search_stores_its_best_model(spark, data_dir, monkeypatch):
    raw = os.path.join(data_dir, "sf0.001")
    monkeypatch.setattr(M, "LOGISTIC_GRID", [0.5, 0.8])
    search, searched = M.grid_search, []
    monkeypatch.setattr(M, "grid_search", lambda folded, *rest: searched.append(folded.is_cached) or search(folded, *rest))
    rows = jobs.grid_search_logistic(spark, raw).collect()
    assert len(rows) == 2 and sum(r.best for r in rows) == 1
    assert searched == [False]  # rows are counted, not kept
    model = LogisticRegressionModel.load(FlightWarehouse.for_folder(spark, raw).path("best_logistic_model"))
    assert model.numFeatures == len(M.FEATURES)


def test_forest_search_stores_its_best_model(spark, data_dir):
    raw = os.path.join(data_dir, "sf0.01")
    rows = jobs.grid_search_forest(spark, raw).collect()
    assert [r.w1 for r in rows] == [0.8, 0.75, 0.7, 0.65] and {r.folds for r in rows} == {5}
    best, = (r for r in rows if r.best)
    assert (best.f1, best.w1) == max((r.f1, r.w1) for r in rows)
    wh = FlightWarehouse.for_folder(spark, raw)
    nodes = spark.read.parquet(wh.path("best_forest_model"))
    assert nodes.select("tree").distinct().count() == M.DEFAULT_TREES
    refit = M.fit_forest(wh.train_rows(), M.DEFAULT_TREES, M.DEFAULT_SEED, (1.0 - best.w1, best.w1))
    stored = M.score_forest(nodes, wh.test_rows()).select(*M.FLIGHT_KEY, "prediction")
    assert stored.exceptAll(M.score_forest(refit, wh.test_rows()).select(*M.FLIGHT_KEY, "prediction")).count() == 0
