"""The registered model jobs on the small tables: exact logistic fits, tree
leaves equal to training shares, forests that follow clear shares."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.pipeline import FlightWarehouse
from contrail.plans import modeling as M
from test_models import _exact_logistic


@pytest.fixture(scope="module")
def setup(spark, data_dir):
    raw = os.path.join(data_dir, "sf0.01")
    wh = FlightWarehouse.for_folder(spark, raw)
    test = wh.test_rows().select(*M.FLIGHT_KEY, *M.FEATURES)
    return raw, wh, test


def _with_features(df, test):
    return df.join(test, M.FLIGHT_KEY).collect()


@pytest.mark.parametrize("name,w0,w1", [("logistic_regression", 1.0, 1.0), ("weighted_logistic", 0.3, 0.7)])
def test_logistic_jobs_are_exact(spark, setup, name, w0, w1):
    raw, wh, test = setup
    rows = wh.train_rows().select(*M.FEATURES, M.LABEL).collect()
    X = np.array([[r[c] for c in M.FEATURES] for r in rows], float)
    y = np.array([r[M.LABEL] for r in rows], float)
    beta = _exact_logistic(X, y, np.where(y == 1, w1, w0))
    out = _with_features(getattr(jobs, name)(spark, raw), test)
    assert len(out) == wh.test_rows().count()
    for r in out:
        p = 1 / (1 + math.exp(-(np.array([r[c] for c in M.FEATURES] + [1.0]) @ beta)))
        assert abs(r.probability - p) < 1e-3
        if abs(p - 0.5) > 1e-3:
            assert r.prediction == int(p > 0.5)


@pytest.mark.parametrize("name,w0,w1,exact", [("decision_tree", 1.0, 1.0, True), ("random_forest", 1.0, 1.0, False),
                                              ("weighted_forest", 0.33, 0.67, False)])
def test_tree_jobs_follow_shares(spark, setup, name, w0, w1, exact):
    raw, wh, test = setup
    shares = {tuple(r[:4]): r._share for r in
              M.combo_shares(wh.train_rows(), M.class_weight(F.col(M.LABEL), w0, w1)).collect()}
    clear = agree = 0
    for r in _with_features(getattr(jobs, name)(spark, raw), test):
        assert r.prediction == int(r.probability > 0.5)
        s = shares.get(tuple(r[c] for c in M.FEATURES))
        if s is None:
            continue
        if exact:
            assert math.isclose(r.probability, s)
        if not 0.45 <= s <= 0.55:
            clear += 1
            agree += r.prediction == int(s > 0.5)
    assert clear and agree / clear >= 0.9


def test_weighted_forest_report_is_stored(spark, setup):
    raw, wh, _ = setup
    jobs.weighted_forest(spark, raw)
    report = spark.read.parquet(wh.path("weighted_forest_report")).collect()
    assert {r.label for r in report} == {"0", "1", "accuracy", "macro avg", "weighted avg"}


def test_predict_delays_equals_the_final_forest(spark, setup):
    raw, _, _ = setup
    got, want = jobs.predict_delays(spark, raw), jobs.weighted_forest(spark, raw)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_default_model_reports(spark, setup):
    raw, _, _ = setup
    got = {(r.model, r.label): r for r in jobs.default_model_reports(spark, raw).collect()}
    assert len(got) == 15
    for name in ("logistic_regression", "decision_tree", "random_forest"):
        pairs = [(r[M.LABEL], r.prediction) for r in getattr(jobs, name)(spark, raw).collect()]
        for label in (0, 1):
            hit, said, there = (sum(x) for x in zip(*((a == b == label, b == label, a == label) for a, b in pairs)))
            row = got[name, str(label)]
            assert row.support == there and row.recall == pytest.approx(hit / there)
            assert row.precision == pytest.approx(hit / said if said else 0.0)
        assert got[name, "accuracy"].f1 == pytest.approx(sum(a == b for a, b in pairs) / len(pairs))
