"""Splits, folds, metrics and models on rows built here (flight keys are made up)."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from contrail.plans import modeling as M

BASE = dt.datetime(2019, 10, 1)


def make_rows(spark, n, seed=5, signal=True):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hour = rng.randrange(24)
        prev = int(rng.random() < 0.2)
        ts = int(rng.random() < 0.05)
        slot = int(rng.random() < 0.3)
        p = 0.05 + (0.6 * (hour >= 18) + 0.25 * prev if signal else 0.15)
        label = int(rng.random() < p)
        dep = BASE + dt.timedelta(minutes=7 * i)
        rows.append((f"N{i % 97}XY", dep, dep + dt.timedelta(hours=2), "AAA", "BBB", label, prev, hour, ts, slot))
    schema = ("tail_num string, crs_dep_datetime timestamp_ntz, crs_arr_datetime timestamp_ntz, origin string, "
              "dest string, dep_del15 int, prev_fl_del int, crs_dep_hour int, dep_thunderstorm int, arr_slot_controlled int")
    return spark.createDataFrame(rows, schema)


def test_split_is_reproducible_and_near_share(spark):
    rows = make_rows(spark, 20000)
    a = {tuple(r[:5]): r.split for r in M.assign_split(rows).collect()}
    b = {tuple(r[:5]): r.split for r in M.assign_split(rows.repartition(7)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.29 <= share <= 0.31
    other = {tuple(r[:5]): r.split for r in M.assign_split(rows, seed=7).collect()}
    assert other != a


def test_folds_balanced_within_label(spark):
    rows = make_rows(spark, 5000)
    out = M.assign_folds(rows, k=10, buckets=16)
    again = M.assign_folds(rows.repartition(5), k=10, buckets=16)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    sizes = out.groupBy("dep_del15", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r.dep_del15 == label]
        assert len(counts) == 10 and max(counts) - min(counts) <= 1
    assert out.count() == 5000


def test_report_example(spark):
    pairs = [(0, 0)] * 7 + [(0, 1), (1, 0), (1, 1)]
    df = spark.createDataFrame(pairs, "dep_del15 int, prediction int")
    rep = {r.label: r for r in M.classification_report(df).collect()}
    assert math.isclose(rep["1"].f1, 0.5) and math.isclose(rep["0"].f1, 0.875)
    assert math.isclose(rep["accuracy"].f1, 0.8) and rep["accuracy"].precision is None
    assert math.isclose(rep["macro avg"].f1, 0.6875) and math.isclose(rep["weighted avg"].f1, 0.8)
    cm = {(r.label, r.prediction): r.rows for r in M.confusion_counts(df).collect()}
    assert cm == {(0, 0): 7, (0, 1): 1, (1, 0): 1, (1, 1): 1}


def test_report_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "dep_del15 int, prediction int")
    rep = {r.label: r for r in M.classification_report(df).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].f1 == 0.0 and rep["1"].support == 0


def _exact_logistic(X, y, w):
    """Newton's method on sum(w * logloss) + 0.5 * |beta|^2, intercept unpenalized."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = Xb.T @ (w * (p - y)) + pen @ beta
        hess = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_exact_minimizer(spark):
    rows = make_rows(spark, 4000)
    weights = M.class_weight(F.col("dep_del15"), 0.3, 0.7)
    model = M.fit_logistic(M.grouped(rows, weights))
    local = rows.select(*M.FEATURES, "dep_del15").collect()
    X = np.array([[r[c] for c in M.FEATURES] for r in local], dtype=float)
    y = np.array([r.dep_del15 for r in local], dtype=float)
    w = np.where(y == 1, 0.7, 0.3)
    beta = _exact_logistic(X, y, w)
    scored = M.score(model, rows).collect()
    for r in scored[:500]:
        x = np.array([r[c] for c in M.FEATURES] + [1.0])
        exact = 1 / (1 + math.exp(-x @ beta))
        assert abs(r.probability - exact) < 1e-3


def test_tree_scores_training_shares(spark):
    rows = make_rows(spark, 4000)
    model = M.fit_tree(M.grouped(rows))
    shares = {tuple(r[:4]): r._share for r in M.combo_shares(rows).collect()}
    for r in M.score_tree(model, rows, rows).collect():
        s = shares[tuple(r[c] for c in M.FEATURES)]
        assert math.isclose(r.probability, s)
        assert r.prediction == int(s > 0.5)


def test_forest_follows_clear_shares(spark):
    rows = make_rows(spark, 6000)
    model = M.fit_forest(rows, num_trees=30, seed=3)
    shares = {tuple(r[:4]): r._share for r in M.combo_shares(rows).collect()}
    scored = M.score_forest(model, rows).collect()
    clear = [(r.prediction, shares[tuple(r[c] for c in M.FEATURES)]) for r in scored]
    clear = [(p, s) for p, s in clear if not 0.45 <= s <= 0.55]
    agree = sum(p == int(s > 0.5) for p, s in clear) / len(clear)
    assert agree >= 0.9
