import random

import numpy as np
import pytest

from contrail.llm.quality_trees import STATISTICS, BoostedTrees, fit_quality, score_quality, statistics


def text(good, rng):
    """Made-up prose, or the same words between marks or repeated."""
    words = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
    return " ".join(words) + "." if good else rng.choice([" | ".join(words), "%%% ".join(words), " ".join(words[:2] * 30)])


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, text(i % 3 > 0, rng), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, 0, 0.5) for i, t, _ in rows] + [(2000, None, 0, 0.5), (2001, "", 0, 0.5), (2002, "a" * 200_000, 0, 0.5)],
                                 "doc_id long, text string, label int, score double")
    labels = spark.createDataFrame([(i, q, 1) for i, _, q in rows[:600]] + [(2000, None, 1), (None, 1, 1)], "doc_id long, quality int, text int")
    got = {r.doc_id: r for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(got) == 903 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert sum(got[i].predicted == q for i, _, q in rows[600:]) >= 0.95 * 300


def test_no_labels_give_even_scores(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(docs, model).first().score == 0.5


def test_array_traversal_equals_walking_each_tree():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(500, STATISTICS)).astype(np.float32)
    model = BoostedTrees(rows, (rows[:, 3] * rows[:, 5] > 0).astype(float))
    assert ((model.score(rows) > 0.5) == (rows[:, 3] * rows[:, 5] > 0)).mean() > 0.9
    for row, score in zip(rows[:20], model.score(rows)):
        margin = model.base
        for feature, above, leaf in zip(model.feature, model.above, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > above[node] else 1)
            margin += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_statistics_of_blank_texts_are_zero():
    assert not statistics([b"", b" \n"]).any()
