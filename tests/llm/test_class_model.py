import math
import random
from collections import Counter

import pytest

from contrail.llm import class_model
from contrail.llm.class_model import fit_class_model, score_texts

SPEECH = {"a": ["the", "thing", "oning", "and", "eding"], "b": ["der", "keit", "und", "ung", "schein"]}


def texts(n, seed):
    """Made-up texts in two languages."""
    rng = random.Random(seed)
    return [" ".join(rng.choice(SPEECH[kind]) + rng.choice(["", "", "."]) for _ in range(rng.randint(1, 60)))
            for kind in rng.choices("ab", k=n)]


def run(spark, learn, judge):
    table = lambda rows: spark.createDataFrame([(i, t, 0, "n") for i, t in enumerate(rows)], "doc_id long, text string, n int, word string")
    return {r.doc_id: r for r in score_texts(table(judge), *fit_class_model(table(learn))).collect()}


@pytest.mark.parametrize("frequent", [class_model.FREQUENT, 0.02])
def test_base_scores_are_exact_and_the_model_beats_them(spark, monkeypatch, frequent):
    monkeypatch.setattr(class_model, "FREQUENT", frequent)  # the larger one leaves most words to the join
    learn, judge = texts(400, 1), texts(80, 2) + [None, "", "Unseen THE x  words", "the " * 3000]
    got = run(spark, learn, judge)
    tokens = lambda t: (t or "").encode().lower().split() + [b""]
    count = Counter(w for t in learn for w in tokens(t))
    size = sum(count.values())
    for i, text in enumerate(judge):
        want = sum(math.log10((count[w] + 0.1) / (size + 0.1 * (len(count) + 1))) for w in tokens(text))
        assert got[i].base_score == pytest.approx(want)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(tokens(text)), sum(count[w] > 0 for w in tokens(text)), size)
    # Telling the two languages apart is worth about a tenth of the bits.
    assert sum(got[i].score for i in range(80)) > 0.92 * sum(got[i].base_score for i in range(80))


def test_nothing_to_learn_from(spark):
    got = run(spark, [], ["a b", None])
    assert [got[i].n_tokens for i in (0, 1)] == [3, 1] and all(math.isfinite(r.score) for r in got.values())
