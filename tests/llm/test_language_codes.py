import random

import pytest

from contrail.llm.language_codes import UNDETERMINED, codewords, fit_languages, identify_languages, keep_identified

SYLLABLES = {"a": ["the", "th", "ing", "er"], "b": ["sch", "ung", "ä", "ver"], "c": ["ción", "ll", "ñ", "os"],
             "d": ["eau", "é", "tre", "ç"], "e": ["ij", "oe", "cht", "aa"], "f": ["ska", "å", "ö", "gg"]}


def texts(languages, n, seed):
    """Made-up texts with a language's own syllables."""
    rng = random.Random(seed)
    word = lambda kind: "".join(rng.choice(SYLLABLES[kind]) for _ in range(rng.randint(1, 4)))
    return [(kind, " ".join(word(kind) for _ in range(rng.randint(2, 40))).capitalize()) for kind in rng.choices(languages, k=n)]


@pytest.mark.parametrize("languages", [1, 2, 4, 6, 30])
def test_codewords_are_distinct_and_useful(languages):
    code = codewords(languages)
    assert len({tuple(row) for row in code}) == languages
    assert languages == 1 or all(1 in bit and -1 in bit for bit in code.T)


@pytest.mark.parametrize("languages", ["ab", "abcdef"])
def test_held_out_accuracy_and_odd_texts(spark, languages):
    learn, judge = texts(languages, 300, 1), texts(languages, 120, 2)
    known = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(learn)] + [(-1, None, "a"), (-2, "x", None)],
                                  "doc_id long, text string, lang string")
    rows = [(i, t, "wrong", 1) for i, (_, t) in enumerate(judge)] + [(900, None, "a", 1), (901, "", "a", 1), (902, "12 %", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, ambiguous int")
    model = fit_languages(known)
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert sum(got[i].lang_pred == kind for i, (kind, _) in enumerate(judge)) >= 0.97 * len(judge)
    assert all((got[i].lang_pred, got[i].score) == (UNDETERMINED, 0) for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = keep_identified(docs, model)
    assert kept.dtypes == docs.dtypes and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.ambiguous}


def test_a_prediction_does_not_depend_on_other_rows(spark):
    model = fit_languages(spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(texts("abcd", 80, 3))], "doc_id int, text string, lang string"))
    some = [t for _, t in texts("abcd", 30, 4)]
    together = model.predict(some)
    assert [model.predict([t])[0][0] for t in some] == together[0]
    assert [model.predict([t])[1][0] for t in some] == pytest.approx(together[1].tolist())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert identify_languages(docs, model).first().lang_pred == UNDETERMINED and keep_identified(docs, model).count() == 0
