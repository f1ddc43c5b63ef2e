import os
import random

import numpy as np
import pandas as pd
from reference import ordered, sql_rows

from contrail.llm import queries
from contrail.llm.filter_audit import FILTERS, audit_filters, bit_counts

DOCS = "doc_id long, text string, lang string, part string, kept int"
LABELS = "doc_id long, quality int, toxic int, lang string"


def made_up_rows():
    rng = random.Random(3)
    words = ["ab", "Cd", "EFGH", "é", "x$", "ñ.", "plain"]
    texts = [" ".join(rng.choice(words[:rng.randint(1, 7)]) + str(rng.randrange(rng.choice([1, 999]))) for _ in range(rng.choice([3, 99, 100, 140])))
             for _ in range(60)]
    texts += rng.choices(texts, k=40) + [None, "", " \t\n", " 　", "A" * 300_000, "b " * 200_000, None]
    rng.shuffle(texts)
    docs = [(i, t, rng.choice(["en", "fr", "", None]), "x", 1) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1]), None) for i in rng.sample(range(150), 90)]
    return docs, labels


def test_every_order_matches_sql(spark):
    docs, labels = made_up_rows()
    got = audit_filters(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS))
    want = sql_rows(queries.FILTER_INTERACTIONS_SQL, {"documents": pd.DataFrame(docs, columns=["doc_id", "text", "lang", "part", "kept"]),
                                     "labels": pd.DataFrame(labels, columns=["doc_id", "quality", "toxic", "lang"]).drop(columns="lang")})
    assert ordered(got.collect()) == want
    assert len(want) == 3 * 120 * 5


def test_stored_tables_match_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = queries.filter_interactions(spark, folder)
    assert ordered(got.collect()) == sql_rows(queries.FILTER_INTERACTIONS_SQL, {t: f"{folder}/{t}.parquet" for t in ("documents", "labels")})


def test_rows_without_or_with_repeated_ids(spark):
    docs = [(None, "a", "en"), (None, "a", "en"), (5, "a", "en"), (5, "a", "en"), (6, "a", "en"), (6, "b", "en")]
    rows = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                         spark.createDataFrame([(6, 0, 1), (6, 1, 0)], "doc_id long, quality int, toxic int"))
    first = rows.where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (5, 1, 1, 1)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert audit_filters(docs, labels).count() == 0
    one = spark.createDataFrame([(1, None, None, "x", 1)], DOCS)
    assert {(r.part, r.removed) for r in audit_filters(one, labels).where("step = 1").collect()} == {("", 0), ("", 1)}


def test_carry_save_counts_equal_plain_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 100, 4097):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert bit_counts(words).tolist() == [int((words >> np.uint32(b) & np.uint32(1)).sum()) for b in range(32)]
    assert len(FILTERS) == 5
