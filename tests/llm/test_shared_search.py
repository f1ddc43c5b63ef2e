import os
import random

import numpy as np
import pandas as pd
import pytest
from reference import ordered, sql_rows

from contrail.llm import queries
from contrail.llm import shared_search as search

DOCS = "doc_id long, text string, item_id string, score int"


def made_up_rows():
    rng = random.Random(8)
    words = [f"w{k}" for k in range(40)] + ["É", "é", "The", "the", "a-b", "x_y", "7"]

    def text(most):
        return " ".join(words[min(int(rng.expovariate(0.1)), len(words) - 1)] for _ in range(rng.randint(0, most)))

    docs = [(i, text(rng.choice([3, 60])), "x", 0) for i in range(300)]
    docs += [(300 + i, docs[5][1], None, None) for i in range(30)] + [(400, None, "x", 1), (401, "", "x", 1), (402, "the w1 " * 100_000, "x", 1)]
    common = text(30)
    items = [(i, common + " " + text(12) if i % 2 else text(20), 5) for i in range(24)] + [(50, None, 1), (51, "...", 1), (52, "notfound", 1)]
    return docs, items


@pytest.mark.parametrize("query_bytes", [search.QUERY_BYTES, 500])
def test_ranks_match_sql(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    docs, items = made_up_rows()
    got = search.search_documents(spark.createDataFrame(docs, DOCS).repartition(5),
                                  spark.createDataFrame(items, "item_id long, text string, doc_id long"))
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    want = sql_rows(queries.BENCHMARK_MATCHES_SQL, {"documents": pd.DataFrame(docs, columns=["doc_id", "text", "x", "y"]),
                                      "benchmark": pd.DataFrame(items, columns=["item_id", "text", "z"])})
    assert ordered(got.collect()) == want and len(want) > 300


def test_stored_tables_match_sql(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = queries.benchmark_matches(spark, folder)
    assert ordered(got.collect()) == sql_rows(queries.BENCHMARK_MATCHES_SQL, {t: f"{folder}/{t}.parquet" for t in ("documents", "benchmark")})


def test_common_parts_are_added_up_once():
    texts = {str(i): [f"shared words in every query own{i} twice twice"] for i in range(8)}
    found = search.share_queries(texts)
    assert [len(r) for r in found.rest] == [2] * 8  # the common part and the query's own word
    assert len(found.pairs) == 5
    gains = np.arange(len(found.terms) * 3).reshape(-1, 3)
    names = sorted(found.terms, key=found.terms.get)
    for i, scores in enumerate(search.query_scores(found, gains)):
        own = [names.index(w.encode()) for w in texts[str(i)][0].split()]
        assert scores.tolist() == gains[own].sum(0).tolist()


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "red"), ("q", "red"), ("q", "blue"), (None, "red")], "item_id string, text string")
    found = search.search_documents(docs, items).collect()
    assert [(r.item_id, r.doc_id) for r in sorted(found, key=lambda r: r["rank"])] == [("q", 2), ("q", 1), ("q", 1)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search.search_documents(docs.limit(0), items).count() == 0
    assert search.search_documents(docs, items.limit(0)).count() == 0
