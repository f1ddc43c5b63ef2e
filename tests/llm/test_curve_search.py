import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import curve_search
from contrail.llm.curve_search import hilbert_keys, nearest_vectors


def exact(ids, vectors, k):
    """All distances of each query (ids divisible by 10)."""
    out = {}
    for q, v in zip(ids, vectors):
        if q % 10 == 0:
            apart = np.sqrt(((vectors - v) ** 2).sum(1))
            out[q] = [(i, d) for d, i in sorted(zip(apart, ids)) if i != q][:k]
    return out


def run(spark, rows, k=10):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string, rep int")
    out = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys, rest = hilbert_keys(grid, 3)
    steps = np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1)
    assert sorted(keys) == list(range(512)) and (steps == 1).all() and not rest.any()
    coarse, fine = hilbert_keys(grid, 3, 2)
    assert (coarse * 8 + fine == keys).all()


def test_small_table_is_exact_with_repeats_and_bad_rows(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)).astype(np.float32)
    vectors[40:90] = vectors[40]  # more equal vectors than a query asks for
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * 6, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6]
    got = run(spark, rows + [(1000 + 10 * i, v, None, None) for i, v in enumerate(bad)])
    want = exact(range(300), vectors.astype(float), 10)
    assert {q: [i for i, _ in near] for q, near in got.items()} == {q: [i for i, _ in near] for q, near in want.items()}
    assert all(abs(a[1] - b[1]) < 1e-9 for q in want for a, b in zip(got[q], want[q]))


def test_fewer_candidates_than_asked(spark):
    assert run(spark, [(10, [1.0], "", 0), (11, [3.0], "", 0), (12, [1.0, 2.0], "", 0)]) == {10: [(11, 2.0)]}
    assert run(spark, []) == {}


def recall(spark, vectors):
    got = run(spark, [(i, v.tolist(), "", 0) for i, v in enumerate(vectors)])
    want = exact(range(len(vectors)), vectors.astype(float), 10)
    assert all(len(got[q]) == 10 for q in want)
    return sum(len({i for i, _ in got[q]} & {i for i, _ in near}) for q, near in want.items()) / (10 * len(want))


@pytest.fixture()
def small_windows(monkeypatch):
    """A table of thousands is then many times larger than all least windows together."""
    monkeypatch.setattr(curve_search, "REACH", 8)
    monkeypatch.setattr(curve_search, "BLOCK_ROWS", 512)
    monkeypatch.setattr(curve_search, "BLOCK_QUERIES", 50)
    monkeypatch.setattr(curve_search, "PARTITION_ROWS", 5000)


def test_recall_holds_for_clusters_and_for_vectors_without_structure(spark, small_windows):
    rng = np.random.default_rng(2)
    clusters = rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)] * 2 + rng.normal(size=(4000, 24))
    assert recall(spark, clusters.astype(np.float32)) >= 0.9
    assert recall(spark, rng.normal(size=(4000, 32)).astype(np.float32)) >= 0.9


def test_recall_holds_where_a_third_of_the_vectors_nearly_agree(spark, small_windows):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16))
    vectors[::3] = vectors[0] + rng.normal(size=(1000, 16)) / 200
    assert recall(spark, vectors.astype(np.float32)) >= 0.9


def test_rows_that_share_an_id_count_once(spark):
    rows = [(10, [0.0, 1.0], "", 0)] * 2 + [(1, [0.0, 2.0], "", 0)] * 3 + [(2, [0.0, 4.0], "", 0), (2, [0.0, 9.0], "", 0), (None, [0.0, 1.0], "", 0)]
    assert run(spark, rows, k=2) == {10: [(1, 1.0), (2, 3.0)]}
