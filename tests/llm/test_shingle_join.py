import random
from itertools import combinations

import numpy as np
import pytest

from contrail.llm import shingle_join as join


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(docs, percent=80):
    """Smallest id reachable from each document, by comparing all pairs."""
    sets, least = [shingle_set(t) for _, t in docs], {i: i for i, _ in docs}
    links = [(a[0], b[0]) for (a, x), (b, y) in combinations(zip(docs, sets), 2) if x and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return {i: (len(s), least[i]) for (i, _), s in zip(docs, sets)}


def made_up_docs(rng):
    def text(n):
        return [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(9)) for _ in range(n)]

    line, docs = text(12), []
    for n in [1, 3, 4, 5, 6, 9, 14, 30, 60, 120] * 3:
        base = text(n) + (line if rng.random() < 0.5 else [])
        for edits in [0, 0, 0, 1, 1, 2, 3, 4]:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(["X", "y", "Z"])
            docs.append(" ".join(copy))
    cluster = text(150)
    for _ in range(60):  # many near copies, of which few are alike enough
        copy = list(cluster)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(len(copy))] = f"n{rng.randrange(999)}"
        docs.append(" ".join(copy))
    docs += [None, "", " \n", "A1 b2", "a1  B2", " ", "lone " * 200_000, "lone " * 5]
    rng.shuffle(docs)
    return list(enumerate(docs, 100))


@pytest.mark.parametrize("slice_size,frequent", [(join.SLICE, join.FREQUENT), (500, 10_000_000), (2000, 1)])
def test_components_match_all_pairs(spark, monkeypatch, slice_size, frequent):
    monkeypatch.setattr(join, "SLICE", slice_size)
    monkeypatch.setattr(join, "FREQUENT", frequent)
    docs = made_up_docs(random.Random(slice_size))
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, key int, content string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join.similar_documents(table.repartition(5)).collect()}
    want = components(docs)
    assert found == want
    assert 10 < len({c for _, c in want.values()}) < len(want) - 100


def test_bit_maps_rule_out_no_similar_set():
    rng = np.random.default_rng(3)
    sets = []
    for size in [1, 3, 60, 64, 65, 70, 250, 260, 300]:
        base = rng.integers(0, 1 << 60, size)
        sets += [base, np.append(base, rng.integers(0, 1 << 60, size // 5)), rng.integers(0, 1 << 60, size)]
    kept = join.with_partner(np.array([len(s) for s in sets]), [join.parities(s) for s in sets], 80)
    for i, a in enumerate(sets):
        similar = [5 * len(np.intersect1d(a, b)) >= 4 * len(np.union1d(a, b)) for k, b in enumerate(sets) if k != i]
        assert kept[i] or not any(similar)
    assert not kept[2:].all()


def test_sets_that_differ_behind_an_equal_prefix(spark):
    words = [f"w{i}" for i in range(80)]
    docs = [(i, " ".join(words[:40] + [f"v{i}"] + words[41:])) for i in range(6)]
    for text in docs:
        docs = docs if text in docs else [*docs, text]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join.similar_documents(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == components(docs) and {c for _, c in found.values()} == {0}


def test_repeated_ids_are_one_document(spark):
    words = [" ".join(f"{c}{i}" for i in range(30)) for c in "ab"]
    docs = [(7, words[0]), (7, words[1]), (8, words[0] + " x"), (9, words[1] + " x"), (None, "alone"), (None, None)]
    found = join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (7, 7), (7, 7), (8, 7), (9, 7)]


def test_empty_table(spark):
    assert join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
