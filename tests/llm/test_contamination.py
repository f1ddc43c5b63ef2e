import random

from contrail.llm.contamination import WINDOW, WORD_BYTES, find_contamination


def words(text):
    return (text or "").encode().translate(WORD_BYTES).split()


def expected(docs, items):
    """Every window of every item looked up at every position."""
    found = {}
    for doc, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(WINDOW, len(p))
            known = {tuple(p[i:i + size]) for i in range(len(p) - size + 1)} if p else set()
            for i in range(len(w) - size + 1 if known else 0):
                if tuple(w[i:i + size]) in known:
                    hit.update(range(i, i + size))
                    ids.add(str(item))
        found[doc] = (len(w), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(w))
    return found


def test_matches_brute_force(spark):
    rng = random.Random(3)
    # Few distinct words, so that partial matches and ties are common.
    text = lambda n: " ".join(rng.choice(["a", "B", "c,", "d-e", "é"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 4, 7, 13, 14, 40]))) for i in range(12)] + [(90, None), (91, ""), (5, text(20))]
    docs = [(i, text(rng.randint(0, 60)) + " " + (rng.choice(items)[1] or "") + " " + text(9)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "...")]
    got = find_contamination(
        spark.createDataFrame([(d, t, "x", "y") for d, t in docs], "doc_id long, text string, item_id string, words string"),
        spark.createDataFrame(items, "item_id int, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in got.collect()} == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r) for r in find_contamination(docs, items).collect()] == [(1, 2, 0, [], False)]
    assert find_contamination(docs.limit(0), items).count() == 0
