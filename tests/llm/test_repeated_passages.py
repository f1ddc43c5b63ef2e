import hashlib
import random

import pytest

from contrail.llm import repeated_passages as rep


def slow(docs):
    """Every 50-byte string looked up in all documents with a smaller id."""
    first = {}
    for i, text in docs:
        b = (text or "").encode()
        for s in range(len(b) - 49):
            first[b[s:s + 50]] = min(i, first.get(b[s:s + 50], i))
    out = {}
    for i, text in docs:
        b, gone = (text or "").encode(), set()
        for s in range(len(b) - 49):
            if first[b[s:s + 50]] < i:
                gone.update(range(s, s + 50))
        kept = bytes(c for k, c in enumerate(b) if k not in gone)
        out[i] = (len(b), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore"))
    return out


@pytest.fixture(scope="module")
def docs():
    """Made-up texts that share whole copies, edited copies, passages and repeating lines."""
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice(["an", "é", "th", "o", "ing", "s"]) for _ in range(rng.randint(1, 4))) for _ in range(n))
    passage, line = prose(30), prose(9)
    texts = [prose(rng.randint(1, 80)) for _ in range(50)]
    texts += [prose(5) + passage[rng.randint(0, 9):] + prose(5) for _ in range(15)] + [passage[:49], passage[:50], passage[3:53]]
    texts += [prose(8) + "\n" + line + "\n" + prose(8) for _ in range(20)] + ["x" * 200, "y" + "x" * 120, "ab" * 60, None, "", "é" * 80]
    texts += [t[:k] + "#" + t[k:] for t in texts[:30] for k in [rng.randint(0, len(t))]] + texts[:10]
    rng.shuffle(texts)
    return [(i * 7 - 300, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("shard,merged,ranges", [(1 << 20, 1 << 22, 100), (700, 2500, 100), (700, 2500, 4)])
def test_matches_brute_force(spark, monkeypatch, docs, shard, merged, ranges):
    monkeypatch.setattr(rep, "RANGES", ranges)
    monkeypatch.setattr(rep, "SHARD_BYTES", shard)
    monkeypatch.setattr(rep, "MERGED_BYTES", merged)
    want = slow(docs)
    table = spark.createDataFrame([(t, i, i % 5, "k") for i, t in docs], "text string, doc_id long, place int, rest string")
    got = {r.doc_id: tuple(r)[1:] for r in rep.repeat_digests(table).collect()}
    assert got == {i: w[:4] for i, w in want.items()}
    rows = rep.remove_repeats(table).collect()
    assert {r.doc_id: (r.text, r.place, r.rest) for r in rows} == {i: (w[4], i % 5, "k") for i, w in want.items()}


def test_shared_and_missing_ids_and_empty_table(spark):
    text = "0123456789" * 6
    table = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 9, r.n_removed) for r in rep.repeat_digests(table).collect()) == [(1, 0), (1, 0), (9, 60)]
    assert rep.repeat_digests(table.limit(0)).count() == 0


@pytest.mark.parametrize("before,after", [("", ""), ("first ", " second")])
def test_strings_whose_hashes_begin_alike_stay(spark, monkeypatch, before, after):
    monkeypatch.setattr(rep, "SHARD_BYTES", 50)
    # Made-up strings that begin alike and whose hashes have the same leading 48 bits.
    one, two = "qwaqiqiwaujwrwfqskhywayauvipmkgmyccmgspfrqfnamrluy", "qwaqiqiwaujwrwfqskhycbuwlomwlypasrygriliyjnegukwet"
    table = spark.createDataFrame([(1, one + after), (2, before + two), (3, before + two)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in rep.repeat_digests(table).collect()} == {1: 0, 2: 0, 3: len(before + two)}
