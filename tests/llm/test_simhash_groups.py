import random

import xxhash
from pyspark.sql import functions as F

from contrail.llm import simhash_groups as sim
from contrail.llm.components import connected_components


def grouped(nodes, linked):
    """Smallest node reachable from each node."""
    found = {}
    for start in sorted(nodes):
        todo = [] if start in found else [start]
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = start
                todo += [y for y in nodes if y not in found and linked(x, y)]
    return found


def slow_print(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_match_brute_force(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choice(["Ab", "cd", "é", "f."]) for _ in range(rng.choice([0, 1, 2, 3, 30, 200]))) for _ in range(30)]
    docs = list(enumerate(base + [t + " " + rng.choice(["ab", "cd f."]) for t in base * 2] + [None, "", " \n"]))
    got = {r.doc_id: r for r in sim.simhash_groups(
        spark.createDataFrame([(i, t, 1, "k") for i, t in docs], "doc_id long, text string, print int, key string")).collect()}
    prints = {i: slow_print(t) for i, t in docs}
    assert {i: r.print % (1 << 64) for i, r in got.items()} == prints
    want = grouped(list(prints), lambda x, y: (prints[x] ^ prints[y]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(want)


def test_crowded_keys_are_sliced_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(sim, "SLICE", 40)
    monkeypatch.setattr(sim, "TILE", 16)
    rng = random.Random(5)
    seeds = [rng.getrandbits(63) for _ in range(4)]
    prints = sorted({s ^ sum(1 << rng.randrange(63) for _ in range(rng.randint(0, 6))) & (1 << 63) - 1 for s in seeds for _ in range(150)})
    classes = spark.createDataFrame(list(enumerate(prints)), "rep long, print long")
    tiles = sim.in_tiles(classes, 3).repartition(5, "key").sortWithinPartitions("key", "ones", "print")
    links = sim.near_links(tiles, 3).collect()
    joined = {frozenset(link) for link in links}
    nodes = list(range(len(prints)))
    assert grouped(nodes, lambda x, y: frozenset((x, y)) in joined) == grouped(
        nodes, lambda x, y: (prints[x] ^ prints[y]).bit_count() <= 3)


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}, 200: 199}


def test_empty_table(spark):
    assert sim.simhash_groups(spark.range(0).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))).count() == 0
