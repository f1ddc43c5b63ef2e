"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared exactly: tiles of them meet as arrays, by exclusive-or
and bit counts, and pairs of tiles whose numbers of set bits differ by more than
the radius are skipped. Which fingerprints share a tile follows from the radius:
cut 64 bits into two blocks more than may differ, and two blocks are equal. So
each fingerprint is dealt out once per pair of blocks, keyed by their values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from contrail.llm.components import connected_components
from contrail.llm.texts import as_bytes, id_and_text, slices

SHINGLE, RADIUS, SEED = 3, 3, 42
#: Rows that meet in one array, and rows of one key beyond which it is dealt out in slices.
TILE, SLICE = 256, 4096


def shingle_hashes(text: bytes, size: int) -> list[int]:
    words = text.lower().split()
    if len(words) > size:
        return [xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*(words[i:] for i in range(size))))]
    return [xxh64_intdigest(b" ".join(words), SEED)] if words else []


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, print)``: the majority of each hash bit over all word shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = np.zeros(part.num_rows, ">u8")
            for i, text in enumerate(as_bytes(part.column("text"))):
                hashes = np.array(shingle_hashes(text, shingle), ">u8")
                if len(hashes):
                    ones = np.zeros(64, np.int64)
                    for k in range(0, len(hashes), 1 << 16):
                        ones += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.uint32)
                    prints[i] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.astype("u8").view("i8"))], ["doc_id", "print"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, print long")


def in_tiles(classes: DataFrame, radius: int) -> DataFrame:
    """``(key, ones, print, rep)``: every fingerprint under each key that all partners share one of."""
    cuts = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])]
    keys = F.array(*(F.xxhash64(F.lit(n), x, y) for n, (x, y) in enumerate(combinations(blocks, 2))))
    dealt = classes.select(F.explode(keys).alias("key"), F.bit_count("print").alias("ones"), "print", "rep")
    # A key with many rows is cut into slices, and every two slices meet under a key of their own.
    hot = dealt.groupBy("key").count().where(F.col("count") > SLICE).select("key", F.ceil(F.col("count") / SLICE).alias("n"))
    sliced = dealt.join(hot, "key", "left").withColumn("own", F.pmod(F.xxhash64("print"), F.coalesce("n", F.lit(1))))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("n", F.lit(1)) - 1))
    return sliced.withColumn("other", other).select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "ones", "print", "rep")


def tile_links(key: np.ndarray, ones: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Rows within ``radius`` bits of each other, as links that connect the same rows
    as all such pairs. Rows are sorted by key and number of ones."""
    root, links = np.arange(len(key)), []

    def roots(rows: np.ndarray) -> np.ndarray:
        up = root[rows]
        while (up != root[up]).any():
            up = root[up]
        root[rows] = up
        return up

    for a in range(0, len(key), TILE):
        rows = np.arange(a, min(a + TILE, len(key)))
        for b in range(a, int(np.searchsorted(key, key[rows[-1]], "right")), TILE):
            others = np.arange(b, min(b + TILE, len(key)))
            if ones[others].min() - ones[rows].max() > radius or ones[rows].min() - ones[others].max() > radius:
                continue
            near = np.bitwise_count(prints[rows][:, None] ^ prints[others][None]) <= radius
            near &= roots(rows)[:, None] != roots(others)[None]
            i, j = np.nonzero(near)
            if len(i):
                pairs = np.stack([root[rows[i]], root[others[j]]], 1)
                for (x, y) in np.unique(pairs, axis=0).tolist():
                    while x != root[x]:
                        x = int(root[x])
                    while y != root[y]:
                        y = int(root[y])
                    if x != y:
                        root[max(x, y)] = min(x, y)
                        links.append((x, y))
    return links


def near_links(tiles: DataFrame, radius: int) -> DataFrame:
    """Links between representatives, from rows partitioned and sorted by key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty(0, np.int64)] * 4
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            if not len(held[0]):
                continue
            whole = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))  # the last key may go on
            key, ones, prints, reps = (h[:whole] for h in held)
            held = [h[whole:] for h in held]
            links = np.array(tile_links(key, ones, prints.view(np.uint64), radius), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(reps[links[:, 0]]), pa.array(reps[links[:, 1]])], ["a", "b"])

    return tiles.mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Group documents that a chain of near fingerprints connects.

    ``docs`` has ``doc_id, text``; other columns are not looked at. Returns ``doc_id,
    print`` (the fingerprint as a long) and ``component_id``, the smallest ``doc_id``
    of the group. Texts without words, null ones too, have fingerprint 0. Equal
    fingerprints are compared once, however many documents share them.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("rep"))
    tiles = in_tiles(classes, radius).repartition("key").sortWithinPartitions("key", "ones", "print")
    found = connected_components(near_links(tiles, radius))
    named = classes.join(found.select(F.col("node").alias("rep"), "component"), "rep", "left").select(
        "print", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")
