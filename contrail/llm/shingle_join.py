"""Documents whose sets of word shingles are similar, by a grouped prefix join.

Shingles are ordered from rare to frequent. Two sets that are similar enough share some
of the first shingles of each, the prefix. Documents with the same prefix and size form
a group. Groups that share prefix shingles with too few others are left out. The rest
meet at one group of each shared shingle, its home, first as short bit maps that rule
out most pairs. There, pairs of groups are filtered by size and prefix, and the members
of the others are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from contrail.llm.components import connected_components
from contrail.llm.texts import as_bytes, id_and_text, slices

SHINGLE, PERCENT = 5, 80
#: Counters of shingle frequencies; shingles that share one are taken for equally frequent.
COUNTERS = 1 << 18
#: A shingle's level of frequency stands above so many bits of its hash.
LEVEL_BITS = 56
#: Shingles with more than one in so many of all counted occurrences are joined apart from others.
FREQUENT = 10_000
#: A prefix is longer than needed by one shingle in so many of its set, and similar sets share as many more.
MARGIN = 20
#: Bound on the marks of documents to compare, which drop most others before their texts are joined.
ID_MARKS = 1 << 20
#: Shingles of one home that meet in one array; a home with more is cut into slices.
SLICE = 1 << 19


def shingle_hashes(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the texts, one text after the other, and how many each
    text has. Fewer words than ``size`` make one shingle."""
    words, count = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = text.lower().split()
        count[i] = len(own)
        words += own
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    end, at = np.repeat(np.cumsum(count), count), np.arange(len(words))
    first = at == end - np.repeat(count, count)
    at = at[first | (at + size <= end)]
    mixed = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < end[at]
        mixed = np.where(inside, (mixed ^ codes[np.where(inside, at + k, 0)]) * np.uint64(0xD6E8FEB86659FD93), mixed)
        mixed ^= mixed >> np.uint64(32)
    return mixed, np.where(count > 0, np.maximum(count - size + 1, 1), 0)


def frequency_levels(docs: DataFrame, size: int) -> np.ndarray:
    """A level for each counter, two for every doubling of the number of shingles there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for part in slices(batches):
            hashes, _ = shingle_hashes(as_bytes(part.column("text")), size)
            total += np.bincount((hashes % np.uint64(COUNTERS)).view(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    found = docs.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNTERS, np.int64)
    total[found["counter"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def level_of(count: np.ndarray | float) -> np.ndarray:
    return np.minimum(2 * np.log2(np.asarray(count, float) + 1), 126).astype(np.uint64)


def ordered_sets(texts: list[bytes], size: int, levels: np.ndarray) -> list[np.ndarray]:
    """Distinct shingles of each text, from rare to frequent."""
    hashes, count = shingle_hashes(texts, size)
    level = levels[(hashes % np.uint64(COUNTERS)).view(np.int64)]
    tokens = (level << np.uint64(LEVEL_BITS) | hashes >> np.uint64(64 - LEVEL_BITS)).view(np.int64)
    return [np.unique(own) for own in np.split(tokens, np.cumsum(count)[:-1])]


def prefix_length(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """So many first shingles of a set hold one of every set that is similar enough, and
    one more for every ``MARGIN`` shingles of the smaller set."""
    return size - (percent * size + 99) // 100 + 1 + size // MARGIN


def parities(tokens: np.ndarray) -> bytes:
    """A bit map, of a power of two bits and at least one per token, that each token flips once."""
    bits = 1 << max(6, (len(tokens) - 1).bit_length())
    ones = np.bincount(tokens & (bits - 1), minlength=bits) & 1
    return np.packbits(ones.astype(np.uint8)).tobytes()


def described(docs: DataFrame, size: int, percent: int, levels: Broadcast) -> DataFrame:
    """``(doc_id, n_shingles, content, family, parity, prefix)``: digests of each set and of
    its prefix and size, and its bit map. Each task gives a family's prefix once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for part in slices(batches):
            sets = ordered_sets(as_bytes(part.column("text")), size, levels.value)
            prefixes, families = [], []
            for own in sets:
                prefix = own[:prefix_length(len(own), percent)] if len(own) else own
                family = xxh3_64_intdigest(prefix.tobytes(), len(own)) >> 1
                prefixes.append(prefix if family not in seen else prefix[:0])
                families.append(family)
                seen.add(family)
            ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array(families, pa.int64()),
                pa.array(map(parities, sets), pa.binary()), pa.ListArray.from_arrays(ends, np.concatenate(prefixes))],
                ["doc_id", "n_shingles", "content", "family", "parity", "prefix"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, content binary, family long, parity binary, prefix array<long>")


def shared_tokens(tokens: DataFrame) -> DataFrame:
    """``(family, token, home)`` of tokens in several families, the smallest of which is the home."""
    ends = tokens.groupBy("token").agg(F.min("family").alias("home"), F.max("family").alias("last")).where("home < last")
    return tokens.join(ends.select("token", "home"), "token").select("family", "token", "home")


def meetings(sets: DataFrame, frequent: int, percent: int) -> DataFrame:
    """``(doc_id, keys)``: where the first document of each distinct set meets others."""
    tokens = sets.select("family", F.explode("prefix").alias("token"))
    # Frequent tokens are few, but many rows may hold one: Spark can split their join.
    common = F.col("token") >= frequent
    shared = (shared_tokens(tokens.where(~common).repartition("token")).union(shared_tokens(tokens.where(common)))
              .select("family", "token").distinct().checkpoint())
    classes = (sets.where("n_shingles > 0").groupBy("content")
               .agg(F.min("doc_id").alias("doc_id"), F.first("family").alias("family"), F.first("n_shingles").alias("n"),
                    F.first("parity").alias("parity")))
    families = classes.groupBy("family").agg(F.first("n").alias("n"), F.count("*").alias("members"))
    enough = F.expr(f"n_shared > floor(ceil({percent} * n / 100) / {MARGIN})")  # of the smallest set that is similar enough
    kept = shared.groupBy("family").agg(F.count("*").alias("n_shared")).join(families, "family").where(enough).select("family")
    alike = families.where("members > 1").select("family", F.col("family").alias("home"))
    routes = shared_tokens(shared.join(kept, "family")).select("family", "home").union(alike).distinct()
    routed = routes.join(classes, "family").select("home", "doc_id", "n", "parity")
    large = routed.groupBy("home").agg(F.sum("n").alias("all")).where(F.col("all") > SLICE).select(
        "home", F.ceil(F.col("all") / SLICE).alias("slices"))
    cut = routed.join(large, "home", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    # Every two slices of a home meet under a key of their own.
    own, other = F.pmod(F.xxhash64("doc_id"), "slices"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    keys = cut.select("doc_id", "n", "parity", "home", own.alias("own"), other.alias("other")).select(
        F.xxhash64("home", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "doc_id", "n", "parity")

    def open_docs(table: pa.Table) -> pa.Table:
        kept = with_partner(table["n"].to_numpy(), table["parity"].to_pylist(), percent)
        return table.select(["key", "doc_id"]).filter(pa.array(kept))

    found = keys.groupBy("key").applyInArrow(open_docs, "key long, doc_id long")
    return found.groupBy("doc_id").agg(F.collect_set("key").alias("keys")).checkpoint()


def with_partner(size: np.ndarray, maps: list[bytes], percent: int) -> np.ndarray:
    """Which sets may be similar to another one, by their sizes and bit maps.

    Two maps of one length differ in no more bits than their sets in tokens. A map of
    twice the length is folded, as sizes of similar sets are less than that apart.
    """
    kept, length = np.zeros(len(size), bool), np.array([len(m) for m in maps])
    for short in np.unique(length).tolist():
        rows = np.flatnonzero((length == short) | (length == 2 * short))
        rows = rows[np.argsort(size[rows], kind="stable")]
        folded = np.zeros((len(rows), short), np.uint8)
        for k, row in enumerate(rows.tolist()):
            own = np.frombuffer(maps[row], np.uint8)
            folded[k] = own if len(own) == short else own[:short] ^ own[short:]
        words, n = folded.view(np.uint64), size[rows]
        past = np.searchsorted(n * percent, n * 100, "right")
        for k in np.flatnonzero(length[rows] == short).tolist():
            both = n[k] + n[k + 1:past[k]]
            differ = np.bitwise_count(words[k + 1:past[k]] ^ words[k]).sum(1, np.int64)
            near = differ * (100 + percent) <= (100 - percent) * both
            if near.any():
                kept[rows[k]] = True
                kept[rows[k + 1:past[k]][near]] = True
    return kept


def packed(tokens: np.ndarray) -> bytes:
    """Seven bytes of each token: its level and 48 bits of its hash."""
    return np.ascontiguousarray(tokens.astype("<i8").view(np.uint8).reshape(-1, 8)[:, 1:]).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    tokens = np.zeros((len(data) // 7, 8), np.uint8)
    tokens[:, 1:] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return tokens.view("<i8").ravel()


class Marks:
    """Counts elements that one set shares with each of the sets after it."""

    def __init__(self, sets: list[np.ndarray]):
        self.start = np.cumsum([0, *map(len, sets)])
        known, ids = np.unique(np.concatenate(sets), return_inverse=True)
        self.ids, self.marks = ids, np.zeros(len(known), np.uint8)

    def shared(self, i: int, past: int) -> np.ndarray:
        """With sets ``i + 1`` to ``past - 1``, none of which may be empty."""
        a, b = self.start[i], self.start[i + 1]
        self.marks[self.ids[a:b]] = 1
        common = np.add.reduceat(self.marks[self.ids[b:self.start[past]]], self.start[i + 1:past] - b, dtype=np.int64)
        self.marks[self.ids[a:b]] = 0
        return common


def similar_members(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same documents as all pairs with a similarity of ``percent``."""
    order = sorted(range(len(docs)), key=lambda i: (len(sets[i]), sets[i].tobytes()))
    docs, sets = docs[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    prefixes = [s[:prefix_length(len(s), percent)] for s in sets]
    # Members of a group follow each other: equal sizes and equal first shingles.
    first = np.array([i for i in range(len(sets)) if not i or size[i] != size[i - 1] or not np.array_equal(prefixes[i], prefixes[i - 1])])
    group = np.searchsorted(first, np.arange(len(sets)), "right") - 1
    groups, members = Marks([prefixes[i] for i in first]), Marks(sets)
    root, links = np.arange(len(sets)), []
    for g, a in enumerate(first.tolist()):
        past = int(np.searchsorted(size * percent, size[a] * 100, "right"))
        after = int(group[past - 1]) + 1
        near = np.zeros(after, bool)
        near[g] = True
        if after > g + 1:
            near[g + 1:] = groups.shared(g, after) > size[a] // MARGIN
        for i in range(a, int(first[g + 1]) if g + 1 < len(first) else len(sets)):
            open_ = near[group[i + 1:past]] & (root[i + 1:past] != root[i])
            if not open_.any():
                continue
            common = members.shared(i, past)
            similar = open_ & (100 * common >= percent * (size[i] + size[i + 1:past] - common))
            for j in (np.flatnonzero(similar) + i + 1).tolist():
                if root[i] != root[j]:
                    links.append((int(docs[i]), int(docs[j])))
                    root[root == root[j]] = root[i]
    return links


def similar_links(docs: DataFrame, meeting: DataFrame, size: int, percent: int, levels: Broadcast) -> DataFrame:
    """Links between documents, from the whole texts of those that may have one."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for doc, keys, own in zip(part.column("doc_id").to_pylist(), part.column("keys").to_pylist(),
                                      ordered_sets(as_bytes(part.column("text")), size, levels.value)):
                if len(own):  # a repeated id may come with another text
                    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([doc] * len(keys), pa.int64()),
                                                      pa.array([packed(own)] * len(keys), pa.binary())], ["key", "doc_id", "shingles"])

    def links(table: pa.Table) -> pa.Table:
        own = [unpacked(s) for s in table["shingles"].to_pylist()]
        found = np.array(similar_members(table["doc_id"].to_numpy(), own, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    mark = F.pmod(F.xxhash64("doc_id"), F.lit(ID_MARKS)).alias("mark")
    marked = docs.withColumn("mark", mark).join(F.broadcast(meeting.select(mark).distinct()), "mark", "left_semi").drop("mark")
    dealt = marked.join(meeting, "doc_id").mapInArrow(sets, "key long, doc_id long, shingles binary")
    return dealt.groupBy("key").applyInArrow(links, "a long, b long")


def similar_documents(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group documents that a chain of similar ones connects.

    Two documents are similar if the shingles they share are at least ``percent`` (50 or more) of
    the shingles of both. ``docs`` has ``doc_id, text``; other columns are not looked
    at. Returns ``doc_id, n_shingles`` and ``component_id``, the smallest ``doc_id`` of
    the group. A text of fewer than ``size`` words is one shingle; texts without words,
    null ones too, have none and are similar to nothing. Equal texts are compared once.
    Rows that repeat a ``doc_id`` are texts of one document.
    """
    docs, context = id_and_text(docs), docs.sparkSession.sparkContext
    counts = frequency_levels(docs, size)
    levels = context.broadcast(level_of(counts))
    frequent = int(level_of(counts.mean() + counts.sum() / FREQUENT)) + 1 << LEVEL_BITS
    sets = described(docs, size, percent, levels).checkpoint()
    links = similar_links(docs, meetings(sets, frequent, percent), size, percent, levels)
    found = connected_components(links).select(F.col("node").alias("least"), "component")
    # Documents with equal sets follow the first of them; empty sets stay apart.
    content = F.when(F.col("n_shingles") > 0, F.col("content"))
    least = sets.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("least")).join(found, "least", "left").select(
        "content", F.coalesce("component", "least").alias("component_id"))
    return sets.withColumn("content", content).join(least, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
