"""Removal of byte strings that an earlier document holds already.

Documents are sorted into shards by id. Within a shard, a suffix array with its
common prefixes shows which strings repeat. Between shards, only sorted lists of
hashes travel, in two steps, and are merged by binary search. First, of every
window of ``LENGTH`` bytes the part with the smallest hash is its anchor, so that
equal windows have equal anchors; one hash per anchor tells where nothing repeats
and where a whole stretch does. Then the windows of the few stretches left over,
at the edges of repeated passages, are compared one by one, by two independent
hashes of 64 and 32 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.suffix_arrays import common_prefixes, suffix_array
from contrail.llm.texts import as_bytes

#: Bytes of a repeated string, and of the part that is its anchor.
LENGTH, ANCHOR = 50, 20
#: Text per shard, and text whose hashes are merged in one task.
SHARD_BYTES, MERGED_BYTES = 1 << 19, 6 << 20
#: Ranges of ids that the driver lists at most.
RANGES = 10_000
#: Windows whose anchors are found at once.
BLOCK = 1 << 15
#: Bytes sent of the hash and the content of an anchor, whose hash only tells what to
#: compare, and of both hashes of a window, by the step that sends them.
SENT_BYTES = {1: (6, 8), 2: (8, 4)}
BASE = 0x9E3779B97F4A7C15
END = 0xFF  # no UTF-8 text holds this byte
SEEN, UNSURE = 1, 2
SENT = "bucket long, shard long, hashes binary, content binary"
ANSWER = "shard long, step int, bucket long, states binary"


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row))
    return out[0], out[1]


@cache
def byte_codes() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread what tells hashes apart over all their bits."""
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    return hashes


class Shard:
    """Texts of a shard as one array, ordered by document, with their windows' anchors."""

    def __init__(self, rows: pa.Table):
        self.rows = rows = rows.sort_by("place").combine_chunks()
        texts = [b for c in rows.column("text").chunks for b in as_bytes(c)]
        self.size = np.array([len(t) for t in texts], np.int64)
        self.start = np.cumsum(self.size + 1) - self.size - 1
        self.text = np.frombuffer(bytes([END]).join([*texts, b"\xff" * LENGTH]), np.uint8)
        self.place = np.array(rows.column("place"))
        n = len(self.text)
        up, self.down = powers(1 << max(n + 1, SHARD_BYTES).bit_length())  # few sizes, so that few tables are kept
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(byte_codes()[self.text] * up[:n], out=self.sums[1:])
        long = self.start[self.size >= LENGTH], self.size[self.size >= LENGTH]
        edge = np.zeros(n + 1, np.int8)  # +1 and -1 where windows inside a text begin and end
        edge[long[0]] = 1
        edge[long[0] + long[1] - LENGTH + 1] -= 1
        windows = np.flatnonzero(np.cumsum(edge, dtype=np.int8))
        anchor = np.concatenate([self.least_parts(k, min(k + BLOCK, n - LENGTH + 1)) for k in range(0, n - LENGTH + 1, BLOCK)])[windows]
        new = np.ones(len(windows), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(windows) != 1)
        #: A stretch: the windows from `first` to `last` that share an anchor.
        self.first, self.last = windows[new], windows[np.roll(new, -1)]
        self.anchor = mixed(self.hashes(anchor[new], ANCHOR))  # mixed again: anchors have small hashes
        self.content = self.hashes(self.first, self.last - self.first + LENGTH) ^ (anchor[new] - self.first).astype(np.uint64)

    def least_parts(self, a: int, b: int) -> np.ndarray:
        """Where the part with the smallest hash, the first of equals, starts in each window from ``a`` to ``b``."""
        span, reach = LENGTH - ANCHOR + 1, 1
        past = b + span - 1
        parts = mixed((self.sums[a + ANCHOR:past + ANCHOR] - self.sums[a:past]) * self.down[a:past])
        least = (parts & np.uint64(0xFFFFFFFF00000000)) | np.arange(past - a, dtype=np.uint64)
        while 2 * reach <= span:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        least = np.minimum(least[:b - a], least[span - reach:])
        return (least & np.uint64(0xFFFFFFFF)).astype(np.int64) + a

    def hashes(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hashes of the byte strings from ``start``, the same wherever they stand."""
        return mixed((self.sums[start + size] - self.sums[start]) * self.down[start])

    def second_hashes(self, start: np.ndarray) -> np.ndarray:
        """Hashes of windows by another rule: their bytes are mixed in eight at a time."""
        words = np.ndarray(len(self.text) - 7, "<u8", self.text, strides=(1,))
        out = np.full(len(start), BASE, np.uint64)
        for k in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
            out = mixed(out ^ words[start + k])
        return out

    def compared(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both hashes of the distinct windows among some, sorted, and each window's number among them."""
        one, two = self.hashes(start, LENGTH), self.second_hashes(start)
        own, first = numbered(one, two)
        return one[first], two[first], own

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Place of the document that holds each byte."""
        return self.place[np.searchsorted(self.start, positions, "right") - 1]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors, each stretch's anchor number, and the content around each
        anchor; 0 if it differs within the shard."""
        known, first, own = np.unique(self.anchor, return_index=True, return_inverse=True)
        content = self.content[first] | np.uint64(1 << 63)
        varied = np.zeros(len(known), bool)
        varied[own[(self.content | np.uint64(1 << 63)) != content[own]]] = True
        return known, own, np.where(varied, np.uint64(0), content)

    def windows(self, stretches: np.ndarray) -> np.ndarray:
        """Starts of all windows of some stretches."""
        first, n = self.first[stretches], self.last[stretches] - self.first[stretches] + 1
        return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())

    def repeated_here(self) -> np.ndarray:
        """Starts of windows that an earlier document of the shard holds."""
        _, own, _ = self.anchors()
        doc = self.owners(self.first)
        lowest, highest = np.full(own.max(initial=-1) + 1, np.iinfo(np.int64).max), np.full(own.max(initial=-1) + 1, -1)
        np.minimum.at(lowest, own, doc)
        np.maximum.at(highest, own, doc)
        starts = self.windows(np.flatnonzero((lowest != highest)[own]))  # elsewhere nothing can repeat
        if not len(starts):
            return starts
        used = covered(starts, len(self.text))
        used[1:] |= used[:-1]  # one byte more keeps stretches apart
        place = np.flatnonzero(used)
        text = np.where(covered(starts, len(self.text))[place], self.text[place], END).astype(np.uint8)
        sa, _ = suffix_array(text)
        group = np.cumsum(common_prefixes(text, sa) < LENGTH) - 1
        whole = np.isin(place[sa], starts)
        docs = np.where(whole, self.owners(place)[sa], np.iinfo(np.int64).max)
        least = np.minimum.reduceat(docs, np.flatnonzero(np.diff(group, prepend=-1)))
        return place[sa][whole & (least[group] < docs)]


def covered(starts: np.ndarray, size: int) -> np.ndarray:
    """Which bytes lie in a window."""
    begins = np.zeros(size, np.int32)
    begins[starts] = 1
    edge = begins.copy()
    edge[LENGTH:] -= begins[:-LENGTH]
    return np.cumsum(edge, dtype=np.int32) > 0


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def numbered(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair's number among the sorted distinct pairs, and where each of those stands."""
    order = np.lexsort((two, one))
    new = np.ones(len(order), bool)
    new[1:] = (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]])
    own = np.empty(len(order), np.int64)
    own[order] = np.cumsum(new) - 1
    return own, order[new]


def packed(hashes: np.ndarray, size: int) -> np.ndarray:
    """Leading bytes of hashes, which keep their order."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :size]


def unpacked(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return out.view(">u8").ravel().astype(np.uint64)


def dealt(shard: int, hashes: np.ndarray, content: np.ndarray, buckets: int, step: int) -> pa.Table:
    """Sorted hashes of a shard, with what must be equal besides, cut by value into one row per bucket."""
    size, content_size = SENT_BYTES[step]
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    found, first = np.unique(bucket, return_index=True)
    ends = np.append(first[1:], len(hashes))
    cut = lambda values, kept: [packed(values[a:b], kept).tobytes() for a, b in zip(first, ends)]
    return pa.table([pa.array(found, pa.int64()), pa.array([shard] * len(found), pa.int64()), pa.array(cut(hashes, size), pa.binary()),
                     pa.array(cut(content, content_size), pa.binary())], ["bucket", "shard", "hashes", "content"])


def merge_hashes(rows: pa.Table, step: int) -> pa.Table:
    """What other shards say about each shard's hashes, one state per hash: SEEN if an
    earlier shard has the same with the same content, and for anchors, the first step,
    UNSURE if others have them with other content."""
    size, content_size = SENT_BYTES[step]
    shards, lists = np.array(rows.column("shard")), rows.column("hashes").to_pylist()
    ends = np.cumsum([0, *(len(x) // size for x in lists)])
    shard, hashes = np.repeat(shards, np.diff(ends)), unpacked(b"".join(lists), size)
    content = unpacked(b"".join(rows.column("content").to_pylist()), content_size)
    at_pair, _ = numbered(hashes, content)
    earliest = np.full(at_pair.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, at_pair, shard)
    states = np.where(earliest[at_pair] < shard, SEEN, 0).astype(np.uint8)
    if step == 1:
        at = np.searchsorted(distinct(hashes), hashes)  # all sorted lists against the merged one
        holders, alike, varied = np.bincount(at)[at], np.bincount(at_pair)[at_pair], content == 0
        states[varied] = 0
        states[(states == 0) & (holders > 1) & (varied | (alike < holders))] = UNSURE
    data, n = states.tobytes(), len(shards)
    return pa.table([pa.array(shards, pa.int64()), pa.array(np.full(n, step, np.int32)), rows.column("bucket"),
                     pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], ["shard", "step", "bucket", "states"])


def states_of(answers: pa.Table, step: int) -> np.ndarray:
    """States of a shard's sorted hashes, in their order."""
    rows = sorted((b, s) for k, b, s in zip(*(answers.column(c).to_pylist() for c in ("step", "bucket", "states"))) if k == step)
    return np.frombuffer(b"".join(s for _, s in rows), np.uint8)


def removed_bytes(shard: Shard, answers: pa.Table) -> np.ndarray:
    """Which bytes of a shard's text lie in a window of an earlier document."""
    _, own, _ = shard.anchors()
    states = states_of(answers, 1)[own]
    starts = [shard.repeated_here(), shard.windows(np.flatnonzero(states == SEEN))]
    edge = shard.windows(np.flatnonzero(states == UNSURE))
    if len(edge):
        _, _, at = shard.compared(edge)
        starts.append(edge[states_of(answers, 2)[at] == SEEN])
    return covered(np.concatenate(starts), len(shard.text))


def in_shards(docs: DataFrame) -> tuple[DataFrame, int]:
    """``(shard, place, doc_id, text, rest)``, the shards holding ascending ranges of ids,
    and the number of buckets for hashes. ``rest`` has the other columns."""
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))  # without an id: after all others
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select(place.alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       (F.struct(*rest) if rest else F.lit(None).cast("string")).alias("rest"))
    total, low, high = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0)), F.min("doc_id"), F.max("doc_id")).first()
    shards = total // SHARD_BYTES + 1
    ranges, buckets = min(shards, RANGES), int(total // MERGED_BYTES + 1)
    cuts = rows.approxQuantile("place", [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else [0.0]  # it takes one cut at least
    cuts = sorted(set(cuts))
    sharded = Bucketizer(splits=[-np.inf, *cuts, np.inf], inputCol="at", outputCol="range").transform(
        rows.withColumn("at", F.col("place").cast("double")))
    shard, parts = F.col("range").cast("long"), -(-shards // ranges)
    if parts > 1:  # more shards than ranges that the driver should list: cut each range evenly
        ends = [float(low or 0), *cuts, float(high or 0)]
        edges = docs.sparkSession.createDataFrame(
            [(float(k), a, max(b - a, 1.0)) for k, (a, b) in enumerate(zip(ends, ends[1:]))], "range double, low double, width double")
        sharded = sharded.join(F.broadcast(edges), "range")  # RANGES rows at most
        part = F.floor((F.col("at") - F.col("low")) / F.col("width") * parts)
        shard = shard * parts + F.greatest(F.lit(0), F.least(F.lit(parts - 1), part))
    return sharded.select(shard.alias("shard"), "place", "doc_id", "text", "rest"), buckets


def without_repeats(docs: DataFrame, finish: Callable[[Shard, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Mark all repeated bytes and return what ``finish`` makes of each shard.

    The shards' shuffle is used three times; Spark writes it once, as the plan repeats.
    """
    rows, buckets = in_shards(docs)
    shards = rows.groupBy("shard")

    def send_anchors(table: pa.Table) -> pa.Table:
        known, _, content = Shard(table).anchors()
        return dealt(table.column("shard")[0].as_py(), known, content, buckets, 1)

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return dealt(0, np.empty(0, np.uint64), np.empty(0, np.uint64), buckets, 2)
        shard = Shard(table)
        _, own, _ = shard.anchors()
        edge = shard.windows(np.flatnonzero(states_of(answers, 1)[own] == UNSURE))
        one, two, _ = shard.compared(edge)
        return dealt(table.column("shard")[0].as_py(), one, two, buckets, 2)

    def end(table: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(table)
        return finish(shard, removed_bytes(shard, answers))

    first = shards.applyInArrow(send_anchors, SENT).groupBy("bucket").applyInArrow(lambda rows: merge_hashes(rows, 1), ANSWER)
    second = shards.cogroup(first.groupBy("shard")).applyInArrow(send_windows, SENT).groupBy("bucket").applyInArrow(
        lambda rows: merge_hashes(rows, 2), ANSWER)
    return shards.cogroup(first.union(second).groupBy("shard")).applyInArrow(end, schema)


def kept_parts(shard: Shard, removed: np.ndarray) -> list[bytes]:
    """What is left of each text."""
    kept = np.where(removed, 0, 1)
    left = np.concatenate([[0], np.cumsum(kept)])
    data = shard.text[~removed].tobytes()
    return [data[left[a]:left[a + n]] for a, n in zip(shard.start.tolist(), shard.size.tolist())]


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Repeated bytes of every document, counted, and a digest of those left.

    A byte goes if a string of ``LENGTH`` bytes over it also starts in a document with
    a smaller ``doc_id``; all strings are judged on the texts as given. Returns
    ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and ``kept_sha256``.
    Null texts count as empty; documents without an id come after all others, and
    rows that share an id take nothing from each other. Other columns are not looked at.
    """
    def finish(shard: Shard, removed: np.ndarray) -> pa.Table:
        runs = np.concatenate([[0], np.cumsum(np.diff(removed.astype(np.int8), prepend=0) > 0)])
        gone = np.concatenate([[0], np.cumsum(removed)])
        past = shard.start + shard.size
        return pa.table([shard.rows.column("doc_id"), pa.array(shard.size), pa.array(gone[past] - gone[shard.start]),
                         pa.array(runs[past] - runs[shard.start]),
                         pa.array([hashlib.sha256(t).hexdigest() for t in kept_parts(shard, removed)], pa.string())],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return without_repeats(docs.select("doc_id", "text"), finish,
                           "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated bytes taken out of ``text``, by the rules of
    ``repeat_digests``. A character of which a part went goes whole."""
    def finish(shard: Shard, removed: np.ndarray) -> pa.Table:
        texts = [t.decode("utf-8", "ignore") for t in kept_parts(shard, removed)]
        return pa.table([shard.rows.column("doc_id"), pa.array(texts, pa.string()), shard.rows.column("rest")], ["doc_id", "text", "rest"])

    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    packed_kind = f"struct<{', '.join(f'`{c}`: {kinds[c]}' for c in rest)}>" if rest else "string"
    found = without_repeats(docs, finish, f"doc_id {kinds['doc_id']}, text string, rest {packed_kind}")
    return found.select(*(F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in docs.columns))
