"""What each filter of a cleaning chain removes, for every order of the filters.

A document survives some subsets of the filters. They fit in one word: bit s is set
if the document passes every filter of subset s. Counting each bit over many words,
by carry-save addition of whole arrays, gives the survivors of every subset, and
these answer for every order at every step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from contrail.llm.texts import as_bytes, id_and_text, slices

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT, SYMBOLS = 100, 80, 10, b"#$%&*|"
CAPITALS = bytes(range(65, 91))
#: For each set of failed filters, the subsets of filters that a document survives.
SURVIVED = np.array([sum(1 << s for s in range(32) if not s & failed) for failed in range(32)], np.uint32)


def failed_filters(text: bytes, n_chars: int) -> int:
    """Filters that a text fails by itself: A too few words, B too many repeated words,
    C too many capitals, D symbols of markup or code."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * n_chars) << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def judged_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, failed)``: filters that each document fails, as bits. E is a text
    that a document with a smaller id has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = as_bytes(part.column("text"))
            failed = [failed_filters(t, n) for t, n in zip(texts, part.column("n_chars").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("part"), pa.array(failed, pa.int32()),
                 pa.array(map(xxh3_128_digest, texts), pa.binary())], ["doc_id", "part", "failed", "content"])

    rows = id_and_text(docs, "lang").select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                                            "text", F.length("text").alias("n_chars"))
    judged = rows.mapInArrow(run, "doc_id long, part string, failed int, content binary").checkpoint()
    # Ids are joined, not texts: one text may belong to a large part of all documents.
    firsts = judged.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(firsts, ["doc_id", "content"], "left").select(
        "doc_id", "part", F.when(repeated, F.col("failed") + 16).otherwise(F.col("failed")).alias("failed"))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, from bit 0 on."""
    total, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third:]])
        total += weight * np.unpackbits(words.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little").sum(0, np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return total


def survivors(judged: DataFrame) -> DataFrame:
    """``(part, subset, kept, good, toxic)``: documents that pass all filters of a subset."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            of = parts.indices.to_numpy()
            order = np.argsort(of, kind="stable")
            words, good, toxic = SURVIVED[batch.column("failed").to_numpy()[order]], *(
                batch.column(c).to_numpy(zero_copy_only=False)[order] for c in ("good", "toxic"))
            ends = np.cumsum(np.bincount(of, minlength=len(parts.dictionary))).tolist()
            for name, a, b in zip(parts.dictionary.to_pylist(), [0, *ends], ends):
                own = words[a:b]
                counts = [bit_counts(x) for x in (own, own[good[a:b]], own[toxic[a:b]])]
                yield pa.RecordBatch.from_arrays([pa.array([name] * 32), pa.array(range(32), pa.int32()), *map(pa.array, counts)],
                                                 ["part", "subset", "kept", "good", "toxic"])

    counted = judged.select("part", "failed", "good", "toxic").mapInArrow(
        run, "part string, subset int, kept long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("kept", "good", "toxic")))


def every_order(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the survivors of each subset."""
    everything = (1 << len(FILTERS)) - 1
    parts = counts.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", "kept", "good", "toxic"))).alias("n"))
    steps = (parts.withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    before = sum(F.when(F.instr("filter_order", f) < F.col("step"), 1 << i).otherwise(0) for i, f in enumerate(FILTERS))
    own = F.expr(f"shiftleft(1, instr('{FILTERS}', substring(filter_order, step, 1)) - 1)")
    rows = steps.withColumn("before", before).withColumn("own", own)

    def left(subset: Column, kind: str = "kept") -> Column:
        return F.element_at("n", subset + 1)[kind]

    def lost(subset: Column, kind: str = "kept") -> Column:
        return left(subset, kind) - left(subset.bitwiseOR(F.col("own")), kind)

    # So many orders have exactly the filters of a subset before a given other one.
    orders = F.lit([factorial(k) * factorial(len(FILTERS) - 1 - k) for k in range(len(FILTERS))])
    others = F.filter(F.sequence(F.lit(0), F.lit(everything)), lambda s: s.bitwiseAND(F.col("own")) == 0)
    shapley = F.aggregate(others, F.lit(0).cast("long"), lambda total, s: total + F.element_at(orders, F.bit_count(s) + 1) * lost(s))
    removed = lost(F.col("before"))
    return rows.select(
        "part", "filter_order", "step", left(F.col("before").bitwiseOR(F.col("own"))).alias("kept"), removed.alias("removed"),
        (lost(F.lit(0)) - removed).alias("redundant"), lost(everything - F.col("own")).alias("unique_fails"),
        lost(F.col("before"), "good").alias("good_lost"), lost(F.col("before"), "toxic").alias("toxic_lost"), shapley.alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each part of a corpus, in every order.

    ``docs`` has ``doc_id, text, lang``, and each ``lang`` is a part (null: the empty
    string); ``labels`` has ``doc_id, quality, toxic``. Other columns are not looked at.
    Returns, per part, ``filter_order`` and ``step``: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (they fail its filter, but an earlier one took
    them), ``unique_fails`` (they fail no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what its filter removes in all
    orders together. Null texts count as empty. Of documents with one text, those with
    the smallest ``doc_id`` are no repeats, nor are documents without an id. If a
    document has several labels, one that is 1 counts.
    """
    flags = [F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))]
    known = labels.groupBy(labels["doc_id"].cast("long").alias("doc_id")).agg(*flags)
    judged = judged_documents(docs).join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    return every_order(survivors(judged))
