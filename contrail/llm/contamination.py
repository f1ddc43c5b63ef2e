"""Benchmark passages inside documents, found by winnowed fingerprints.

Of every window of words, the k-gram with the smallest hash is kept as its
fingerprint. Two equal windows keep the same k-gram, so each shared window shows
up as a pair of equal fingerprints; extending the pair word by word then gives
the exact shared span.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.texts import as_bytes, id_and_text, slices

WINDOW, GRAM = 13, 5
#: A document is contaminated if at least one word in so many is hit.
ONE_WORD_IN = 20
#: Bound on the benchmark fingerprints that are sent to every task to drop others early.
SENT_FINGERPRINTS = 4_000_000
#: Lower-cases A-Z and turns what is neither a letter, a digit nor above ASCII into spaces.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
PRINT_COLUMNS = ["id", "print", "size", "at", "inside", "words", "n_words"]
SPAN_COLUMNS = ["doc_id", "item_id", "first", "past", "n_words"]


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def winnow(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``window`` words, and the word where each k-gram
    starts. The first of equal minima is kept. ``window`` is part of the fingerprint."""
    gram = min(GRAM, window)
    if len(codes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = np.full(len(codes) - gram + 1, window, np.uint64)
    for k in range(gram):
        mixed = (mixed ^ codes[k:k + len(mixed)]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
    span = window - gram + 1
    picked = np.unique(sliding_window_view(mixed, span).argmin(1) + np.arange(len(mixed) - span + 1))
    return mixed[picked].view(np.int64), picked


def fingerprints(texts: DataFrame, windows: list[int] | None = None, wanted: Broadcast | None = None) -> DataFrame:
    """Fingerprints of each text, with the words that a window around them can reach.

    ``texts`` has ``id, text``. Without ``windows``, each text has one kind of window:
    ``WINDOW`` words, or all its words if they are fewer. ``wanted``, a sorted array,
    drops other fingerprints. Each text also gives one row that holds its number of
    words; its ``print`` spreads such rows evenly and means nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for key, text in zip(part.column("id").to_pylist(), as_bytes(part.column("text"))):
                words = text.translate(WORD_BYTES).split()
                spread = crc32(str(key).encode()) * 0x9E3779B97F4A7C15 % (1 << 63)
                rows.append((key, spread, None, None, None, None, len(words)))
                codes = word_codes(words)
                for window in windows or ([min(WINDOW, len(words))] if words else []):
                    prints, at = winnow(codes, window)
                    if wanted is not None:
                        keep = np.isin(prints, wanted.value, kind="sort") if len(wanted.value) else np.zeros(len(prints), bool)
                        prints, at = prints[keep], at[keep]
                    reach = window - min(GRAM, window)
                    for value, i in zip(prints.tolist(), at.tolist()):
                        start = max(0, i - reach)
                        rows.append((key, value, window, i, i - start, b" ".join(words[start:i + window]), None))
            kinds = [part.column("id").type, pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], PRINT_COLUMNS)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, print long, size int, at long, inside int, words binary, n_words long")


def shared_spans(pairs: DataFrame) -> DataFrame:
    """Extend pairs of equal fingerprints word by word; keep spans of a whole window
    and more. Rows that hold a text's number of words pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, size, at, i, words, n_words, item, j, item_words in zip(*(c.to_pylist() for c in batch.columns)):
                if n_words is not None:
                    out.append((doc, None, None, None, n_words))
                elif item is not None:
                    a, b, left, right = words.split(b" "), item_words.split(b" "), 0, 0
                    while left < min(i, j) and a[i - left - 1] == b[j - left - 1]:
                        left += 1
                    while right < min(len(a) - i, len(b) - j) and a[i + right] == b[j + right]:
                        right += 1
                    if left + right >= size:
                        out.append((doc, item, at - left, at + right, None))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            cells = zip(*out) if out else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cells, kinds)], SPAN_COLUMNS)

    return pairs.mapInArrow(run, "doc_id long, item_id string, first long, past long, n_words long")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is any ``WINDOW`` consecutive words of an item, or all words of a
    shorter one. ``docs`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``;
    other columns are not looked at. Null or empty texts have no words and match
    nothing; an item without an id is left out. Returns ``doc_id, n_words, n_hit,
    items`` (sorted distinct ids, as strings) and ``contaminated`` (at least one word
    in ``ONE_WORD_IN`` is hit). A repeated ``doc_id`` counts as one document.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    prints = (fingerprints(items.where("id is not null")).where("words is not null")
              .select("print", F.col("id").alias("item_id"), F.col("size").alias("item_size"),
                      F.col("inside").alias("item_inside"), F.col("words").alias("item_words")).distinct())
    windows = sorted(r.item_size for r in prints.select("item_size").distinct().collect())  # 1 to WINDOW
    known = prints.select("print").distinct().limit(SENT_FINGERPRINTS + 1).toPandas()["print"].to_numpy(np.int64)
    # Beyond the bound every fingerprint takes part in the join, with the same result.
    wanted = docs.sparkSession.sparkContext.broadcast(np.sort(known)) if len(known) <= SENT_FINGERPRINTS else None
    found = fingerprints(id_and_text(docs).withColumnRenamed("doc_id", "id"), windows or [WINDOW], wanted)
    spans = shared_spans(found.join(prints, "print", "left").select(
        "id", "size", "at", "inside", "words", "n_words", "item_id", "item_inside", "item_words"))
    # Of spans that start at one word, the longest covers the others.
    longest = spans.groupBy("doc_id", "first").agg(
        F.max("past").alias("past"), F.max("n_words").alias("n_words"), F.collect_set("item_id").alias("items"))
    span = F.when(F.col("first").isNotNull(), F.struct("first", "past"))
    texts = longest.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_list(span)).alias("spans"),
                                          F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("past"))
    covered = F.aggregate("spans", zero, lambda done, x: F.struct(
        (done["n"] + F.greatest(F.lit(0), x["past"] - F.greatest(x["first"], done["past"]))).alias("n"),
        F.greatest(done["past"], x["past"]).alias("past")), lambda done: done["n"])
    return texts.select("doc_id", "n_words", covered.alias("n_hit"), "items").withColumn(
        "contaminated", F.expr(f"n_hit > 0 and {ONE_WORD_IN} * n_hit >= n_words"))
