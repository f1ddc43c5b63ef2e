"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary n-gram classifier per bit
tells which side of the code a text is on; the language whose codeword costs
the least loss over all bits, weighted by how well each classifier separates
that language, is the prediction. Classifiers are log-ratios of n-gram shares
counted over all labelled texts, in fixed-size hashed tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.texts import id_and_text, slices

ORDERS = (2, 3, 4)
#: log2 of the hashed buckets per n-gram length.
BUCKET_BITS = 15
BUCKETS = len(ORDERS) << BUCKET_BITS
#: Byte n-grams after which a longer text is no surer evidence.
FULL_EVIDENCE = 60
#: Least share of belief that the best language must have over the next one.
AMBIGUOUS = 0.05
UNDETERMINED = "und"
#: ASCII characters that are no letters count as spaces.
MARKS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def codewords(languages: int) -> np.ndarray:
    """Rows of +1 and -1, one per language: all distinct two-way splits for up to
    five languages, else the most distant of many seeded random codes."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = [s for s in product((1, -1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits, float).T
    bits, rng, best, far = 8 * int(np.ceil(np.log2(languages))), np.random.default_rng(7), None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        code[:, np.abs(code.sum(0)) == languages] *= np.where(np.arange(languages) % 2, 1, -1)[:, None]
        apart = (bits - code @ code.T) / 2 + np.eye(languages) * bits
        if apart.min() > far:
            best, far = code, apart.min()
    return best


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of lower-cased texts, one row per position and a column
    per length, and the position where each text starts. Spaces after each text
    keep n-grams from reaching into the next."""
    raw = [t.lower().encode().translate(MARKS) for t in texts]
    joined = np.frombuffer(b"    ".join([b"", *raw, b""]), np.uint8).astype(np.uint32)
    starts = np.cumsum([1, *(len(r) + 4 for r in raw)])[:-1] + 2  # with one space before the text
    n = len(joined) - max(ORDERS) + 1
    found, value = np.empty((n, len(ORDERS)), np.int32), joined[:n].copy()
    for size in range(2, max(ORDERS) + 1):
        value |= joined[size - 1:size - 1 + n] << np.uint32(8 * (size - 1))
        if size in ORDERS:
            k = ORDERS.index(size)
            found[:, k] = (value * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)) + (k << BUCKET_BITS)
    return found, np.minimum(starts, n - 1)


def gram_counts(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)``: how often each hashed n-gram occurs per label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in slices(batches):
            texts, labels = part.column("text").to_pylist(), np.array(part.column("lang").to_pylist())
            for label in np.unique(labels):
                found, _ = grams([texts[i] for i in np.flatnonzero(labels == label)])
                n = np.bincount(found.ravel(), minlength=BUCKETS)
                totals[str(label)] = totals.get(str(label), 0) + n
        for label, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(seen)), pa.array(seen), pa.array(n[seen])],
                                             ["lang", "gram", "n"])

    counts = id_and_text(docs, "lang").where("lang is not null").mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageCode:
    """Fitted bit classifiers; its size depends on the number of languages alone."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts``: one row of n-gram counts per language."""
        self.languages, self.code = languages, codewords(len(languages))
        if not languages:
            return
        spaces = grams(["   "])[0][0]  # gaps tell nothing
        counts = counts.astype(float)
        counts[:, spaces] = 0
        share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        sides = [np.stack([share[self.code[:, b] == side].mean(0) if (self.code[:, b] == side).any() else share.mean(0)
                           for side in (1, -1)]) for b in range(self.code.shape[1])]
        self.weights = np.stack([np.log(s[0] / s[1]) for s in sides], 1).astype(np.float32)
        # How far each classifier leans to the right side on each language's own n-grams.
        lean = np.maximum((share @ self.weights) * self.code, 1e-6)
        self.trust = lean / lean.sum(1, keepdims=True)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, belief in it (0 to 1) and whether another one is about as likely."""
        found, starts = grams(texts)
        ends = np.append(starts[1:], len(found))
        sums = np.empty((len(texts), self.weights.shape[1]))
        for i, (a, b) in enumerate(zip(starts, ends)):
            sums[i] = sum(self.weights.take(found[k:min(k + 65536, b)].ravel(), 0).sum(0, dtype=float)
                          for k in range(a, b, 65536))
        size = np.maximum(ends - starts, 1)[:, None]
        bits = sums / size * np.minimum(size, FULL_EVIDENCE) / len(ORDERS)
        loss = np.logaddexp(0, -bits[:, None, :] * self.code[None]) * self.trust[None]
        belief = np.exp(-(cost := loss.sum(2)) + cost.min(1, keepdims=True))
        belief /= belief.sum(1, keepdims=True)
        best = belief.argmax(1)
        ranked = np.sort(belief, 1)
        near = ranked[:, -1] - (ranked[:, -2] if ranked.shape[1] > 1 else 0) < AMBIGUOUS
        lettered = np.array([any(c.isalpha() for c in t) for t in texts], bool)
        names = [self.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
        return names, np.where(lettered, ranked[:, -1], 0.0), near | ~lettered


def fit_languages(docs: DataFrame) -> LanguageCode:
    """Learn from every row of ``docs`` (``text`` and non-null ``lang``). What reaches
    the driver are summed counts: languages times a fixed number of buckets."""
    rows = gram_counts(docs).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS), np.int64)
    counts[np.searchsorted(languages, rows["lang"]), rows["gram"]] = rows["n"]
    return LanguageCode(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageCode) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id, lang_pred, score, ambiguous``. A null text or one without a
    letter, and every text if no labelled row was learned from, gets ``und``,
    score 0 and ``ambiguous``. Other columns are not looked at.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for part in slices(batches):
            n = part.num_rows
            names, score, near = (fitted.predict(part.column("text").to_pylist()) if fitted.languages
                                  else ([UNDETERMINED] * n, np.zeros(n), np.ones(n, bool)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), pa.array(score), pa.array(near)],
                                             ["doc_id", "lang_pred", "score", "ambiguous"])

    shared = docs.sparkSession.sparkContext.broadcast(model)
    return id_and_text(docs).mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: LanguageCode) -> DataFrame:
    """The rows of ``docs`` whose language is clear, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for part in slices(batches):
            unclear = fitted.predict([t or "" for t in part.column("text").to_pylist()])[2]
            yield part.filter(pa.array(~unclear))

    if not model.languages:
        return docs.limit(0)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(run, docs.schema)
