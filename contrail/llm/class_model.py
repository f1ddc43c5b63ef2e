"""Language-model scores of texts from a hashed maximum-entropy model.

A word's probability is that of its class given the words before it, times its
share of that class. The class comes from a softmax over hashed features of the
last words (n-grams and skips), trained by gradient steps in every task whose
weights Spark averages. A word's class follows from its ending, so that unseen
words have one too; endings with like neighbours share a class.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from contrail.llm.texts import as_bytes, id_and_text, slices

CLASSES, ENDINGS, NEIGHBOURS = 32, 4096, 64
#: Buckets of features that hash a word or a pair of endings.
HASHED = 1 << 14
FEATURES = 3 * ENDINGS + 2 * HASHED
#: Count added to every word, seen or not.
EXTRA = 0.1
#: Words at least this often per token, so at most 1 / FREQUENT words, are sent to every task.
FREQUENT = 1 / 1_000_000
STEP_TOKENS, RATE = 8192, 0.5
#: Bound on a logit, so that sums of exponentials stay finite.
LARGEST = np.float32(80)
#: Distinct words that a task numbers before it starts anew.
NUMBERED = 400_000


class WordNumbers(dict):
    """Numbers for the words met, with each word's code and ending."""

    def __init__(self):
        self.codes, self.endings = array("q"), array("i")
        self[b""]  # the end of a text is word 0

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self.codes)
        code = xxh64_intdigest(word)
        self.codes.append(code - (code >> 63 << 64))
        self.endings.append(crc32(word[-3:]) % ENDINGS)
        return n

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of texts, each followed by an end, and tokens per text."""
        words = [text.lower().split() + [b""] for text in texts]
        size = np.fromiter(map(len, words), np.int64, len(words))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, int(size.sum())), size


def before(ids: np.ndarray, place: np.ndarray, steps: int) -> np.ndarray:
    """The word so many steps before each token; the end (0) before a text's start."""
    return np.where(place >= steps, np.roll(ids, steps), 0)


def places(size: np.ndarray) -> np.ndarray:
    """Position of each token in its text."""
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``(pair, word, ending, n)`` over all texts: how often each word, by its 64-bit
    code, occurs; and where ``pair`` is true, how often each ending follows each hashed
    word, ``word`` numbering the pair."""
    names = ["pair", "word", "ending", "n"]

    def counted(pair: bool, word: np.ndarray, ending: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), pair)), *map(pa.array, (word, ending.astype(np.int32), n))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total, pairs = WordNumbers(), np.zeros(1, np.int64), np.zeros(ENDINGS * NEIGHBOURS, np.int64)
        for part in chain(slices(batches), [None]):
            if part is not None:
                ids, size = words.read(as_bytes(part.column("text")))
                n = np.bincount(ids, minlength=len(words))
                n[:len(total)] += total
                total = n
                last = (np.array(words.codes) & (NEIGHBOURS - 1))[before(ids, places(size), 1)]
                pairs += np.bincount(np.array(words.endings, np.int64)[ids] * NEIGHBOURS + last, minlength=len(pairs))
            if part is None or len(words) > NUMBERED:
                seen = np.flatnonzero(total)
                yield counted(False, np.array(words.codes)[seen], np.array(words.endings)[seen], total[seen])
                words, total = WordNumbers(), np.zeros(1, np.int64)
        seen = np.flatnonzero(pairs)
        yield counted(True, seen, seen // NEIGHBOURS, pairs[seen])

    return (id_and_text(docs).mapInArrow(run, "pair boolean, word long, ending int, n long").groupBy("pair", "word")
            .agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def classes_of_endings(counts: np.ndarray) -> np.ndarray:
    """Cluster endings by the words they follow (weighted k-means on root shares)."""
    weight = counts.sum(1)
    points = np.sqrt(counts / np.maximum(weight, 1)[:, None])
    centres = points[np.argsort(-weight, kind="stable")[:CLASSES]].copy()
    for _ in range(25):
        own = ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1)
        for k in range(CLASSES):
            if weight[own == k].sum():
                centres[k] = np.average(points[own == k], axis=0, weights=weight[own == k])
    return own


@dataclass
class ClassModel:
    """Everything a task needs to score texts but the counts of rarer words. Of fixed size."""
    classes: np.ndarray  # class of each ending
    tokens: np.ndarray  # tokens per class
    types: np.ndarray  # distinct words per class
    weights: np.ndarray  # a row per feature, a column per class
    frequent: np.ndarray  # sorted codes of frequent words
    counts: np.ndarray  # their counts

    def features(self, ids: np.ndarray, size: np.ndarray, words: WordNumbers) -> np.ndarray:
        codes, endings, place = np.array(words.codes), np.array(words.endings, np.int64), places(size)
        last = [before(ids, place, k) for k in (1, 2, 3)]
        ends = [endings[x] for x in last]
        pair = (ends[0] * ENDINGS + ends[1]) * 0x9E3779B1 >> 15 & (HASHED - 1)
        return np.stack([ends[0], ends[1] + ENDINGS, ends[2] + 2 * ENDINGS, (codes[last[0]] & (HASHED - 1)) + 3 * ENDINGS,
                         pair + 3 * ENDINGS + HASHED], 1)

    def beliefs(self, features: np.ndarray) -> np.ndarray:
        """Probability of each class for rows of features."""
        logits = self.weights.take(features[:, 0], 0)
        for column in features.T[1:]:
            logits += self.weights.take(column, 0)
        logits += np.log((self.tokens + 1) / (self.tokens.sum() + CLASSES)).astype(np.float32)
        np.exp(np.minimum(logits, LARGEST, out=logits), out=logits)
        logits *= 1 / logits.sum(1, keepdims=True)
        return logits


    def settled(self, codes: np.ndarray) -> np.ndarray:
        """Log10 of the raised counts of frequent words; NaN for others."""
        if not len(self.frequent):
            return np.full(len(codes), np.nan)
        at = np.minimum(np.searchsorted(self.frequent, codes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == codes, np.log10(self.counts[at] + EXTRA), np.nan)


def train(docs: DataFrame, model: ClassModel) -> np.ndarray:
    """One pass of gradient steps over all texts: every task steps through its own from
    the given weights; each feature's weights are then averaged by how often tasks saw it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words = shared.value, WordNumbers()
        own = ClassModel(**{**vars(own), "weights": own.weights.copy()})
        seen, slopes, numbers = np.zeros(FEATURES, np.int64), np.ones(FEATURES), np.zeros(FEATURES, np.int64)
        for part in slices(batches):
            ids, size = words.read(as_bytes(part.column("text")))
            features, target = own.features(ids, size, words), own.classes[np.array(words.endings)[ids]]
            for a in range(0, len(ids), STEP_TOKENS):
                some = features[a:a + STEP_TOKENS]
                error = own.beliefs(some)
                error[np.arange(len(some)), target[a:a + STEP_TOKENS]] -= 1
                errors = np.ascontiguousarray(error.T, float)
                for column in some.T:
                    n = np.bincount(column)
                    rows = np.flatnonzero(n)
                    numbers[rows] = np.arange(len(rows))
                    own_row, slope = numbers.take(column), np.empty((len(rows), CLASSES), np.float32)
                    for k, e in enumerate(errors):
                        slope[:, k] = np.bincount(own_row, e, len(rows))
                    seen[rows] += n[rows]
                    slopes[rows] += np.einsum("ij,ij->i", slope, slope)
                    slope *= (RATE / np.sqrt(slopes[rows])).astype(np.float32)[:, None]
                    own.weights[rows] -= slope
            words = WordNumbers() if len(words) > NUMBERED else words
        rows = np.flatnonzero(seen)
        summed = own.weights[rows] * seen[rows][:, None]
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(seen[rows]), *map(pa.array, summed.T.astype(float))],
                                         ["feature", "n", *columns])

    columns = [f"w{k}" for k in range(CLASSES)]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = id_and_text(docs).mapInArrow(run, "feature long, n long, " + ", ".join(f"{c} double" for c in columns))
    mean = rows.groupBy("feature").agg(*((F.sum(c) / F.sum("n")).cast("float").alias(c) for c in columns)).toPandas()
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    weights[mean["feature"].to_numpy(np.int64)] = mean[columns]
    return weights


def fit_class_model(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learn from all texts of ``docs``: the model, and the stored counts of all words."""
    stored = corpus_counts(docs).checkpoint()
    pairs, counts = stored.where("pair").select("word", "n").toPandas(), stored.where("not pair").drop("pair")
    total = counts.agg(F.sum("n")).first()[0] or 0
    classes = classes_of_endings(np.bincount(pairs["word"].astype(np.int64), pairs["n"], ENDINGS * NEIGHBOURS).reshape(ENDINGS, NEIGHBOURS))
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
    own = classes[by_ending["ending"].to_numpy(np.int64)]
    frequent = counts.where(F.col("n") >= F.lit(max(1.0, total * FREQUENT))).select("word", "n").toPandas().sort_values("word")
    model = ClassModel(classes, np.bincount(own, by_ending["n"], CLASSES), np.bincount(own, by_ending["types"], CLASSES),
                       np.zeros((FEATURES, CLASSES), np.float32), frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64))
    model.weights = train(docs, model)
    return model, counts


def partial_scores(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Per text one row with all that frequent words settle, and one per other word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words, settled = shared.value, WordNumbers(), np.empty(0)
        share = np.log10(own.tokens + EXTRA * (own.types + 1))
        for part in slices(batches):
            ids, size = words.read(as_bytes(part.column("text")))
            codes, doc = np.array(words.codes), np.repeat(np.arange(len(size)), size)
            features, kind = own.features(ids, size, words), own.classes[np.array(words.endings)[ids]]
            chance = np.concatenate([np.log10(own.beliefs(features[a:a + STEP_TOKENS])[np.arange(len(kind[a:a + STEP_TOKENS])),
                                     kind[a:a + STEP_TOKENS]].astype(float) + 1e-30) for a in range(0, len(ids), STEP_TOKENS)])
            settled = np.append(settled, own.settled(codes[len(settled):]))
            rare = np.isnan(settled)[ids]
            pairs, times = np.unique(doc[rare] * len(codes) + ids[rare], return_counts=True)
            docs_of, none = part.column("doc_id").to_numpy(), np.zeros(len(pairs))
            tally = lambda w=None: np.bincount(doc, w, len(size))
            counted = tally(np.nan_to_num(settled)[ids])
            columns = [(docs_of, docs_of[pairs // len(codes)]), (docs_of * 0x5851F42D4C957F2D, codes[pairs % len(codes)]),
                       (0 * size, times), (size, none), (tally(~rare), none), (counted, none), (tally(chance - share[kind]), none)]
            kinds = [pa.int64()] * 5 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(k.to_pandas_dtype())) for c, k in zip(columns, kinds)],
                                             ["doc_id", "word", "times", "n_tokens", "n_known", "counted", "classed"])
            if len(words) > NUMBERED:
                words, settled = WordNumbers(), np.empty(0)

    shared = docs.sparkSession.sparkContext.broadcast(model)
    return id_and_text(docs).mapInArrow(
        run, "doc_id long, word long, times long, n_tokens long, n_known long, counted double, classed double")


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """Score every whole text.

    Returns ``doc_id, n_tokens`` (words and the end), ``n_known`` (seen in training),
    ``train_tokens, base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (log10 probability by the model). A null or empty text is one end token.
    Other columns are not looked at; rows that share a ``doc_id`` are summed.
    """
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    parts = partial_scores(docs, model).join(counts.select("word", "n"), "word", "left")
    n = F.coalesce("n", F.lit(0))
    summed = parts.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("counted") + F.col("times") * F.log10(n + EXTRA)).alias("counted"), F.sum("classed").alias("classed"))
    return summed.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("counted") - F.col("n_tokens") * float(np.log10(total + EXTRA * (types + 1)))).alias("base_score"),
                         (F.col("counted") + F.col("classed")).alias("score"))
