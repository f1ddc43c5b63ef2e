"""Text quality scores from gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics, level by level, and kept as
flat arrays, so that a task scores many documents at once in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.texts import as_bytes, id_and_text, slices

#: Bound on the labelled rows that a fit gathers, however many there are.
SAMPLE_ROWS = 20_000
BINS, DEPTH, TREES, RATE, SHRINK = 64, 4, 80, 0.15, 1.0
#: Kinds of bytes whose share of a text is a statistic.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n", b".,;:'\"-()",
         b"!?", b"|/\\_=+~", b"#$%&*@^", b"<>[]{}`", bytes(range(128, 256))]
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _k, _bytes in enumerate(KINDS):
    KIND_OF[list(_bytes)] = _k
STATISTICS = len(KINDS) + 10


def statistics(texts: list[bytes]) -> np.ndarray:
    """A row of statistics per text: sizes, shares of kinds of bytes, repetition. An
    empty text has zeros."""
    out = np.zeros((len(texts), STATISTICS), np.float32)
    for row, text in zip(out, texts):
        if not text.strip():
            continue
        words, lines = text.split(), text.splitlines()
        n, m, kept = len(words), len(text), [x for x in lines if x.strip()]
        kinds = np.bincount(KIND_OF[np.frombuffer(text, np.uint8)], minlength=len(KINDS) + 1)
        row[:len(KINDS)] = kinds[:-1] / m
        row[len(KINDS):] = (np.log(m), np.log(n), np.log(len(lines)), (m - kinds[3] - kinds[4]) / n, n / len(kept),
                            len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(set(kept)) / len(kept),
                            max(map(len, words)), sum(map(eq, kept, kept[1:])) / len(kept))
    return out


class BoostedTrees:
    """Logistic gradient boosting; each tree is a complete binary tree in flat arrays."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.feature = np.zeros((TREES, 2 ** DEPTH - 1), np.int64)
        self.above = np.full((TREES, 2 ** DEPTH - 1), np.inf, np.float32)
        self.leaf = np.zeros((TREES, 2 ** DEPTH), np.float64)
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = np.log(share / (1 - share))
        if len(set(labels.tolist())) < 2:
            return
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1]).astype(np.float32)) for c in rows.T]
        binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)], 1)
        margin = np.full(len(labels), self.base)
        for tree in range(TREES):
            p = 1 / (1 + np.exp(-margin))
            at = self.grow(tree, binned, cuts, p - labels, p * (1 - p))
            margin += self.leaf[tree][at]

    def grow(self, tree: int, binned: np.ndarray, cuts: list, slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
        """Add one tree by best histogram splits; the leaf of each row."""
        at = np.zeros(len(slope), np.int64)
        for depth in range(DEPTH):
            nodes, first = 2 ** depth, 2 ** depth - 1
            gain = np.zeros((binned.shape[1], nodes, BINS))
            for f in range(binned.shape[1]):
                key = at * BINS + binned[:, f]
                g, h = (np.bincount(key, w, nodes * BINS).reshape(nodes, BINS).cumsum(1) for w in (slope, bend))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                whole = g[:, -1:] ** 2 / (h[:, -1:] + SHRINK)
                gain[f] = np.where((h > 1) & (rest_h > 1), g * g / (h + SHRINK) + rest_g ** 2 / (rest_h + SHRINK) - whole, 0)
            flat = gain.transpose(1, 0, 2).reshape(nodes, -1)
            best = flat.argmax(1)
            for node in np.flatnonzero(flat.max(1) > 1e-9):
                f, cut = divmod(int(best[node]), BINS)
                self.feature[tree, first + node], self.above[tree, first + node] = f, cuts[f][cut]
            limit = np.where(np.isinf(self.above[tree, first + at]), BINS, best[at] % BINS)
            at = 2 * at + (binned[np.arange(len(at)), self.feature[tree, first + at]] > limit)
        g, h = (np.bincount(at, w, 2 ** DEPTH) for w in (slope, bend))
        self.leaf[tree] = -RATE * g / (h + SHRINK)
        return at

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of statistics."""
        margin, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, above, leaf in zip(self.feature, self.above, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > above[node])
            margin += leaf[node - 2 ** DEPTH + 1]
        return 1 / (1 + np.exp(-margin))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", bound: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit on labelled documents: all of them up to about ``bound`` rows, beyond that
    a random sample of that size, picked by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; null labels are left out.
    Without labelled rows every score is 0.5.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, bound / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = id_and_text(docs).join(F.broadcast(picked), "doc_id")  # about `bound` rows of two numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = statistics(as_bytes(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), pa.array(list(found), pa.list_(pa.float32()))],
                ["doc_id", "label", "found"])

    got = rows.select("doc_id", "text", "label").mapInArrow(run, "doc_id long, label int, found array<float>").toPandas()
    got = got.sort_values(["doc_id", "label"])
    found = np.array(got["found"].tolist(), np.float32).reshape(len(got), STATISTICS)
    return BoostedTrees(found, got["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id, score, predicted`` for every whole text. A null or empty text is
    scored from zero statistics. Other columns are not looked at."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for part in slices(batches):
            score = trees.score(statistics(as_bytes(part.column("text"))))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    shared = docs.sparkSession.sparkContext.broadcast(model)
    return id_and_text(docs).mapInArrow(run, "doc_id long, score double, predicted int")
