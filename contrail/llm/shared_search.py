"""Ranked lexical search for many queries at once, which share their common parts.

Sets of terms that several queries hold are found first. Each becomes a node over two
smaller ones, down to single terms. For a block of documents, every node's scores are
added up once, and each query adds up the few nodes that are left of it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.contamination import WORD_BYTES
from contrail.llm.texts import as_bytes, id_and_text, slices

TOP = 20
#: Bytes of query texts that one pass over the documents answers.
QUERY_BYTES = 1 << 20
#: Scores that a task holds at a time: nodes times documents.
HELD = 1 << 22


@dataclass
class SharedQueries:
    """Queries as a graph. Leaves are ``(term, repeats)``; node ``len(leaves) + i`` adds
    up the two nodes of ``pairs[i]``; query q adds up the nodes of ``rest[q]``."""

    ids: list[str]
    terms: dict[bytes, int]
    leaves: np.ndarray
    pairs: np.ndarray
    levels: list[np.ndarray]
    rest: list[np.ndarray]


def shared_pairs(queries: list[set[int]], first: int) -> list[tuple[int, int]]:
    """Replace pairs of nodes that two or more queries hold by new nodes, numbered from
    ``first``, most frequent pairs first, until no such pair is left. Changes ``queries``."""
    pairs: list[tuple[int, int]] = []
    holders = defaultdict(set)
    for q, nodes in enumerate(queries):
        for node in nodes:
            holders[node].add(q)
    fresh = set(holders)
    while fresh:
        counts = Counter(p for q in queries for p in combinations(sorted(q), 2) if p[1] in fresh or p[0] in fresh)
        fresh = set()
        for (a, b), n in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
            both = holders[a] & holders[b] if n > 1 else ()
            if len(both) > 1:
                node = first + len(pairs)
                pairs.append((a, b))
                fresh.add(node)
                holders[node] = both
                holders[a] -= both
                holders[b] -= both
                for q in both:
                    queries[q] -= {a, b}
                    queries[q].add(node)
    return pairs


def share_queries(texts: dict[str, list[str]]) -> SharedQueries:
    """Find the common parts of queries, each given by its texts."""
    counts = [Counter(w for t in own for w in t.encode().translate(WORD_BYTES).split()) for own in texts.values()]
    terms = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    leaves = {leaf: i for i, leaf in enumerate(sorted({(terms[t], n) for c in counts for t, n in c.items()}))}
    queries = [{leaves[terms[t], n] for t, n in c.items()} for c in counts]
    pairs = shared_pairs(queries, len(leaves))
    depth = [0] * len(leaves)
    for a, b in pairs:
        depth.append(1 + max(depth[a], depth[b]))
    of = np.array(depth[len(leaves):], np.int64)
    return SharedQueries(list(texts), terms, np.array(list(leaves), np.int64).reshape(-1, 2), np.array(pairs, np.int64).reshape(-1, 2),
                         [np.flatnonzero(of == d) for d in range(1, max(depth, default=0) + 1)], [np.array(sorted(q), np.int64) for q in queries])


def term_counts(texts: list[bytes], terms: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then text, term and occurrences of the wanted ones."""
    size, found = np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        words = text.translate(WORD_BYTES).split()
        size[i] = len(words)
        own = np.fromiter(map(terms.get, words, repeat(-1)), np.int64, len(words))
        found.append(own[own >= 0] + i * len(terms))
    at, n = np.unique(np.concatenate(found), return_counts=True)
    return size, at // max(1, len(terms)), at % max(1, len(terms)), n


def corpus_counts(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and documents that hold each wanted term."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value) + 2, np.int64)
        for part in slices(batches):
            size, _, term, _ = term_counts(as_bytes(part.column("text")), wanted.value)
            total[:-2] += np.bincount(term, minlength=len(total) - 2)
            total[-2:] += np.count_nonzero(size), size.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    for term, n in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def query_scores(queries: SharedQueries, gains: np.ndarray) -> np.ndarray:
    """Scores of documents for each query, from each term's gain in each document."""
    nodes = np.empty((len(queries.leaves) + len(queries.pairs), gains.shape[1]), np.int64)
    nodes[:len(queries.leaves)] = gains[queries.leaves[:, 0]] * queries.leaves[:, 1:]
    for level in queries.levels:
        left, right = queries.pairs[level].T
        nodes[len(queries.leaves) + level] = nodes[left] + nodes[right]
    return np.stack([nodes[own].sum(0) for own in queries.rest])


def best_of(query: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Positions of the best documents of each query."""
    order = np.lexsort((doc, -score, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < top]


def block_matches(docs: DataFrame, queries: SharedQueries, top: int) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of each task for one block of queries."""
    n_docs, n_terms, df = corpus_counts(docs, queries.terms)
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    sent = docs.sparkSession.sparkContext.broadcast((queries, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = sent.value
        best = [np.empty(0, np.int64)] * 3
        least = np.ones(len(queries.ids), np.int64)  # score that can still enter a query's best
        width = max(1, HELD // (len(queries.leaves) + len(queries.pairs)))
        for part in slices(batches):
            size, text, term, tf = term_counts(as_bytes(part.column("text")), queries.terms)
            ids = part.column("doc_id").to_numpy()
            spread = 75 + 25 * size * n_docs // max(1, n_terms)
            gain = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * spread[text]))
            for a in range(0, len(ids), width):
                own = slice(*np.searchsorted(text, [a, a + width]))
                gains = np.zeros((len(weight), min(width, len(ids) - a)), np.int64)
                gains[term[own], text[own] - a] = gain[own]
                scores = query_scores(queries, gains)
                query, doc = np.nonzero(scores >= least[:, None])
                best = [np.concatenate(x) for x in zip(best, (query, ids[a + doc], scores[query, doc]))]
                keep = best_of(*best, top)
                best = [x[keep] for x in best]
                full = np.bincount(best[0], minlength=len(least)) == top
                last = np.searchsorted(best[0], np.flatnonzero(full), "right") - 1
                least[full] = best[2][last]
        items = pa.array(queries.ids, pa.string()).take(pa.array(best[0]))
        yield pa.RecordBatch.from_arrays([items, *map(pa.array, best[1:])], ["item", "doc_id", "score"])

    return docs.mapInArrow(run, "item string, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each item, by the terms of its text.

    Terms are runs of letters, digits and characters above ASCII, A-Z lower-cased. A
    rare term weighs more; repeats in a document count ever less, and less in a long
    one. ``docs`` has ``doc_id, text``; ``items`` has ``item_id, text``; other columns
    are not looked at. Returns ``item_id, rank`` (from 1), ``doc_id`` and ``score``, equal
    scores by ``doc_id``; documents without a common term are left out. Null and empty
    texts have no terms. Rows without an id are left out. Different texts under one
    ``item_id`` make one query; each row that repeats a ``doc_id`` is ranked for itself.
    """
    docs = id_and_text(docs).where("doc_id is not null")
    rows = items.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null and text is not null").distinct()
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = docs.sparkSession.createDataFrame([], "item string, doc_id long, score long")
    for block in range(blocks):
        texts = defaultdict(list)
        for item, text in rows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            texts[item].append(text)
        queries = share_queries(texts)
        if queries.terms:
            found = found.union(block_matches(docs, queries, top))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("item").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")
