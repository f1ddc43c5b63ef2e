"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected at random to a few dimensions and ordered along a Hilbert
curve, which keeps most near vectors near in the order. Several projections with
shifted grids give several orders. A query is compared with the rows around it in
every order, and the merged windows are ranked by exact distance.

How wide the windows must be depends on the data, so it is measured: the true
neighbours of some queries are looked up in the orders, and windows reach far enough
to hold ``RECALL`` of them. Orders are cut into blocks, and a query visits all blocks
that its window touches, so neither windows nor tasks end at each other's edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Orders, projected dimensions, grid bits per dimension, and bits of them in the first half of a key.
CURVES, DIMENSIONS, BITS, COARSE = 16, 8, 14, 7
#: Rows that a window reaches to each side at least, and keys of an order per partition.
REACH, PARTITION_ROWS = 2048, 262_144
#: Rows and queries that meet in one task at most.
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 65_536
#: Queries whose true neighbours set the windows, and the share of these neighbours to be found.
MEASURED, RECALL = 256, 0.95


def hilbert_keys(cells: np.ndarray, bits: int, coarse: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions along the Hilbert curve of grid cells (rows of coordinates below 2**bits),
    as the part from the ``coarse`` highest bits of each coordinate and the rest."""
    x, n = cells.T.copy(), cells.shape[1]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros((2, len(cells)), np.int64)
    for level in range(bits - 1, -1, -1):
        part = int(level < bits - (bits if coarse is None else coarse))
        for row in x:
            keys[part] = keys[part] << 1 | (row >> level & 1)
    return keys[0], keys[1]


def curve_keys(vectors: np.ndarray, spread: float, curve: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of vectors in one order. ``spread``: typical size of a component."""
    rng = np.random.default_rng([curve, vectors.shape[1]])
    axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
    shift = rng.uniform(-0.5, 0.5, axes.shape[1])
    cells = (vectors @ axes / spread + shift + 4) / 8 * (1 << BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS, COARSE)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def nearest_rows(asked: np.ndarray, queries: np.ndarray, reps: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """``(asked_rep, rep, score)``: the ``k`` nearest rows of each query, but for itself."""
    squares, found = np.einsum("ij,ij->i", vectors, vectors), []
    step = max(1, (1 << 22) // len(reps))
    for start in range(0, len(asked), step):
        ids, part = asked[start:start + step], queries[start:start + step]
        own = np.einsum("ij,ij->i", part, part)[:, None]
        apart = own + squares - 2 * (part @ vectors.T)
        apart[ids[:, None] == reps] = np.inf
        last = min(k, len(reps)) - 1
        # The product rounds, so rows within its error of the last place are measured exactly too.
        limit = np.partition(apart, last, axis=1)[:, last:last + 1] + 1e-15 * vectors.shape[1] * (own + squares.max())
        q, r = np.nonzero(~(apart > limit) & (ids[:, None] != reps))
        exact = np.concatenate([np.zeros(0), *(np.sqrt(((part[q[i:i + 65536]] - vectors[r[i:i + 65536]]) ** 2).sum(1))
                                               for i in range(0, len(q), 65536))])
        order = np.lexsort((reps[r], exact, q))
        q, r, exact = q[order], r[order], exact[order]
        keep = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((ids[q[keep]], reps[r[keep]], exact[keep]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["asked_rep", "rep", "score"])


FOUND = "asked_rep long, rep long, score double"


def places_on_curves(classes: DataFrame, spread: dict[int, float], rows: int) -> DataFrame:
    """``(rep, size, curve, place)``: the place of every vector, from 0, in each order."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = matrix(part.column("vector"))
                for curve in range(CURVES):
                    key, fine = curve_keys(vectors, spread[int(size)], curve)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("rep"), part.column("size"), pa.array(np.full(len(key), curve, np.int32)), pa.array(key), pa.array(fine)],
                        ["rep", "size", "curve", "key", "fine"])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, past = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("rep", "size", "curve")), pa.array(np.full(n, part, np.int32)),
                                              pa.array(np.arange(past, past + n))], ["rep", "size", "curve", "part", "row"])
            past += n

    # Vectors that share even the fine cell are shuffled anew in every order.
    order = ["size", "curve", "key", "fine", F.xxhash64("rep", "curve"), "rep"]
    ordered = (classes.select("rep", "size", "vector").mapInArrow(keys, "rep long, size int, curve int, key long, fine long")
               .repartitionByRange(max(1, -(-rows * CURVES // PARTITION_ROWS)), *order).sortWithinPartitions(*order)
               .mapInArrow(numbered, "rep long, size int, curve int, part int, row long").checkpoint())
    parts = ordered.groupBy("size", "curve", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.partitionBy("size", "curve").orderBy("part")) - F.col("n") - F.col("first")
    return (ordered.join(parts.select("size", "curve", "part", before.alias("before")), ["size", "curve", "part"])
            .select("rep", "size", "curve", (F.col("row") + F.col("before")).alias("place")))


def measured_reach(classes: DataFrame, places: DataFrame, sizes: list[int], k: int) -> dict[int, int]:
    """Per vector length, how far windows must reach so that ``RECALL`` of the true
    neighbours of some queries lie in at least one of them."""
    drawn = Window.partitionBy("size").orderBy(F.xxhash64("rep"), "rep")
    sample = (classes.where(F.col("asked") & F.col("size").isin(sizes)).withColumn("n", F.row_number().over(drawn))
              .where(F.col("n") <= MEASURED).select("size", "rep", "vector").collect())
    by_size = {s: ([r["rep"] for r in sample if r["size"] == s], [r["vector"] for r in sample if r["size"] == s]) for s in {r["size"] for r in sample}}
    if not by_size:
        return {}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for s, (asked, queries) in by_size.items():
                part = batch.filter(pa.array(size == s))
                if part.num_rows:
                    yield nearest_rows(np.array(asked), np.array(queries, float), part.column("rep").to_numpy(), matrix(part.column("vector")), k)

    best = Window.partitionBy("asked_rep").orderBy("score", "rep")
    true = (classes.select("size", "rep", "vector").mapInArrow(search, FOUND).withColumn("n", F.row_number().over(best))
            .where(F.col("n") <= k).select("asked_rep", "rep").collect())
    wanted = classes.sparkSession.createDataFrame([(r,) for r in {x for pair in true for x in pair}], "rep long")
    at: dict[int, dict[int, int]] = {}
    size_of = {}
    for r in places.join(F.broadcast(wanted), "rep").collect():
        at.setdefault(r["rep"], {})[r["curve"]] = r["place"]
        size_of[r["rep"]] = r["size"]
    apart: dict[int, list[int]] = {}
    for asked, rep in true:
        apart.setdefault(size_of[asked], []).append(min(abs(at[asked][c] - at[rep][c]) for c in at[asked]))
    return {s: int(np.quantile(gaps, RECALL, method="higher")) for s, gaps in apart.items()}


def search_windows(classes: DataFrame, places: DataFrame, reach: dict[int, int], share: float, k: int) -> DataFrame:
    """The nearest other vectors of each asked one among the blocks that its windows touch."""
    widest = max([REACH, *reach.values()])
    block = min(BLOCK_ROWS, max(REACH, widest))
    slices = 1 + int((2 * widest + 2 * block) * share) // BLOCK_QUERIES  # queries of a block that meet it apart
    far = F.lit(REACH)
    for size, rows in reach.items():
        far = F.when(F.col("size") == size, max(REACH, rows)).otherwise(far)
    placed = classes.join(places.select("rep", "curve", "place"), "rep")
    of = lambda place: F.floor(place / block)
    rows = placed.select("size", "curve", of(F.col("place")).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
                         "rep", "vector")
    queries = placed.where("asked").select(
        "size", "curve", F.explode(F.sequence(of(F.greatest(F.lit(0), F.col("place") - far)), of(F.col("place") + far))).alias("block"),
        F.pmod(F.xxhash64("rep"), F.lit(slices)).cast("int").alias("slice"), "rep", "vector").toDF(*(f"asked_{c}" for c in rows.columns))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({"asked_rep": pa.array([], pa.int64()), "rep": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.Table.from_batches([nearest_rows(asked["asked_rep"].to_numpy(), matrix(asked["asked_vector"]), held["rep"].to_numpy(), matrix(held["vector"]), k)])

    keys = ["size", "curve", "block", "slice"]
    return queries.groupBy(*(f"asked_{c}" for c in keys)).cogroup(rows.groupBy(*keys)).applyInArrow(search, FOUND)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each query row by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers); other columns
    are only seen by ``is_query``. Vectors that are null, empty, all zero or hold a
    null, infinite or NaN component take no part, and vectors of different length
    are never compared. Returns ``query_id, rank`` (from 1)``, vec_id, score``;
    equal distances go to the smaller ``vec_id``. Rows that share a ``vec_id`` count
    as one, with the smallest of their vectors; rows without one take no part. Equal
    vectors are searched once, however many rows share them. Tables up to ``REACH``
    rows are searched whole. Where vectors have no structure that a curve could
    follow, windows grow with the table to keep their recall.
    """
    usable = F.expr("vec_id is not null and size(embedding) > 0 and "
                    "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)")
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                                        F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
    classes = rows.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.max("asked").alias("asked")).withColumn(
        "size", F.size("vector")).checkpoint()
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = classes.groupBy("size").agg(F.count("*").alias("n"), F.avg(squares / F.col("size")).alias("square"),
                                        F.avg(F.col("asked").cast("int")).alias("share")).collect()
    places = places_on_curves(classes, {r["size"]: r["square"] ** 0.5 for r in sizes}, sum(r["n"] for r in sizes))
    reach = measured_reach(classes, places, [r["size"] for r in sizes if r["n"] > REACH], k)
    windows = search_windows(classes, places, reach, max([0.0, *(r["share"] for r in sizes)]), k)

    # A class of equal vectors stands for its smallest ids; more than k + 1 are never needed.
    first = Window.partitionBy("vector").orderBy("vec_id")
    members = (rows.select("vector", "vec_id").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
               .join(classes.select("vector", "rep"), "vector").select("rep", "vec_id"))
    found = windows.groupBy("asked_rep", "rep").agg(F.min("score").alias("score")).union(
        classes.where("asked").select(F.col("rep").alias("asked_rep"), "rep", F.lit(0.0).alias("score")))
    by_class = Window.partitionBy("asked_rep").orderBy("score", "vec_id")
    near = found.join(members, "rep").withColumn("n", F.row_number().over(by_class)).where(F.col("n") <= k + 1)
    queries = rows.where("asked").join(classes.select("vector", F.col("rep").alias("asked_rep")), "vector").select(
        F.col("vec_id").alias("query_id"), "asked_rep")
    by_query = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (queries.join(near, "asked_rep").where("vec_id != query_id").withColumn("rank", F.row_number().over(by_query))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
