"""Bounded pieces of (id, text) rows inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

#: Bytes of text that one step inside a task holds at a time (a longer text is held alone).
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a corpus folder. Operators store steps, so a checkpoint folder is settled first."""
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """The columns an operator works on; a null text counts as empty. Other
    columns of ``docs`` never reach an operator, whatever their names."""
    text = F.coalesce(docs["text"], F.lit("")).alias("text")
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), text, *(docs[c] for c in more))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text."""
    return column.cast(pa.binary()).to_pylist()
