"""Writing derived tables so later jobs reuse them and lineage stays short."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from contrail.sources.raw import file_at


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", rebalance: bool = True) -> None:
    """Write Parquet. With ``partition_by`` and dynamic overwrite (set by
    :func:`contrail.session.apply_runtime_conf`), rewriting a partition value
    replaces only that partition, so a rerun never leaves rows twice.

    Without ``rebalance`` each task writes its rows where they are: for tables read from
    files in large splits, or already laid out by ``partition_by``."""
    if partition_by and rebalance:
        # Rebalance on the partition columns: each task then writes a few dates
        # instead of a file for every date, and adaptive execution splits a busy
        # date over several tasks and merges small ones.
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path``, then name it ``path`` in one step.

    Whoever reads ``path`` finds a whole table or none. An existing one stays: if two
    applications build it at once, the first to finish gives the table, and the other
    drops its own copy.
    """
    target, files = file_at(spark, path)
    if files.exists(target):
        return
    built, _ = file_at(spark, f"{path}.{uuid.uuid4().hex}")
    write(built.toString())
    fs = spark._jvm.org.apache.hadoop.fs
    keep_existing = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    try:
        fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(built, target, keep_existing)
    except Py4JJavaError:
        if not files.exists(target):
            raise
        files.delete(built, True)  # made above


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return a frame reading it back, cutting the lineage."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path).select(*df.columns)
