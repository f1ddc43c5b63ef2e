"""Join helpers: broadcast only what is proven small, and reference audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows that may be shipped to every task (zones, station maps and
# aircraft ages hold thousands to a few hundred thousand rows).
BROADCAST_ROW_LIMIT = 500_000

# Combinations of values that a code may stand for.
CODED_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check runs a bounded count (it stops after ``max_rows + 1`` rows); a
    larger side is left to the planner, which shuffles both sides.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def coded(df: DataFrame, code: str, columns: list[str], max_rows: int = CODED_ROW_LIMIT) -> tuple[DataFrame, DataFrame | None]:
    """``df`` with the hash ``code`` in place of ``columns``, and the table from which
    :func:`decoded` puts them back.

    This makes rows shorter that a shuffle moves, where ``columns`` repeat few
    combinations. With more than ``max_rows`` of them, or two of one hash, ``df`` stays
    as it is and the table is None.
    """
    hashed = F.hash(*columns)
    table = df.select(hashed.alias(code), *columns).distinct().limit(max_rows + 1)
    found = table.agg(F.count("*").alias("rows"), F.countDistinct(code).alias("codes")).first()
    if found.rows > max_rows or found.codes < found.rows:
        return df, None
    return df.withColumn(code, hashed).drop(*columns), table


def decoded(df: DataFrame, code: str, table: DataFrame | None) -> DataFrame:
    """Rows of :func:`coded` with their columns again."""
    return df if table is None else df.join(F.broadcast(table), code).drop(code)


def missing_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                       constraint: str) -> DataFrame:
    """Values of ``child.column`` absent from ``parent.parent_key``, with how many
    child rows hold each; nulls are not violations."""
    keys = parent.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    counts = (child.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    missing = counts.join(keys, counts["value"] == keys["_k"], "left_anti")
    return missing.select(F.lit(constraint).alias("constraint"), "value", "rows")
