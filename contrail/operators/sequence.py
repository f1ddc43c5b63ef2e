"""Previous-row values along an ordered sequence, without one task per key.

A plain ``lag`` window partitioned by the sequence key (an aircraft) puts the
whole key into one task; a key that holds a large share of the rows (a junk
registration, a placeholder) then stalls the stage. Here the sequence is split
into segments by a bucket that rises with the order (the departure date), so a
window runs per (key, bucket). The first row of each segment takes its previous
values from the last row of the closest earlier non-empty segment, found with a
small window over one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def segmented_lag(df: DataFrame, key: list[str], bucket: Column, order: list[Column],
                  values: dict[str, Column], prefix: str = "prev_", moved: DataFrame | None = None) -> DataFrame:
    """Add ``prefix + name`` holding each value of the previous row in order.

    ``bucket`` must not decrease along ``order`` within a key (it is typically
    the date of the first order column). Rows with the same key and bucket are
    ordered by ``order``; the first row of a key gets nulls. The result also
    carries ``_is_first`` (true for the first row of the whole key sequence)
    and ``_seq``, the row's position in its key's sequence from 1.

    ``moved`` may hold the rows of ``df`` once more, with their bucket as ``_seg`` and
    already partitioned by key and ``_seg``. Wide rows can so be moved in a shorter form.
    """
    b = "_seg"
    staged = df.withColumn(b, bucket)

    # Values join the order so that rows tied on ``order`` still have one
    # fixed sequence, and so one fixed last row per segment.
    ties = [*order, *values.values()]
    w = Window.partitionBy(*key, b).orderBy(*[c.asc_nulls_first() for c in ties])

    # Each segment's size and last row, without moving or sorting all of its rows.
    last = F.max(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(ties)]))
    seg_last = staged.groupBy(*key, b).agg(last.alias("_max"), F.count(F.lit(1)).alias("_n")).withColumn(
        "_last", F.struct(*[F.col(f"_max._{i}").alias(k) for i, k in enumerate(values, len(order))]))
    staged = (staged if moved is None else moved).withColumns({"_rn": F.row_number().over(w)} | {f"{prefix}{k}": F.lag(c, 1).over(w) for k, c in values.items()})
    wk = Window.partitionBy(*key).orderBy(b)
    seg_last = seg_last.withColumn("_before", F.lag("_last", 1).over(wk))
    # Rows in all earlier segments, so positions run on across segments.
    seg_last = seg_last.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    boundary = seg_last.select(*key, b, "_before", "_offset")

    # Only the first row of a segment needs the boundary values; join them all
    # on (key, bucket), which matches the windowed side's existing partitioning.
    joined = staged.join(boundary, on=[*key, b], how="left")
    first = F.col("_rn") == 1
    out = joined
    for k in values:
        out = out.withColumn(f"{prefix}{k}",
                             F.when(first, F.col("_before")[k]).otherwise(F.col(f"{prefix}{k}")))
    out = out.withColumn("_is_first", first & F.col("_before").isNull())
    out = out.withColumn("_seq", (F.col("_offset") + F.col("_rn")).cast("int"))
    return out.drop(b, "_rn", "_before", "_offset")
