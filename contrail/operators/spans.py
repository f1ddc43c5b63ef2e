"""Totals over all spans of time that hold a moment, without pairing moments and spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def covering_totals(moments: DataFrame, spans: DataFrame, by: list[str], t: str, totals: list[str],
                    bucket_width: int = 1440) -> DataFrame:
    """Add to every row of ``moments`` the columns ``totals``, summed over the spans of its group that hold ``t``.

    ``spans`` has the grouping columns ``by``, whole numbers ``first`` and ``last`` (both
    included) and the columns ``totals``. A total rises where a span begins and falls after
    its end, so running sums over distinct times answer for all rows. Spans are cut at the
    ends of buckets, which keeps each running sum within one bucket of one group. Rows with
    a null in ``by`` or ``t`` get 0; a span that ends before it begins counts nowhere.
    """
    width = F.lit(bucket_width).cast("long")

    def bucket(column: str):
        return F.floor(F.col(column) / width)

    pieces = spans.where("first <= last").withColumn("_b", F.explode(F.sequence(bucket("first"), bucket("last"))))
    rise = F.struct(F.greatest(F.col("first").cast("long"), F.col("_b") * width).alias("_t"), *(F.col(c).cast("long").alias(c) for c in totals))
    fall = F.struct((F.col("last").cast("long") + 1).alias("_t"), *((-F.col(c)).cast("long").alias(c) for c in totals))
    steps = pieces.select(*by, "_b", F.explode(F.array(rise, fall)).alias("_s")).select(*by, "_b", "_s.*", F.lit(False).alias("_asked"))
    asked = moments.select(*by, bucket(t).alias("_b"), F.col(t).cast("long").alias("_t"), *(F.lit(0).cast("long").alias(c) for c in totals),
                           F.lit(True).alias("_asked"))
    times = steps.unionByName(asked).groupBy(*by, "_b", "_t").agg(*(F.sum(c).alias(c) for c in totals), F.max("_asked").alias("_asked"))
    so_far = Window.partitionBy(*by, "_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = times.withColumns({c: F.sum(c).over(so_far) for c in totals}).where("_asked").select(*by, F.col("_t").alias(t), *totals)
    return moments.join(known, [*by, t], "left").select(*moments.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in totals))
