"""Delay profiles and summary statistics over the analysis table.

Every profile is a grouped aggregate with map-side partial aggregation; ranked
outputs order the aggregated groups (bounded by the number of carriers,
routes or airports), never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL = "dep_del15"
BOX_COLUMNS = ["dep_wind_speed", "crs_dep_hour", "aircraft_age"]
MODEL_FEATURES = ["prev_fl_del", "crs_dep_hour", "dep_thunderstorm", "arr_slot_controlled"]
# Numeric (int or double) columns of the analysis table, in table order.
NUMERIC_ANALYSIS_COLUMNS = [
    "crs_dep_hour", "mkt_carrier_airline_id", "mkt_carrier_fl_num", "origin_airport_id",
    "origin_city_market_id", "dest_airport_id", "dest_city_market_id", "dep_slot_controlled",
    "arr_slot_controlled", "dep_del15", "prev_fl_del", "aircraft_age", "dep_wind_speed",
    "dep_wind_gust_speed", "dep_visibility", "dep_fog", "dep_thunderstorm", "dep_rain", "dep_w_diff",
]


def label_counts(df: DataFrame, key: Column | str, label: str = LABEL) -> DataFrame:
    """Per non-null key: rows with label 0 (n0), with label 1 (n1), and all rows (total)."""
    k = F.col(key) if isinstance(key, str) else key
    name = key if isinstance(key, str) else "key"
    return (df.filter(k.isNotNull()).groupBy(k.alias(name))
            .agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"),
                 F.count(F.lit(1)).alias("total")))


def with_shares(counts: DataFrame) -> DataFrame:
    """Row percentages (0 to 100) of each label."""
    return counts.withColumns({"pct0": 100.0 * F.col("n0") / F.col("total"),
                               "pct1": 100.0 * F.col("n1") / F.col("total")})


def delay_share(df: DataFrame, key: str) -> DataFrame:
    """Share of on-time and delayed departures per value of ``key`` (nulls left out)."""
    return with_shares(label_counts(df, key)).select(key, "pct0", "pct1")


def position_by(df: DataFrame, order: list[Column]) -> Column:
    """1-based rank over an already aggregated, bounded result."""
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def delay_share_by_carrier(df: DataFrame) -> DataFrame:
    s = delay_share(df, "mkt_carrier")
    return s.withColumn("position", position_by(s, [F.col("pct1").desc(), F.col("mkt_carrier").asc()]))


def delay_share_lowest(df: DataFrame, key: str, n: int = 40) -> DataFrame:
    """Shares for the ``n`` lowest distinct non-null values of ``key`` (not values up to n)."""
    counts = label_counts(df, key)
    kept = counts.orderBy(F.col(key).asc()).limit(n)
    return with_shares(kept).select(key, "pct0", "pct1")


def route_key(origin: Column, dest: Column) -> Column:
    """Directed route text: 'AAA-BBB' differs from 'BBB-AAA'."""
    return F.concat(origin, F.lit("-"), dest)


def route_crosstab(df: DataFrame) -> DataFrame:
    return label_counts(df.withColumn("route", route_key(F.col("origin"), F.col("dest"))), "route")


def top_k_delay(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest key values (ties by key), ranked by delayed share."""
    counts = label_counts(df, key)
    busiest = counts.orderBy(F.col("total").desc(), F.col(key).asc()).limit(k)
    s = with_shares(busiest)
    return s.select(key, "total", "pct0", "pct1",
                    position_by(s, [F.col("pct1").desc(), F.col(key).asc()]).alias("position"))


def top_routes_delay(df: DataFrame, k: int = 20) -> DataFrame:
    return top_k_delay(df.withColumn("route", route_key(F.col("origin"), F.col("dest"))), "route", k)


def mean_gap(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("flights"), F.avg("dep_w_diff").alias("mean_gap"))


def value_counts(df: DataFrame, key: str, name: str = "flights") -> DataFrame:
    """Rows per non-null value of ``key``."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def age_delay_share(df: DataFrame) -> DataFrame:
    c = label_counts(df, "aircraft_age")
    return c.select("aircraft_age", F.col("total").alias("flights"),
                    (100.0 * F.col("n1") / F.col("total")).alias("pct1"))


def freshness_by_station(df: DataFrame, minutes: int = 30) -> DataFrame:
    agg = df.groupBy("dep_station").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("dep_w_diff") <= minutes).alias("fresh"),
        F.avg("dep_w_diff").alias("mean_gap"))
    return agg.select("dep_station", "flights", "fresh", (F.col("fresh") / F.col("flights")).alias("fresh_share"),
                      "mean_gap")


# ---------------------------------------------------------------- box plots

def _long_values(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """(column, label, value) rows for the non-null values of ``columns``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                for c in columns]))
    return (df.select(F.col(label).alias(label), pairs.alias("_p"))
            .select("_p.column", label, "_p.value").filter(F.col("value").isNotNull()))


def _whiskers(values: DataFrame, quart: DataFrame, label: str) -> DataFrame:
    fences = quart.withColumns({
        "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
    })
    # One row per (column, label): a handful of rows, safe to broadcast.
    j = values.join(F.broadcast(fences.select("column", label, "_lo", "_hi")), ["column", label])
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    agg = j.groupBy("column", label).agg(
        F.min(F.when(inside, F.col("weight_value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("weight_value"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(0)).cast("long").alias("outliers"))
    return quart.join(agg, ["column", label])


def box_statistics(df: DataFrame, columns: list[str] = BOX_COLUMNS, label: str = LABEL) -> DataFrame:
    """Exact quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts.

    Values are first counted per distinct value, so the exact percentiles work on
    a table whose size is the number of distinct values, not rows.
    """
    counts = (_long_values(df, columns, label).groupBy("column", label, "value")
              .agg(F.count(F.lit(1)).alias("cnt")))
    quart = counts.groupBy("column", label).agg(
        F.sum("cnt").cast("long").alias("n"),
        F.percentile(F.col("value"), F.lit(0.25), F.col("cnt")).alias("q1"),
        F.percentile(F.col("value"), F.lit(0.5), F.col("cnt")).alias("median"),
        F.percentile(F.col("value"), F.lit(0.75), F.col("cnt")).alias("q3"))
    values = counts.withColumn("weight_value", F.col("value"))
    out = _whiskers(values, quart, label)
    return out.select("column", label, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def approx_box_statistics(df: DataFrame, columns: list[str] = BOX_COLUMNS, label: str = LABEL) -> DataFrame:
    """Quartiles taken as the value nearest in rank, without interpolation, so that
    running counts over the distinct values are enough; whiskers and outliers then
    follow exactly from those quartiles."""
    counts = (_long_values(df, columns, label).groupBy("column", label, "value")
              .agg(F.count(F.lit(1)).alias("cnt")))
    group = Window.partitionBy("column", label)
    ranked = counts.withColumns({"_upto": F.sum("cnt").over(group.orderBy("value")), "n": F.sum("cnt").over(group)})
    at = lambda p: F.min(F.when(F.col("_upto") > F.round(p * (F.col("n") - 1)), F.col("value")))
    quart = ranked.groupBy("column", label).agg(
        F.first("n").alias("n"), at(0.25).alias("q1"), at(0.5).alias("median"), at(0.75).alias("q3"))
    out = _whiskers(counts.withColumn("weight_value", F.col("value")), quart, label)
    return out.select("column", label, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def approx_gap_percentiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    qs = F.percentile_approx("dep_w_diff", [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy("dep_station").agg(F.count(F.lit(1)).alias("flights"), qs.alias("_q"))
    return agg.select("dep_station", "flights", *[F.col("_q")[i].cast("int").alias(n)
                                                  for i, n in enumerate(["p50", "p90", "p99"])])


def approx_distinct_aircraft(clean_flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    agg = clean_flights.groupBy("mkt_carrier", "crs_dep_date").agg(
        F.count(F.lit(1)).alias("legs"), F.approx_count_distinct("tail_num", rsd).alias("_a"))
    return agg.select("mkt_carrier", "crs_dep_date", "legs", F.least("_a", "legs").alias("aircraft"))


# ---------------------------------------------------------------- correlation

def _pearson(x: str, y: str) -> Column:
    """Pearson r over rows where both are non-null; null when either is constant."""
    sxy, sxx, syy = F.regr_sxy(F.col(y), F.col(x)), F.regr_sxx(F.col(y), F.col(x)), F.regr_syy(F.col(y), F.col(x))
    denom = F.sqrt(sxx * syy)
    return F.when((F.regr_count(F.col(y), F.col(x)) >= 2) & (denom > 0), sxy / denom)


def target_correlations(df: DataFrame, columns: list[str] = NUMERIC_ANALYSIS_COLUMNS,
                        label: str = LABEL) -> DataFrame:
    """Correlation of each numeric column with the label, ranked (nulls last)."""
    row = df.agg(*[_pearson(c, label).alias(c) for c in columns])
    long = row.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("r"))
                                          for c in columns])).alias("_p")).select("_p.*")
    return long.withColumn("position", position_by(long, [F.col("r").desc_nulls_last(), F.col("column").asc()]))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None, digits: int = 3) -> DataFrame:
    """Pairwise correlations of ``columns`` rounded half to even; all ordered pairs."""
    columns = columns or [LABEL, *MODEL_FEATURES]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    row = df.agg(*[_pearson(a, b).alias(f"{a}|{b}") for a, b in pairs])
    cells = []
    for a, b in pairs:
        r = F.bround(F.col(f"`{a}|{b}`"), digits).cast("double")
        cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), r.alias("r")))
    return row.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("fraction", F.col("rows") / F.sum("rows").over(Window.partitionBy()))
