"""Data-quality reports on the raw inputs: rejected texts, split registrations, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.clock import minute_index
from contrail.functions.registry import with_n_prefix
from contrail.functions.weather import accepted_visibility, accepted_wind
from contrail.operators.joins import coded, decoded
from contrail.operators.sequence import segmented_lag
from contrail.plans.cleaning import PLACE_COLUMNS, RAW_LEG_COLUMNS

RAW_FLIGHT_KEY = ["TAIL_NUM", "FL_DATE", "CRS_DEP_TIME", "CRS_ARR_TIME", "ORIGIN", "DEST"]


def weather_value_rejects(reports: DataFrame) -> DataFrame:
    """Distinct non-null wind, gust and visibility texts the cleaning replaces,
    with the number of rows holding each (one scan, pre-aggregated)."""
    checks = [
        ("HourlyWindSpeed", accepted_wind),
        ("HourlyWindGustSpeed", accepted_wind),
        ("HourlyVisibility", accepted_visibility),
    ]
    cells = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("raw_value"),
                               (~ok(F.col(name))).alias("_bad")) for name, ok in checks])
    long = reports.select(F.explode(cells).alias("_c")).select("_c.*")
    bad = long.filter(F.col("raw_value").isNotNull() & F.col("_bad"))
    return bad.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def tail_prefix_conflicts(legs: DataFrame) -> DataFrame:
    """Registrations seen both with and without the leading 'N'."""
    t = F.col("TAIL_NUM")
    agg = (legs.filter(t.isNotNull()).groupBy(with_n_prefix(t).alias("tail_num"))
           .agg(F.count_if(t.startswith("N")).alias("rows_with_n"),
                F.count_if(~t.startswith("N")).alias("rows_without_n")))
    return agg.filter((F.col("rows_with_n") > 0) & (F.col("rows_without_n") > 0))


def duplicate_flight_report(legs: DataFrame) -> DataFrame:
    """Raw flight keys delivered more than once: copies, distinct copies, and which
    columns differ between them (nulls equal to each other).

    Rows are moved once, to those of their key and with a code for the texts of their
    airports. Whole rows are then counted per distinct row, so a key with many exact
    repeats costs one row in the second aggregation.
    """
    short, places = coded(legs.filter(F.col("TAIL_NUM").isNotNull()), "_places", [c for c in PLACE_COLUMNS if c in RAW_LEG_COLUMNS])
    distinct_rows = (decoded(short.repartition(*RAW_FLIGHT_KEY), "_places", places)
                     .groupBy(*RAW_LEG_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    others = [c for c in RAW_LEG_COLUMNS if c not in RAW_FLIGHT_KEY]
    aggs = [F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    for c in others:
        # A column differs when its smallest and largest values differ, or when
        # it is null in some copies only.
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_nn_{c}")]
    per_key = distinct_rows.groupBy(*RAW_FLIGHT_KEY).agg(*aggs).filter(F.col("rows") > 1)

    def differs(c):
        some_null = (F.col(f"_nn_{c}") > 0) & (F.col(f"_nn_{c}") < F.col("distinct_rows"))
        return (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | some_null

    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in others]))
    return per_key.select(
        F.col("TAIL_NUM").alias("tail_num"), F.col("FL_DATE").alias("fl_date"),
        F.col("CRS_DEP_TIME").alias("crs_dep_time"), F.col("CRS_ARR_TIME").alias("crs_arr_time"),
        F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"),
        F.col("rows").cast("long").alias("rows"), F.col("distinct_rows").cast("long").alias("distinct_rows"),
        differing.alias("differing_columns"))


def station_report_gaps(weather: DataFrame) -> DataFrame:
    """Per station and report date: reports, and the longest stretch in minutes
    between consecutive reports (null with a single report).

    Flights whose departure falls in a long stretch get a stale nearest report,
    so this shows which stations make the weather match weak. The previous
    report comes from windows per (station, date, hour) bridged across hours,
    so one busy station-day is not one task.
    """
    t = minute_index(F.col("report_datetime"))
    seq = segmented_lag(weather.select("station_name", "report_date", "report_datetime", t.alias("_m")),
                        key=["station_name", "report_date"], bucket=F.hour("report_datetime"),
                        order=[F.col("report_datetime")], values={"m": F.col("_m")})
    gap = F.col("_m") - F.col("prev_m")
    return seq.groupBy("station_name", "report_date").agg(
        F.count(F.lit(1)).alias("reports"), F.max(gap).cast("int").alias("longest_gap_minutes"))
