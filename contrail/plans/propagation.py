"""How schedules and delays carry from one leg of an aircraft to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.clock import minutes_between
from contrail.operators.sequence import segmented_lag
from contrail.plans.cleaning import MIN_TURNAROUND_MINUTES

LEG_KEY = ["tail_num", "crs_dep_datetime", "crs_arr_datetime", "origin", "dest"]
QUANTILES = {"p10": 0.1, "q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9}


def distinct_legs(sequence: DataFrame) -> DataFrame:
    """One row per scheduled leg of the sequence report: of repeated rows the one that
    departed last, a delayed one first among equals."""
    values = ["utc_dep_datetime", "dep_del15", "leg_seq", "utc_crs_dep_datetime", "utc_crs_arr_datetime"]
    return sequence.groupBy(*LEG_KEY).agg(F.max(F.struct(*values)).alias("_l")).select(*LEG_KEY, "_l.*")


def follow_legs(legs: DataFrame, **values: str) -> DataFrame:
    """Add columns of the aircraft's previous leg, and the leg's position (``_seq``)."""
    return segmented_lag(legs, key=["tail_num"], bucket=F.to_date("utc_dep_datetime"),
                         order=[F.col("utc_dep_datetime"), F.col("leg_seq")], values={k: F.col(c) for k, c in values.items()})


def turnaround_profile(sequence: DataFrame) -> DataFrame:
    """Scheduled turnaround minutes per origin and local departure hour: exact
    quantiles, and the share below the time that marks a swapped aircraft."""
    legs = follow_legs(distinct_legs(sequence), arrival="utc_crs_arr_datetime")
    minutes = legs.select("origin", F.hour("crs_dep_datetime").alias("dep_hour"),
                          minutes_between(F.col("prev_arrival"), F.col("utc_crs_dep_datetime")).alias("minutes"))
    counts = minutes.where("minutes is not null").groupBy("origin", "dep_hour", "minutes").agg(F.count("*").alias("n"))
    short = F.sum(F.when(F.col("minutes") < MIN_TURNAROUND_MINUTES, F.col("n")).otherwise(0))
    return counts.groupBy("origin", "dep_hour").agg(
        F.sum("n").alias("turnarounds"),
        *(F.percentile("minutes", F.lit(p), F.col("n")).alias(name) for name, p in QUANTILES.items()),
        (short / F.sum("n")).alias("swap_share"))


def delay_chains(sequence: DataFrame) -> DataFrame:
    """Runs of consecutive delayed legs of an aircraft, one row per run.

    A run starts at a delayed leg after one on time and ends before the next one on
    time. An aircraft's starts and ends alternate, so those of equal number belong
    together; no task needs all legs of an aircraft.
    """
    legs = follow_legs(distinct_legs(sequence), late="dep_del15", dest="dest")
    late, was_late = F.col("dep_del15") == 1, F.coalesce(F.col("prev_late"), F.lit(0)) == 1
    starts = legs.where(late & ~was_late).select("tail_num", "_seq", F.to_date("crs_dep_datetime").alias("crs_dep_date"), "origin")
    last = legs.groupBy("tail_num").agg(F.max(F.struct("_seq", "dep_del15", "dest")).alias("_l")).where("_l.dep_del15 = 1")
    ends = (legs.where(~late & was_late).select("tail_num", (F.col("_seq") - 1).alias("_seq"), F.col("prev_dest").alias("dest"))
            .union(last.select("tail_num", "_l._seq", "_l.dest")))

    def numbered(rows: DataFrame, place: str) -> DataFrame:
        return segmented_lag(rows.withColumnRenamed("_seq", place), key=["tail_num"], bucket=F.floor(F.col(place) / 1000),
                             order=[F.col(place)], values={place: F.col(place)}).drop(f"prev_{place}", "_is_first")

    runs = numbered(starts, "_first").join(numbered(ends, "_last_leg"), ["tail_num", "_seq"])
    of_day = Window.partitionBy("tail_num", "crs_dep_date").orderBy("_seq")
    return runs.select("tail_num", "crs_dep_date", F.row_number().over(of_day).alias("run_no"),
                       (F.col("_last_leg") - F.col("_first") + 1).cast("long").alias("legs"), "origin", "dest")
