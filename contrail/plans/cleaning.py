"""Cleaning jobs: raw weather reports and raw flight legs to typed tables.

Weather cleaning is a single projection with no shuffle. Flight cleaning dates
each leg, converts it to UTC with its airports' zones (two broadcast lookups),
and orders each aircraft's legs to find the previous leg's delay and the
scheduled turnaround; that ordering is the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import clock
from contrail.functions.registry import with_n_prefix
from contrail.functions.weather import (WEATHER_CODES, clean_gust_speed, clean_visibility,
                                        clean_wind_speed, weather_flag)
from contrail.operators.joins import broadcast_if_small, coded, decoded
from contrail.operators.sequence import segmented_lag
from contrail.sources.raw import FLIGHT_LEGS_SCHEMA

RAW_LEG_COLUMNS = [f.name for f in FLIGHT_LEGS_SCHEMA.fields]

WEATHER_COLUMNS = ["station_name", "report_datetime", "report_date", "report_time", "wind_speed",
                   "wind_gust_speed", "visibility", "fog", "thunderstorm", "rain"]

CLEAN_FLIGHT_COLUMNS = [
    "crs_dep_datetime", "crs_dep_date", "crs_dep_time", "dep_hour", "crs_arr_datetime",
    "crs_arr_date", "crs_arr_time", "mkt_carrier", "mkt_carrier_airline_id", "mkt_carrier_fl_num",
    "tail_num", "origin_airport_id", "origin", "origin_city_market_id", "origin_city_name",
    "origin_state_nm", "dest_airport_id", "dest", "dest_city_market_id", "dest_city_name",
    "dest_state_nm", "dep_slot_controlled", "arr_slot_controlled", "dep_del15", "prev_fl_del",
]

# Minimum scheduled turnaround; a shorter one means the aircraft was swapped.
MIN_TURNAROUND_MINUTES = 20
FIRST_LEG_TURNAROUND_MINUTES = 60

# What describes a leg's airports, apart from their codes.
PLACE_COLUMNS = [f"{end}_{c}" for end in ("ORIGIN", "DEST") for c in ("AIRPORT_ID", "CITY_MARKET_ID", "CITY_NAME", "STATE_NM")] + [
    "origin_tz", "dest_tz"]

# The times that :func:`dated_legs` works out for a leg.
LEG_TIMES = ["crs_dep_datetime", "crs_arr_datetime", "dep_datetime", "utc_dep_datetime", "utc_crs_dep_datetime", "utc_crs_arr_datetime"]

# Order of one aircraft's legs: actual UTC departure, then the flight key,
# carrier and flight number.
LEG_ORDER = ["utc_dep_datetime", "crs_dep_datetime", "crs_arr_datetime", "ORIGIN", "DEST",
             "MKT_CARRIER", "MKT_CARRIER_FL_NUM"]


# ---------------------------------------------------------------- weather

def parse_report_time(text: Column) -> Column:
    """Local report time from ISO text such as ``2019-10-01T03:51:00``; null when invalid."""
    return text.try_cast("timestamp_ntz")


def clean_weather_rows(reports: DataFrame) -> DataFrame:
    """Typed observations, one per raw report whose DATE parses (repeats kept)."""
    ts = parse_report_time(F.col("DATE"))
    staged = reports.withColumn("report_datetime", ts).filter(F.col("report_datetime").isNotNull())
    wind = clean_wind_speed(F.col("HourlyWindSpeed"))
    present = F.col("HourlyPresentWeatherType")
    return staged.select(
        F.col("NAME").alias("station_name"),
        "report_datetime",
        F.to_date("report_datetime").alias("report_date"),
        clock.hhmmss(F.col("report_datetime")).alias("report_time"),
        wind.alias("wind_speed"),
        clean_gust_speed(F.col("HourlyWindGustSpeed"), wind).alias("wind_gust_speed"),
        clean_visibility(F.col("HourlyVisibility")).alias("visibility"),
        *[weather_flag(present, code).alias(name) for name, code in WEATHER_CODES.items()],
    )


def quarantined_weather_rows(reports: DataFrame) -> DataFrame:
    """Raw reports whose DATE does not parse, kept aside for inspection."""
    return reports.filter(parse_report_time(F.col("DATE")).isNull())


# ---------------------------------------------------------------- flights

def complete_legs(legs: DataFrame) -> DataFrame:
    """Legs with every raw column filled (cancelled and diverted legs drop out)."""
    return legs.na.drop(how="any", subset=RAW_LEG_COLUMNS)


def zoned_legs(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach the origin and destination IANA zones; legs at unknown airports drop out."""
    z = broadcast_if_small(zones.select("iata_code", "iana_tz"))
    zo = z.select(F.col("iata_code").alias("ORIGIN"), F.col("iana_tz").alias("origin_tz"))
    zd = z.select(F.col("iata_code").alias("DEST"), F.col("iana_tz").alias("dest_tz"))
    return legs.join(zo, "ORIGIN", "inner").join(zd, "DEST", "inner")


def dated_legs(legs: DataFrame) -> DataFrame:
    """Local and UTC timestamps for scheduled departure, scheduled arrival and
    actual departure of zoned legs."""
    dep_time = clock.normalize_midnight(F.col("DEP_TIME"))
    crs_dep = clock.at_clock(F.col("FL_DATE"), F.col("CRS_DEP_TIME"))
    arr_date = clock.scheduled_arrival_date(F.col("FL_DATE"), F.col("CRS_DEP_TIME"), F.col("CRS_ARR_TIME"))
    crs_arr = clock.at_clock(arr_date, F.col("CRS_ARR_TIME"))
    dep_date = clock.actual_departure_date(F.col("FL_DATE"), F.col("CRS_DEP_TIME"), dep_time)
    dep = clock.at_clock(dep_date, dep_time)
    staged = legs.withColumns({
        "crs_dep_datetime": crs_dep,
        "crs_arr_datetime": crs_arr,
        "dep_datetime": dep,
    })
    return staged.withColumns({
        "utc_dep_datetime": clock.local_to_utc(F.col("dep_datetime"), F.col("origin_tz")),
        "utc_crs_dep_datetime": clock.local_to_utc(F.col("crs_dep_datetime"), F.col("origin_tz")),
        "utc_crs_arr_datetime": clock.local_to_utc(F.col("crs_arr_datetime"), F.col("dest_tz")),
        "dep_del15": F.col("DEP_DEL15").cast("int"),
    })


def leg_segment() -> Column:
    """The week in which a leg left. An aircraft's legs are ordered week by week: few weeks
    mean few rows to carry from one to the next, and no task gets all legs of one registration."""
    return F.to_date(F.date_trunc("week", "utc_dep_datetime"))


def sequenced_legs(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """Every complete, zoned leg in its aircraft's order (registration as given),
    with the previous leg's delay, the scheduled turnaround and the swap flag.

    Legs are put together per aircraft and week before their times are worked out, and
    with a short code for the texts of their airports, so little is moved for each.
    """
    zoned = zoned_legs(complete_legs(legs), zones)
    dated = dated_legs(zoned)
    weeks = dated.select(*zoned.columns, leg_segment().alias("_seg"))
    short, places = coded(weeks, "_places", ["ORIGIN", "DEST", *PLACE_COLUMNS])
    whole = dated_legs(decoded(short.repartition("TAIL_NUM", "_seg"), "_places", places))
    return sequence_dated_legs(dated, whole.select(*dated.columns, "_seg"))


def sequence_dated_legs(dated: DataFrame, moved: DataFrame | None = None) -> DataFrame:
    """Order dated legs per aircraft and add ``leg_seq``, ``prev_fl_del``,
    ``arr_dep_diff`` and ``aircraft_swap``. ``moved`` is that of :func:`segmented_lag`."""
    seq = segmented_lag(
        dated, key=["TAIL_NUM"], bucket=leg_segment(),
        order=[F.col(c) for c in LEG_ORDER] + [F.col("ARR_TIME")],
        values={"dep_del15": F.col("dep_del15"), "utc_crs_arr": F.col("utc_crs_arr_datetime")},
        moved=moved)
    turnaround = clock.minutes_between(F.col("prev_utc_crs_arr"), F.col("utc_crs_dep_datetime"))
    return (seq.withColumnRenamed("_seq", "leg_seq")
            .withColumns({
                "prev_fl_del": F.coalesce(F.col("prev_dep_del15"), F.lit(0)),
                "arr_dep_diff": F.coalesce(turnaround, F.lit(FIRST_LEG_TURNAROUND_MINUTES)),
            })
            .withColumn("aircraft_swap", (F.col("arr_dep_diff") < MIN_TURNAROUND_MINUTES).cast("int"))
            .drop("prev_dep_del15", "prev_utc_crs_arr", "_is_first"))


def schedule_columns() -> dict[str, Column]:
    """What follows from a leg's scheduled times."""
    dep, arr = F.col("crs_dep_datetime"), F.col("crs_arr_datetime")
    return {"crs_dep_date": F.to_date(dep), "crs_dep_time": clock.hhmmss(dep), "dep_hour": F.hour(dep),
            "crs_arr_date": F.to_date(arr), "crs_arr_time": clock.hhmmss(arr)}


def clean_flight_columns(seq: DataFrame) -> DataFrame:
    """Project sequenced legs to the cleaned-leg layout (registration gains its 'N')."""
    schedule = schedule_columns()
    return seq.select(
        "crs_dep_datetime",
        *(schedule[c].alias(c) for c in ("crs_dep_date", "crs_dep_time", "dep_hour")),
        "crs_arr_datetime",
        *(schedule[c].alias(c) for c in ("crs_arr_date", "crs_arr_time")),
        F.col("MKT_CARRIER").alias("mkt_carrier"),
        F.col("MKT_CARRIER_AIRLINE_ID").alias("mkt_carrier_airline_id"),
        F.col("MKT_CARRIER_FL_NUM").alias("mkt_carrier_fl_num"),
        with_n_prefix(F.col("TAIL_NUM")).alias("tail_num"),
        F.col("ORIGIN_AIRPORT_ID").alias("origin_airport_id"),
        F.col("ORIGIN").alias("origin"),
        F.col("ORIGIN_CITY_MARKET_ID").alias("origin_city_market_id"),
        F.col("ORIGIN_CITY_NAME").alias("origin_city_name"),
        F.col("ORIGIN_STATE_NM").alias("origin_state_nm"),
        F.col("DEST_AIRPORT_ID").alias("dest_airport_id"),
        F.col("DEST").alias("dest"),
        F.col("DEST_CITY_MARKET_ID").alias("dest_city_market_id"),
        F.col("DEST_CITY_NAME").alias("dest_city_name"),
        F.col("DEST_STATE_NM").alias("dest_state_nm"),
        clock.slot_controlled(F.col("ORIGIN")).alias("dep_slot_controlled"),
        clock.slot_controlled(F.col("DEST")).alias("arr_slot_controlled"),
        "dep_del15",
        "prev_fl_del",
    )


def clean_flights_from_sequence(seq: DataFrame) -> DataFrame:
    """Cleaned legs: sequenced legs without those flown by swapped aircraft."""
    return clean_flight_columns(seq.filter(F.col("aircraft_swap") == 0))


def clean_flights(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """Raw legs and airport zones to cleaned, dated, sequenced legs without swaps."""
    return clean_flights_from_sequence(sequenced_legs(legs, zones))


def leg_sequence_report(seq: DataFrame) -> DataFrame:
    """Each aircraft's legs in flown order with UTC times, turnaround and flags."""
    return seq.select(
        F.col("TAIL_NUM").alias("tail_num"), "leg_seq", "crs_dep_datetime", "crs_arr_datetime",
        F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"), "utc_dep_datetime",
        "utc_crs_dep_datetime", "utc_crs_arr_datetime", "arr_dep_diff", "dep_del15",
        "prev_fl_del", "aircraft_swap")


def swap_rate_by_carrier(seq: DataFrame) -> DataFrame:
    """Per marketing carrier: legs, legs flagged as flown by a swapped aircraft, and their share."""
    agg = seq.groupBy(F.col("MKT_CARRIER").alias("mkt_carrier")).agg(
        F.count(F.lit(1)).alias("legs"), F.sum("aircraft_swap").cast("long").alias("swapped"))
    return agg.withColumn("swap_share", F.col("swapped") / F.col("legs"))


def distinct_tail_numbers(seq: DataFrame) -> DataFrame:
    """Registrations flown (with a leading 'N'), before swapped legs are removed."""
    return seq.select(with_n_prefix(F.col("TAIL_NUM")).alias("tail_num")).distinct()


def carrier_daily_punctuality(seq: DataFrame) -> DataFrame:
    """Per marketing carrier and scheduled local date: legs, delayed legs and
    swapped-aircraft legs with their shares, over all sequenced legs."""
    agg = seq.groupBy(F.col("MKT_CARRIER").alias("mkt_carrier"),
                      F.to_date("crs_dep_datetime").alias("crs_dep_date")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("dep_del15").cast("long").alias("delayed"),
        F.sum("aircraft_swap").cast("long").alias("swapped"))
    return agg.withColumns({"delayed_share": F.col("delayed") / F.col("legs"),
                            "swap_share": F.col("swapped") / F.col("legs")}).select(
        "mkt_carrier", "crs_dep_date", "legs", "delayed", "delayed_share", "swapped", "swap_share")
