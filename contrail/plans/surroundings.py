"""What goes on around a departure: traffic at its airport, late connections, storms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import clock
from contrail.functions.registry import with_n_prefix
from contrail.operators.spans import covering_totals
from contrail.plans.analysis import FLIGHT_KEY, reports_when_nearest, with_nearest_report
from contrail.plans.forecast import latest_before, seconds

#: Minutes before and after a departure in which other flights count as traffic.
LOAD_MINUTES = 30
#: Scheduled minutes between an arrival and a departure to which its passengers connect.
CONNECTION_MINUTES = 30, 180
#: From this many hours after a storm on, departures count as undisturbed.
STORM_HOURS = 24

LOAD_KEY = ["mkt_carrier", "mkt_carrier_fl_num", "origin", "dest", "crs_dep_datetime", "crs_arr_datetime"]
CONNECTION_KEY = ["mkt_carrier", "mkt_carrier_fl_num", "tail_num", "crs_dep_datetime", "crs_arr_datetime", "origin", "dest"]
ARRIVAL_FIELDS = ["report_datetime", "wind_speed", "wind_gust_speed", "visibility", "fog", "thunderstorm", "rain"]


def airport_load(legs: DataFrame, minutes: int = LOAD_MINUTES) -> DataFrame:
    """Other departures and arrivals scheduled at a flight's origin within ``minutes`` of its departure.

    Takes raw legs, cancelled ones too; repeated rows and corrections of a flight count once.
    """
    arrival_date = clock.scheduled_arrival_date(F.col("FL_DATE"), F.col("CRS_DEP_TIME"), F.col("CRS_ARR_TIME"))
    flights = legs.select(
        F.col("MKT_CARRIER").alias("mkt_carrier"), F.col("MKT_CARRIER_FL_NUM").alias("mkt_carrier_fl_num"),
        F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"),
        clock.at_clock(F.col("FL_DATE"), F.col("CRS_DEP_TIME")).alias("crs_dep_datetime"),
        clock.at_clock(arrival_date, F.col("CRS_ARR_TIME")).alias("crs_arr_datetime")).distinct()
    flights = flights.withColumns({"_dep": clock.minute_index(F.col("crs_dep_datetime")), "_arr": clock.minute_index(F.col("crs_arr_datetime"))})

    def around(airport: str, minute: str, departures: int) -> DataFrame:
        return flights.select(F.col(airport).alias("origin"), (F.col(minute) - minutes).alias("first"), (F.col(minute) + minutes).alias("last"),
                              F.lit(departures).alias("departures_near"), F.lit(1 - departures).alias("arrivals_near"))

    near = covering_totals(flights, around("origin", "_dep", 1).unionByName(around("dest", "_arr", 0)), ["origin"], "_dep",
                           ["departures_near", "arrivals_near"])
    own_arrival = ((F.col("origin") == F.col("dest")) & (F.abs(F.col("_arr") - F.col("_dep")) <= minutes)).cast("long")
    return near.select(*LOAD_KEY, (F.col("departures_near") - 1).alias("departures_near"), (F.col("arrivals_near") - own_arrival).alias("arrivals_near"))


def late_connections(sequence: DataFrame, minutes: tuple[int, int] = CONNECTION_MINUTES) -> DataFrame:
    """Flights of the same carrier that feed a departure, and those of them that came too late for it.

    Takes sequenced legs, those of swapped aircraft too. Of rows that describe one flight,
    the one that left last counts, then the one that arrived last.
    """
    least, most = minutes
    arrived = clock.local_to_utc(clock.nearest_at_clock(F.col("crs_arr_datetime"), F.col("ARR_TIME")), F.col("dest_tz"))
    flights = (sequence.select(
        F.col("MKT_CARRIER").alias("mkt_carrier"), F.col("MKT_CARRIER_FL_NUM").alias("mkt_carrier_fl_num"),
        with_n_prefix(F.col("TAIL_NUM")).alias("tail_num"), "crs_dep_datetime", "crs_arr_datetime", F.col("ORIGIN").alias("origin"),
        F.col("DEST").alias("dest"), F.struct(
            "utc_dep_datetime", clock.minute_index(arrived).alias("_arrived"), "dep_del15",
            clock.minute_index(F.col("utc_crs_dep_datetime")).alias("_dep"), clock.minute_index(F.col("utc_crs_arr_datetime")).alias("_arr")).alias("_leg"))
        .groupBy(*CONNECTION_KEY).agg(F.max("_leg").alias("_leg")).select(*CONNECTION_KEY, "_leg.*"))

    # Passengers of an arrival feed the departures of some minutes. It is late for those up to ``least`` minutes after it landed.
    day = F.lit(24 * 60)
    spans = flights.withColumns({"_first": F.col("_arr") + least, "_last": F.col("_arr") + most}).withColumn(
        "_late", F.least("_last", F.col("_arrived") + least - 1))
    days = spans.select("*", F.posexplode_outer(F.expr("if(_first <= _last, sequence(floor(_first / 1440), floor(_last / 1440)), null)")).alias("_i", "_day"))
    begin = F.greatest(F.col("_first"), F.col("_day") * day)
    late = (F.col("_late") >= begin).cast("long")

    def event(airport: str, at: Column, feeders: Column, late_feeders: Column, flight: Column) -> Column:
        return F.struct(F.col(airport).alias("origin"), F.floor(at / day).alias("_day"), at.alias("_at"), feeders.cast("long").alias("feeders"),
                        late_feeders.cast("long").alias("late_feeders"), flight.alias("_flight"))

    # Counts rise and fall in the order of time. They start anew each day, so no sum runs over more than one day of an airport.
    none, flight = F.lit(0), F.struct("mkt_carrier_fl_num", "crs_dep_datetime", "crs_arr_datetime", "dest", "dep_del15")
    no_flight = F.when(F.lit(False), flight)

    def fall(after: str, feeders: Column, late_feeders: Column, when: Column) -> Column:
        return F.when(when & (F.floor((F.col(after) + 1) / day) == F.col("_day")), event("dest", F.col(after) + 1, feeders, late_feeders, no_flight))

    ends_late = F.col("_late") == F.col("_last")
    events = days.select("mkt_carrier", "tail_num", F.explode(F.array(
        F.when(F.coalesce("_i", none) == 0, event("origin", F.col("_dep"), none, none, flight)),
        F.when(F.col("_day").isNotNull(), event("dest", begin, F.lit(1), late, no_flight)),
        fall("_last", F.lit(-1), -ends_late.cast("long"), F.lit(True)),
        fall("_late", none, F.lit(-1), (late == 1) & ~ends_late))).alias("_e")).where("_e IS NOT NULL").select("mkt_carrier", "tail_num", "_e.*")
    airport = ["mkt_carrier", "origin", "_day"]
    every, own = Window.partitionBy(*airport).orderBy("_at"), Window.partitionBy(*airport, "tail_num").orderBy("_at")
    counts = ["feeders", "late_feeders"]
    counted = events.withColumns({f"_every_{c}": F.sum(c).over(every) for c in counts}).withColumns({f"_own_{c}": F.sum(c).over(own) for c in counts})
    return counted.where("_flight IS NOT NULL").select("mkt_carrier", "tail_num", "origin", "_flight.*", *(
        (F.col(f"_every_{c}") - F.col(f"_own_{c}")).alias(c) for c in counts)).select(*CONNECTION_KEY, "dep_del15", *counts)


def arrival_weather(analysis: DataFrame, weather: DataFrame) -> DataFrame:
    """Each analysed flight with the report of its arrival station nearest its scheduled
    arrival on that date; nulls where the station has none that day."""
    flights = analysis.select(*FLIGHT_KEY, "dep_del15", "dep_w_diff", F.col("arr_station").alias("_st"),
                              clock.minute_index(F.col("crs_arr_datetime")).alias("_m")).withColumn("_hour", F.floor(F.col("_m") / 60))
    place = ["_st", "_hour"]
    found = with_nearest_report(flights, reports_when_nearest(weather), place, place)
    return found.select(*FLIGHT_KEY, "dep_del15", "dep_w_diff", *(F.col(f"_near.{c}").alias(f"arr_{c}") for c in ARRIVAL_FIELDS),
                        F.col("_gap").cast("int").alias("arr_w_diff"))


def storm_aftermath(analysis: DataFrame, weather: DataFrame) -> DataFrame:
    """Share of delayed departures by whole hours since the station last reported a
    thunderstorm; the last row holds all flights a day or more after one."""
    departures = analysis.groupBy("dep_station", "crs_dep_datetime").agg(
        F.count("*").alias("flights"), F.count_if(F.col("dep_del15") == 1).alias("delayed"))
    timed = departures.withColumns({"_dep": seconds(F.col("crs_dep_datetime")), "_at": seconds(F.col("crs_dep_datetime"))})
    storms = weather.where("thunderstorm = 1").select(F.col("station_name").alias("dep_station"), seconds(F.col("report_datetime")).alias("_at"))
    since = latest_before(timed, storms.withColumn("_storm", F.col("_at")), "dep_station", "_storm")
    hours = F.least(F.floor((F.col("_dep") - F.col("_storm")) / 3600), F.lit(STORM_HOURS))  # least() skips nulls
    return (since.groupBy(hours.cast("int").alias("hours_since")).agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
            .withColumn("delay_share", F.col("delayed") / F.col("flights")))
