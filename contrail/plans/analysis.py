"""Joining cleaned legs to aircraft, stations and the nearest weather report.

Reports are sorted in with the flights at the minute from which they are the nearest,
so no query except the explicit pair listing enumerates flights x reports per station-day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.clock import hhmmss, minute_index
from contrail.operators.joins import broadcast_if_small, coded, decoded
from contrail.plans.cleaning import CLEAN_FLIGHT_COLUMNS, WEATHER_COLUMNS, schedule_columns

FLIGHT_KEY = ["tail_num", "crs_dep_datetime", "crs_arr_datetime", "origin", "dest"]
STAR_COLUMNS = CLEAN_FLIGHT_COLUMNS + ["aircraft_age", "dep_station", "arr_station"]
REPORT_FIELDS = [c for c in WEATHER_COLUMNS if c != "station_name"]
# Report fields that do not follow from others.
REPORT_VALUES = [c for c in REPORT_FIELDS if c not in ("report_date", "report_time")]
ANALYSIS_FLIGHT_COLUMNS = ["crs_dep_hour" if c == "dep_hour" else c for c in STAR_COLUMNS]
ANALYSIS_COLUMNS = ANALYSIS_FLIGHT_COLUMNS + [f"dep_{c}" for c in REPORT_FIELDS] + ["dep_w_diff"]

# What describes a flight's airports, apart from their codes.
PLACE_COLUMNS = [f"{end}_{c}" for end in ("origin", "dest") for c in ("airport_id", "city_market_id", "city_name", "state_nm")] + [
    "dep_slot_controlled", "arr_slot_controlled", "dep_station", "arr_station"]

# Flights are laid out by departure date, each date in this many parts.
DATE_PARTS = 16
LAYOUT = ["_day", "_part"]

# A report this many minutes or less from departure counts as fresh.
FRESH_MINUTES = 30

# Equal pairs of a flight key that one task numbers at a time.
RANK_PART_ROWS = 10_000


def flight_star_join(clean_flights: DataFrame, ages: DataFrame, station_map: DataFrame) -> DataFrame:
    """Legs with aircraft age and verified departure and arrival stations.

    Inner joins: a tail without an age row drops out (a null age stays), and a
    leg needs accepted station matches at both ends.
    """
    verified = broadcast_if_small(station_map.filter(F.col("correct_match") == 1)
                                  .select("iata_code", "matched_stn_name"))
    dep = verified.select(F.col("iata_code").alias("origin"), F.col("matched_stn_name").alias("dep_station"))
    arr = verified.select(F.col("iata_code").alias("dest"), F.col("matched_stn_name").alias("arr_station"))
    age = broadcast_if_small(ages.select("tail_num", "aircraft_age"))
    joined = (clean_flights.join(age, "tail_num", "inner")
              .join(dep, "origin", "inner").join(arr, "dest", "inner"))
    return joined.select(*STAR_COLUMNS)


def _flight_probes(star: DataFrame) -> DataFrame:
    return star.withColumns({"_st": F.col("dep_station"), "_d": F.col("crs_dep_date"),
                             "_m": minute_index(F.col("crs_dep_datetime"))})


def _report_events(weather: DataFrame) -> DataFrame:
    return weather.withColumns({"_st": F.col("station_name"), "_d": F.col("report_date"),
                                "_m": minute_index(F.col("report_datetime"))})


def _analysis_projection(df: DataFrame, report: str, gap: str, more: list[str] = []) -> DataFrame:
    cols = [F.col(c).alias("crs_dep_hour") if c == "dep_hour" else F.col(c) for c in STAR_COLUMNS]
    cols += [F.col(f"{report}.{c}").alias(f"dep_{c}") for c in REPORT_FIELDS]
    cols += [F.col(gap).cast("int").alias("dep_w_diff")]
    return df.select(*cols, *more)


def reports_when_nearest(weather: DataFrame) -> DataFrame:
    """Each report (``_near``) from the minute ``_m`` on in which it is the nearest of its
    station ``_st`` and date, once for every hour ``_hour`` that has such minutes.

    So a flight's nearest report is the last one at or before its minute within its hour.
    Reports of one minute count as one (the earliest, then the smallest values), because
    within a minute that one beats the rest; of two equally near ones the earlier counts.
    """
    moved = _report_events(weather).where("_m IS NOT NULL").select("_st", "_d", "_m", *REPORT_VALUES).repartition("_st", "_d")
    single = moved.groupBy("_st", "_d", "_m").agg(F.min(F.struct(*REPORT_VALUES)).alias("_near"))
    day = Window.partitionBy("_st", "_d").orderBy("_m")
    midnight = minute_index(F.col("_d").cast("timestamp_ntz"))
    first = F.coalesce(F.floor((F.lag("_m").over(day) + F.col("_m")) / 2) + 1, midnight)
    last = F.coalesce(F.floor((F.col("_m") + F.lead("_m").over(day)) / 2), midnight + 24 * 60 - 1)
    spans = single.select("_st", "_near", first.alias("_first"), last.alias("_last")).where("_st IS NOT NULL AND _first <= _last")
    return (spans.withColumn("_hour", F.explode(F.sequence(F.floor(F.col("_first") / 60), F.floor(F.col("_last") / 60))))
            .select("_st", "_hour", F.greatest("_first", F.col("_hour") * 60).alias("_m"), "_near"))


def with_nearest_report(flights: DataFrame, reports: DataFrame, by: list[str], layout: list[str]) -> DataFrame:
    """Add to each flight the report (``_near``) that is the nearest in its minute ``_m``, and
    its distance in minutes (``_gap``); nulls without one.

    ``reports`` are those of :func:`reports_when_nearest`. Both have the columns ``by``, which
    name a station and hour, and ``layout``, by which they are brought together.
    """
    both = flights.withColumn("_is_flight", F.lit(True)).unionByName(reports, allowMissingColumns=True).repartition(*layout)
    so_far = (Window.partitionBy(*dict.fromkeys([*layout, *by])).orderBy("_m", F.col("_is_flight").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = both.withColumn("_near", F.last("_near", True).over(so_far)).where("_is_flight").drop("_is_flight")
    time = F.col("_near.report_datetime")
    near = F.when(time.isNotNull(), F.struct(time.alias("report_datetime"), F.to_date(time).alias("report_date"), hhmmss(time).alias("report_time"),
                                             *(F.col(f"_near.{c}") for c in REPORT_VALUES[1:])))
    return met.withColumns({"_gap": F.abs(minute_index(time) - F.col("_m")), "_near": near})


def nearest_report_rows(star: DataFrame, weather: DataFrame) -> DataFrame:
    """Each star row with its nearest same-date departure-station report.

    Flights meet the reports of their station laid out by departure date and part
    (``LAYOUT``), which follow from the flight key. So the rows of a key can be compared,
    and the result written by date, without moving them again. What follows from other
    columns is not moved.
    """
    # The stations of an origin are numbered, as a key may have rows with several.
    numbers = broadcast_if_small(star.select("origin", "dep_station").distinct().withColumn(
        "_no", F.row_number().over(Window.partitionBy("origin").orderBy("dep_station"))))
    part = {"_day": F.floor(F.col("_hour") / 24), "_part": F.pmod(F.hash("origin", "_hour"), F.lit(DATE_PARTS))}
    numbered = star.join(numbers, ["origin", "dep_station"]).drop(*schedule_columns())
    short, places = coded(numbered, "_places", ["dest", *PLACE_COLUMNS])
    flights = short.withColumn("_m", minute_index(F.col("crs_dep_datetime"))).withColumn("_hour", F.floor(F.col("_m") / 60)).withColumns(part)
    reports = reports_when_nearest(weather).join(numbers.withColumnRenamed("dep_station", "_st"), "_st").drop("_st").withColumns(part)
    met = with_nearest_report(flights, reports, ["origin", "_no", "_hour"], LAYOUT).where("_near IS NOT NULL")
    return _analysis_projection(decoded(met, "_places", places).withColumns(schedule_columns()), "_near", "_gap", LAYOUT)


def build_analysis_table(star: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per flight key: the pair with the smallest gap, then the earlier
    report, then the smallest row comparing output columns left to right."""
    rows = nearest_report_rows(star, weather)
    order = ["dep_w_diff", "dep_report_datetime"] + ANALYSIS_COLUMNS
    best = rows.groupBy(*LAYOUT, *FLIGHT_KEY).agg(F.min(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)])).alias("_b"))
    return best.select(*[F.col(f"_b._{order.index(c, 2)}").alias(c) for c in ANALYSIS_COLUMNS])


def nearest_weather_ties(star: DataFrame, weather: DataFrame, analysis: DataFrame) -> DataFrame:
    """Every same-date departure-station report tied for the smallest gap of its
    flight key; repeated flight or report rows stay repeated.

    ``analysis`` holds that gap, so tied reports are those a gap before or after
    the departure minute, found by an equi-join. Flights take a code for the texts of
    their airports along.
    """
    short, places = coded(star, "_places", [c for c in PLACE_COLUMNS if c != "dep_station"])
    gaps = analysis.select(*FLIGHT_KEY, F.col("dep_w_diff").alias("_gap"))
    minutes = F.array_distinct(F.array(F.col("_m") - F.col("_gap"), F.col("_m") + F.col("_gap")))
    near = _flight_probes(short).join(gaps, FLIGHT_KEY).withColumn("_m", F.explode(minutes))
    reports = _report_events(weather).select("_st", "_d", "_m", F.struct(*REPORT_FIELDS).alias("_rep"))
    return _analysis_projection(decoded(near.join(reports, ["_st", "_d", "_m"]), "_places", places), "_rep", "_gap")


def same_day_pairs(star: DataFrame, weather: DataFrame) -> DataFrame:
    """Every flight paired with every same-date report from its departure station.

    This lists all pairs on purpose, for audits of the matching; the matching
    itself never builds them.
    """
    w = weather.select(F.col("station_name").alias("dep_station"), F.col("report_date").alias("crs_dep_date"),
                       *REPORT_FIELDS)
    pairs = star.join(w, ["dep_station", "crs_dep_date"], "inner")
    gap = F.abs(minute_index(F.col("report_datetime")) - minute_index(F.col("crs_dep_datetime")))
    return pairs.select(*FLIGHT_KEY, "report_datetime", gap.cast("int").alias("dep_w_diff"))


def _reports_in_order(sources: DataFrame, weather: DataFrame) -> DataFrame:
    """Per list of stations and dates (``_from``): its report times in order (``_times``), each
    with its pairs for one flight key (``n``), those of earlier reports (``before``), of earlier
    ones of its minute (``same``) and up to the end of its minute (``through``).

    ``_upto`` holds, for every minute from ``_first`` on, the pairs of the reports before it.
    """
    reports = (weather.groupBy(F.col("station_name").alias("dep_station"), F.col("report_date").alias("crs_dep_date"), "report_datetime")
               .agg(F.count("*").alias("_reports")))
    times = (sources.select("_from", F.inline("_from")).join(reports, ["dep_station", "crs_dep_date"])
             .groupBy("_from", "report_datetime").agg(F.sum(F.col("_flights") * F.col("_reports")).alias("n"))
             .withColumn("minute", minute_index(F.col("report_datetime"))))
    source = Window.partitionBy("_from")
    in_time = source.orderBy("report_datetime")
    counted = times.withColumns({
        "before": F.sum("n").over(in_time) - F.col("n"),
        "through": F.sum("n").over(source.orderBy("minute")),
        "until_next": F.coalesce(F.lead("minute").over(in_time) - F.col("minute"), F.lit(1)),
    }).withColumn("same", F.col("before") - F.col("through") + F.sum("n").over(Window.partitionBy("_from", "minute")))
    fields = ["report_datetime", "minute", "n", "before", "same", "through", "until_next"]
    lists = counted.groupBy("_from").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_times"), F.max("n").alias("_most"))
    upto = F.flatten(F.transform("_times", lambda t: F.array_repeat(t["before"] + t["n"], t["until_next"])))
    return lists.select("_from", "_times", "_most", F.col("_times")[0]["minute"].alias("_first"),
                        F.concat(F.array(F.lit(0).cast("long")), upto).alias("_upto"))


def rank_candidates(star: DataFrame, weather: DataFrame) -> DataFrame:
    """Number each flight key's pairs by gap, then earlier report.

    The reports of a station and day are counted by minute once. A pair's number follows from
    these counts, so pairs are neither moved nor sorted: only flights and reports are. Pairs
    that agree in gap and time look alike in the result; where a flight or report repeats
    very often, they are written in parts.
    """
    flights = (star.groupBy(*FLIGHT_KEY, "dep_station", "crs_dep_date").agg(F.count("*").alias("_flights"))
               .where("dep_station IS NOT NULL AND crs_dep_date IS NOT NULL").groupBy(*FLIGHT_KEY)
               .agg(F.sort_array(F.collect_list(F.struct("dep_station", "crs_dep_date", "_flights"))).alias("_from")))
    reports = _reports_in_order(flights.select("_from").distinct(), weather)

    def upto(minute: Column) -> Column:
        return F.get("_upto", F.greatest(F.lit(0), F.least(minute - F.col("_first"), F.size("_upto") - 1)))

    dep, time = minute_index(F.col("crs_dep_datetime")), F.col("_t.minute")
    opposite = upto(2 * dep - time)  # as far from the departure, on its other side
    nearer = F.when(time > dep, F.col("_t.before") - opposite).otherwise(
        F.greatest(opposite - F.col("_t.through"), F.lit(0)) + F.col("_t.same"))

    def alike(lists: DataFrame) -> DataFrame:
        return flights.join(lists, "_from").withColumn("_t", F.explode("_times")).select(
            *FLIGHT_KEY, "_t.report_datetime", F.abs(time - dep).cast("int").alias("dep_w_diff"), F.col("_t.n").alias("_n"), nearer.alias("_before"))

    def numbered(pairs: DataFrame, first: str, last: str) -> DataFrame:
        return pairs.withColumn("_i", F.explode(F.expr(f"sequence({first}, {last})"))).select(
            *FLIGHT_KEY, "report_datetime", "dep_w_diff", (F.col("_before") + F.col("_i")).cast("int").alias("row_num"))

    parts = (alike(reports.where(F.col("_most") > RANK_PART_ROWS))
             .withColumn("_part", F.explode(F.expr(f"sequence(0, (_n - 1) div {RANK_PART_ROWS})")))
             .repartition(*FLIGHT_KEY, "_part"))
    return numbered(alike(reports.where(F.col("_most") <= RANK_PART_ROWS)), "1L", "_n").unionByName(
        numbered(parts, f"_part * {RANK_PART_ROWS} + 1", f"least(_n, (_part + 1) * {RANK_PART_ROWS})"))


def min_weather_gap(analysis: DataFrame) -> DataFrame:
    """Smallest gap in minutes from each flight key to a same-day departure-station report."""
    return analysis.select(*FLIGHT_KEY, "dep_w_diff")


def fresh_rows(analysis: DataFrame, minutes: int = FRESH_MINUTES) -> DataFrame:
    """Rows whose nearest report is at most ``minutes`` from departure."""
    return analysis.filter(F.col("dep_w_diff") <= minutes)
