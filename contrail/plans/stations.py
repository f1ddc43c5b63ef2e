"""Matching airports to their nearest weather station, checked by name and review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.geo import parse_coordinates
from contrail.operators.nearest_point import nearest_site


def active_airport_codes(clean_flights: DataFrame) -> DataFrame:
    """Airport codes used as an origin or destination by some cleaned leg (one scan)."""
    return (clean_flights.select(F.explode(F.array("origin", "dest")).alias("iata_code"))
            .distinct())


def active_airports(sites: DataFrame, codes: DataFrame) -> DataFrame:
    """Airport rows whose code some leg uses, with parsed coordinates; rows whose
    coordinates do not parse are dropped, rows sharing a code stay separate."""
    lon, lat = parse_coordinates(F.col("coordinates"))
    used = sites.join(codes, "iata_code", "left_semi")
    return (used.select("ident", "iata_code", F.col("name").alias("airport_name"),
                        lat.alias("latitude"), lon.alias("longitude"))
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def station_points(reports: DataFrame) -> DataFrame:
    """Distinct (name, latitude, longitude) of reporting stations; a moved station
    is two candidates."""
    return reports.select(F.col("NAME").alias("station_name"), F.col("LATITUDE").alias("latitude"),
                          F.col("LONGITUDE").alias("longitude")).distinct()


def name_test(airport_name, station_name):
    """1 when the upper-cased airport name occurs in the station name (case-sensitive), else 0."""
    return F.when(station_name.contains(F.upper(airport_name)), F.lit(1)).otherwise(F.lit(0))


def nearest_stations(airports: DataFrame, stations: DataFrame) -> DataFrame:
    """Each airport row with its nearest station, the distance and the name test."""
    near = nearest_site(airports, stations, point_id="ident", lat="latitude", lon="longitude",
                        site_name="station_name", site_lat="latitude", site_lon="longitude")
    out = airports.join(near, "ident", "left")
    return out.withColumn("own_match", name_test(F.col("airport_name"), F.col("nearest_name")))


def apply_reviews(matched: DataFrame, reviews: DataFrame) -> DataFrame:
    """A review of the same code replaces the verdict, and the station when it names one."""
    r = reviews.select("iata_code", F.col("matched_stn_name").alias("_rev_stn"),
                       F.col("correct_match").alias("_rev_ok"))
    out = matched.join(r, "iata_code", "left")
    return out.select(
        "iata_code", "airport_name",
        F.coalesce(F.col("_rev_stn"), F.col("nearest_name")).alias("matched_stn_name"),
        F.coalesce(F.col("_rev_ok"), F.col("own_match")).cast("int").alias("correct_match"))


def review_queue(matched: DataFrame, reviews: DataFrame, clean_flights: DataFrame) -> DataFrame:
    """Airports whose nearest station fails the name test and that nobody reviewed,
    with the distance and the number of legs using the code."""
    pending = (matched.filter(F.col("own_match") == 0)
               .join(reviews.select("iata_code"), "iata_code", "left_anti"))
    legs = (clean_flights.select(F.explode(F.array_distinct(F.array("origin", "dest"))).alias("iata_code"))
            .groupBy("iata_code").agg(F.count(F.lit(1)).alias("legs")))
    out = pending.join(legs, "iata_code", "left")
    return out.select("iata_code", "airport_name", F.col("nearest_name").alias("matched_stn_name"),
                      "distance_km", F.coalesce(F.col("legs"), F.lit(0)).cast("long").alias("legs"))
