"""Cases at the limits: crowded keys, tiny grid cells, no rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from contrail.operators.nearest_point import nearest_site
from contrail.plans import modeling as M
from contrail.plans.analysis import REPORT_FIELDS, STAR_COLUMNS, build_analysis_table, min_weather_gap, nearest_weather_ties

AT = dt.datetime(2019, 10, 7, 10)


def test_far_points_with_a_tiny_first_cell(spark):
    points = spark.createDataFrame([("near", 10.0, 10.0), ("far", -60.0, -170.0), ("pole", 90.0, 0.0)], "id string, lat double, lon double")
    sites = spark.createDataFrame([("only", 10.001, 10.0)], "name string, lat double, lon double")
    found = nearest_site(points, sites, "id", "lat", "lon", "name", "lat", "lon", base_cell=1 / 8192).collect()
    assert {r.id: r.nearest_name for r in found} == {"near": "only", "far": "only", "pole": "only"}
    assert max(r.distance_km for r in found) < math.pi * 6372
    assert nearest_site(points, sites.limit(0), "id", "lat", "lon", "name", "lat", "lon").count() == 0


def test_no_predictions_give_zero_counts(spark):
    rows = M.confusion_counts(spark.createDataFrame([], "dep_del15 int, prediction int")).collect()
    assert [r["rows"] for r in rows] == [0, 0, 0, 0]


def test_one_flight_key_repeated_thousands_of_times(spark):
    # Made-up flight between two reports at the same distance.
    fixed = {"crs_dep_datetime": AT, "crs_arr_datetime": AT, "crs_dep_date": AT.date(), "tail_num": "N1", "origin": "AAA",
             "dest": "BBB", "dep_station": "S"}
    kinds = {"crs_dep_datetime": "timestamp_ntz", "crs_arr_datetime": "timestamp_ntz", "crs_dep_date": "date"}
    star = spark.range(5000).select(*(F.lit(fixed.get(c)).cast(kinds.get(c, "string")).alias(c) for c in STAR_COLUMNS))
    times = [AT - dt.timedelta(minutes=9), AT + dt.timedelta(minutes=9), AT + dt.timedelta(minutes=30)]
    reports = spark.createDataFrame([("S", t, t.date()) for t in times], "station_name string, report_datetime timestamp_ntz, report_date date")
    weather = reports.select("*", *(F.lit(None).cast("int").alias(c) for c in REPORT_FIELDS if c not in reports.columns))
    table = build_analysis_table(star, weather)
    assert [r.dep_w_diff for r in min_weather_gap(table).collect()] == [9]
    assert nearest_weather_ties(star, weather, table).groupBy("dep_report_datetime").count().orderBy("dep_report_datetime").collect() == [
        (times[0], 5000), (times[1], 5000)]
