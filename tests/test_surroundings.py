"""Totals over spans, and the backtest of forecasts, against direct calculations."""

import datetime as dt
import os
import random
from contrail.functions.clock import minute_index, nearest_at_clock
from contrail.operators.spans import covering_totals
from contrail.pipeline import FlightWarehouse
from contrail.plans import surroundings
from contrail.plans.analysis import reports_when_nearest, with_nearest_report
from pyspark.sql import functions as F


def test_totals_equal_a_search_of_all_spans(spark):
    rng = random.Random(3)
    spans = [(rng.choice("ab"), a := rng.randrange(-50, 300), a + rng.randrange(-3, 90), rng.randrange(4)) for _ in range(200)]
    moments = [(rng.choice(["a", "b", "c", None]), rng.choice([None, *range(-60, 400)]), i) for i in range(300)]
    got = covering_totals(spark.createDataFrame(moments, "k string, t int, id int"),
                          spark.createDataFrame(spans, "k string, first int, last int, n int"), ["k"], "t", ["n"], bucket_width=40)
    want = [(k, t, i, sum(n for g, a, b, n in spans if g == k and t is not None and a <= t <= b)) for k, t, i in moments]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == want


def test_nearest_reports_equal_a_search_of_all_reports(spark):
    rng = random.Random(5)
    day = dt.datetime(2019, 10, 1)
    weather = [(rng.choice("ab"), day + dt.timedelta(seconds=rng.randrange(3 * 86400)), rng.randrange(9)) for _ in range(60)]
    flights = [(i, rng.choice(["a", "b", "c", None]), day + dt.timedelta(minutes=rng.randrange(4 * 1440))) for i in range(600)]
    reports = spark.createDataFrame(weather, "station_name string, report_datetime timestamp_ntz, wind_speed int").selectExpr(
        "*", "to_date(report_datetime) report_date", "date_format(report_datetime, 'HH:mm:ss') report_time",
        *(f"0 {c}" for c in ("wind_gust_speed", "visibility", "fog", "thunderstorm", "rain")))
    asked = spark.createDataFrame(flights, "id int, _st string, t timestamp_ntz").withColumn("_m", minute_index(F.col("t"))).withColumn(
        "_hour", F.floor(F.col("_m") / 60))
    got = with_nearest_report(asked, reports_when_nearest(reports), ["_st", "_hour"], ["_st", "_hour"])

    def nearest(station, t):
        found = [(abs((r.replace(second=0) - t).total_seconds()) // 60, r, w) for s, r, w in weather if s == station and r.date() == t.date()]
        return min(found, default=(None, None, None))
    assert sorted(map(tuple, got.select("id", "_gap", "_near.report_datetime", "_near.wind_speed").collect())) == [
        (i, *nearest(s, t)) for i, s, t in flights]


def test_connections_move_flights_twice(spark, data_dir):
    """Once to find the rows of a flight, once to count what feeds it."""
    sequence = FlightWarehouse.for_folder(spark, os.path.join(data_dir, "sf0.001")).leg_sequence()
    plan = surroundings.late_connections(sequence)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_nearest_clock_time(spark):
    noon = dt.datetime(2019, 8, 1, 12)
    rows = spark.createDataFrame([(noon, c) for c in (1130, 2400, 0, 1, 2359)], "t timestamp_ntz, c int")
    day = dt.timedelta(days=1)
    assert [r[0] for r in rows.select(nearest_at_clock(F.col("t"), F.col("c"))).collect()] == [
        noon.replace(hour=11, minute=30), noon.replace(hour=0) + day, noon.replace(hour=0) + day, noon.replace(hour=0, minute=1),
        noon.replace(hour=23, minute=59)]
