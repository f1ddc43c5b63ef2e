"""Physical plans: no Python evaluation, no cross or nested-loop joins, pruned scans."""

import os
import re

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators.joins import coded, decoded
from contrail.operators.sequence import segmented_lag
from contrail.pipeline import FlightWarehouse
from contrail.plans import analysis as A
from contrail.plans import cleaning as C
from contrail.plans import quality as Q
from contrail.sources.store import write_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def moved_columns(df):
    """The columns that each shuffle of the plan moves."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [re.findall(r"(\w+)#", found) for found in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", text)]


@pytest.fixture(scope="module")
def raw_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["clean_weather", "aircraft_leg_sequence", "match_airport_stations",
                                  "extract_registrations", "flight_star_join", "min_weather_gap",
                                  "nearest_weather_join_ties", "duplicate_flight_report", "box_statistics",
                                  "target_correlations", "station_report_gaps"])
def test_no_python_or_cross_joins(spark, raw_dir, name):
    text = plan_text(getattr(jobs, name)(spark, raw_dir))
    assert not any(f in text for f in FORBIDDEN), text


def test_nearest_report_plan_has_no_pairs(spark, raw_dir):
    from contrail.pipeline import FlightWarehouse
    wh = FlightWarehouse.for_folder(spark, raw_dir)
    text = plan_text(A.build_analysis_table(wh.star(), wh.clean_weather()))
    assert not any(f in text for f in FORBIDDEN)
    # The matching unions flights and reports and sorts them; it joins no report
    # rows to flight rows on (station, date).
    assert "SortMergeJoin" not in text or "report_date" not in text.split("SortMergeJoin")[1][:200]


def test_profile_scan_reads_two_columns(spark, raw_dir):
    text = plan_text(jobs.delay_share_by_thunderstorm(spark, raw_dir))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "dep_thunderstorm" in schema and "dep_del15" in schema and "tail_num" not in schema


def test_rows_of_a_flight_are_compared_where_reports_are_joined(spark, data_dir):
    wh = FlightWarehouse.for_folder(spark, os.path.join(data_dir, "sf0.001"))
    star, weather = wh.star(), wh.clean_weather()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        assert "Exchange hashpartitioning(tail_num" not in plan_text(A.build_analysis_table(star, weather))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_the_ends_of_segments_are_found_before_rows_move(spark):
    legs = spark.range(100).selectExpr("id % 3 k", "id t")
    text = plan_text(segmented_lag(legs, key=["k"], bucket=F.floor(F.col("t") / 10), order=[F.col("t")], values={"t": F.col("t")}))
    assert "partial_max" in text


def test_legs_move_without_the_texts_of_their_airports(spark, raw_dir):
    raw = FlightWarehouse.for_folder(spark, raw_dir).raw
    legs = [c for c in moved_columns(C.sequenced_legs(raw.flight_legs, raw.airport_zones)) if "MKT_CARRIER_FL_NUM" in c and "FL_DATE" in c]
    assert legs and not any("ORIGIN_CITY_NAME" in c or "origin_tz" in c for c in legs)


def test_flights_move_once_to_be_matched_compared_and_written_by_date(spark, raw_dir):
    wh = FlightWarehouse.for_folder(spark, raw_dir)
    flights = [c for c in moved_columns(A.build_analysis_table(wh.star(), wh.clean_weather())) if "tail_num" in c]
    assert len(flights) == 1 and "origin_city_name" not in flights[0] and "_day" in flights[0]


def test_flights_and_reports_move_once_each_without_what_follows_from_other_columns(spark, raw_dir):
    wh = FlightWarehouse.for_folder(spark, raw_dir)
    moved = moved_columns(A.build_analysis_table(wh.star(), wh.clean_weather()))
    assert not any({"crs_dep_time", "crs_arr_time", "report_time"} & set(c) for c in moved)
    assert len([c for c in moved if "wind_speed" in c]) == 1


def test_stored_legs_hold_no_times_that_follow_from_raw_columns(spark, raw_dir):
    wh = FlightWarehouse.for_folder(spark, raw_dir)
    assert set(C.LEG_TIMES) <= set(wh.leg_sequence().columns)
    assert not set(C.LEG_TIMES) & set(spark.read.parquet(wh.path("leg_sequence")).columns)


def test_tied_reports_join_flights_without_the_texts_of_their_airports(spark, raw_dir):
    moved = moved_columns(jobs.nearest_weather_join_ties(spark, raw_dir))
    assert not any("tail_num" in c and "origin_city_name" in c for c in moved)


def test_repeated_legs_are_compared_after_one_move(spark, raw_dir):
    legs = FlightWarehouse.for_folder(spark, raw_dir).raw.flight_legs
    assert len([c for c in moved_columns(Q.duplicate_flight_report(legs)) if "TAIL_NUM" in c]) == 1


def test_codes_stand_for_rows_with_nulls_and_give_way_to_many_values(spark):
    rows = spark.sql("SELECT * FROM VALUES (1, 'a', null), (2, null, 'a'), (3, 'b', 'c'), (4, 'b', 'c') t(id, x, y)")
    for kept, most in ((rows.where("id > 1"), 10), (rows, 10), (rows, 1)):
        short, table = coded(kept, "code", ["x", "y"], most)
        assert sorted(decoded(short, "code", table).select("id", "x", "y").collect()) == sorted(kept.collect())
        assert (table is None) == ("x" in short.columns) == (kept is rows)


def test_legs_of_an_aircraft_are_ordered_week_by_week(spark, raw_dir):
    days = spark.sql("SELECT timestamp_ntz'2019-10-07 00:10:00' + make_dt_interval(id) utc_dep_datetime FROM range(14)")
    assert days.select(C.leg_segment()).distinct().count() == 2
    raw = FlightWarehouse.for_folder(spark, raw_dir).raw
    legs = [c for c in moved_columns(C.sequenced_legs(raw.flight_legs, raw.airport_zones)) if "MKT_CARRIER_FL_NUM" in c and "FL_DATE" in c]
    assert legs and not any("ORIGIN" in c or "DEST" in c for c in legs)


def test_stored_tables_are_packed_tightly(spark, scratch):
    write_table(spark.range(10), f"{scratch}/numbers")
    assert all(".zstd." in name for name in os.listdir(f"{scratch}/numbers") if name.startswith("part-"))
