"""Streams over raw files arriving in several batches, with a restart; the
incremental refresh against the full cleaning."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.pipeline import FlightWarehouse
from contrail.plans.cleaning import CLEAN_FLIGHT_COLUMNS, WEATHER_COLUMNS, clean_flights
from contrail.sources.raw import read_raw
from contrail.streaming.board import read_board, run_board_stream
from contrail.streaming.weather import cleaned_reports, run_weather_stream
from reference_check import rows_of


@pytest.fixture(scope="module")
def raw_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


def land_in_parts(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, oldest rows last in some files (late rows)."""
    n = df.count()
    ranked = df.withColumn("_r", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        ranked.filter(F.col("_r") == i).drop("_r").coalesce(1).write.mode("append").parquet(folder)
    return n


def test_weather_stream_restart(spark, raw_dir, scratch):
    reports = read_raw(spark, raw_dir, "weather_reports")
    landing = f"{scratch}/landing"
    first = reports.filter(F.col("STATION") < "5")
    land_in_parts(first, landing, 2, "DATE")
    out, q, ck = f"{scratch}/out", f"{scratch}/q", f"{scratch}/ck"
    run_weather_stream(spark, landing, out, q, ck, files_per_batch=1)
    land_in_parts(reports.filter(~(F.col("STATION") < "5") | F.col("STATION").isNull()), landing, 2, "DATE")
    run_weather_stream(spark, landing, out, q, ck, files_per_batch=1)   # restart from the checkpoint
    run_weather_stream(spark, landing, out, q, ck, files_per_batch=1)   # nothing new: no change
    got = rows_of(tuple(r) for r in cleaned_reports(spark, out).collect())
    exp = rows_of(tuple(r) for r in jobs.clean_weather(spark, raw_dir).select(*WEATHER_COLUMNS).collect())
    assert got == exp


def test_delay_board_counts_flights_once(spark, raw_dir, scratch):
    legs = read_raw(spark, raw_dir, "flight_legs")
    landing = f"{scratch}/legs"
    land_in_parts(legs, landing, 3, "FL_DATE")
    land_in_parts(legs.limit(200), landing, 1, "FL_DATE")  # re-sent copies
    state, board, ck = f"{scratch}/state", f"{scratch}/board", f"{scratch}/ck"
    run_board_stream(spark, landing, state, board, ck, files_per_batch=1)
    run_board_stream(spark, landing, state, board, ck, files_per_batch=1)
    got = {(r.origin, r.fl_date): (r.flights, r.delayed, r.cancelled) for r in read_board(spark, board).collect()}
    flights = legs.groupBy("FL_DATE", "MKT_CARRIER", "MKT_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME").agg(
        F.max((F.col("DEP_DEL15") == 1).cast("int")).alias("d"), F.max(F.col("DEP_TIME").isNotNull().cast("int")).alias("a"))
    exp = {(r.ORIGIN, r.FL_DATE): (r.n, r.dl, r.c) for r in flights.groupBy("ORIGIN", "FL_DATE").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("d") == 1).alias("dl"),
        F.count_if(F.col("a") == 0).alias("c")).collect()}
    assert got == exp


def test_a_backlog_of_files_is_one_batch(spark, raw_dir, scratch):
    legs = read_raw(spark, raw_dir, "flight_legs")
    land_in_parts(legs, f"{scratch}/legs", 4, "FL_DATE")
    run_board_stream(spark, f"{scratch}/legs", f"{scratch}/state", f"{scratch}/board", f"{scratch}/ck")
    assert spark.read.parquet(f"{scratch}/state").select("_batch").distinct().count() == 1
    assert read_board(spark, f"{scratch}/board").count() == legs.select("ORIGIN", "FL_DATE").distinct().count()
