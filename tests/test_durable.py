"""Stored tables outlive an application's warehouse and follow the raw files."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from contrail import jobs, pipeline
from contrail.session import WORK_DIR
from contrail.sources.store import publish
from tables import leg, write_tables

DAY = dt.date(2019, 10, 7)
ZONES = [dict(iata_code=c, iana_tz="America/New_York") for c in ("AAA", "BBB")]


def rows(n):
    return [leg(DAY, f"N{i}AA", "AAA", "BBB", 800, 900, 800) for i in range(n)]


def test_tables_are_reused_until_raw_files_change(spark, scratch, monkeypatch):
    spark.conf.set(WORK_DIR, f"{scratch}/work")
    try:
        raw = write_tables(spark, f"{scratch}/raw", flight_legs=rows(2), airport_zones=ZONES)
        assert jobs.clean_flights(spark, raw).count() == 2
        monkeypatch.setattr(pipeline, "_WAREHOUSES", {})  # as in a new application
        monkeypatch.setattr(pipeline, "write_table", None)  # building anything would fail
        assert jobs.clean_flights(spark, raw).count() == 2
        monkeypatch.undo()
        write_tables(spark, raw, flight_legs=rows(3), airport_zones=ZONES)
        assert jobs.clean_flights(spark, raw).count() == 3
    finally:
        spark.conf.unset(WORK_DIR)


def test_other_parameters_or_code_give_other_tables(spark, scratch, monkeypatch):
    spark.conf.set(WORK_DIR, f"{scratch}/work")
    try:
        raw = write_tables(spark, f"{scratch}/raw", flight_legs=rows(2), airport_zones=ZONES)
        first = pipeline.FlightWarehouse.for_folder(spark, raw)
        later = pipeline.FlightWarehouse.for_folder(spark, raw, as_of=dt.date(2030, 1, 1))
        assert first is pipeline.FlightWarehouse.for_folder(spark, raw)
        assert later.as_of == dt.date(2030, 1, 1) and later.work_dir != first.work_dir
        monkeypatch.setattr(pipeline, "library_state", lambda: "another version")
        assert pipeline.FlightWarehouse.for_folder(spark, raw).work_dir not in (first.work_dir, later.work_dir)
    finally:
        spark.conf.unset(WORK_DIR)


def test_two_builds_at_once_leave_one_whole_table(spark, scratch):
    """Both applications find no table and build it; the second to finish drops its own."""
    built, both = [], Barrier(2)

    def build(n):
        def write(folder):
            spark.range(n).coalesce(1).write.parquet(folder)
            both.wait(60)
            built.append(folder)
        publish(spark, f"{scratch}/table", write)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(build, [3, 5]))
    assert len(set(built)) == 2 and os.listdir(scratch) == ["table"]
    assert spark.read.parquet(f"{scratch}/table").count() in (3, 5)
    publish(spark, f"{scratch}/table", None)  # nothing is built again


def test_failed_build_leaves_no_table(spark, scratch):
    with pytest.raises(ZeroDivisionError):
        publish(spark, f"{scratch}/table", lambda folder: 1 / 0)
    assert not os.path.exists(f"{scratch}/table")


def test_failed_build_can_be_retried(spark, scratch, monkeypatch):
    raw = write_tables(spark, f"{scratch}/raw", flight_legs=rows(2), airport_zones=ZONES)
    with monkeypatch.context() as m:
        m.setattr(pipeline.cleaning, "clean_flights_from_sequence", lambda seq: 1 / 0)
        try:
            jobs.clean_flights(spark, raw)
        except ZeroDivisionError:
            pass
    assert jobs.clean_flights(spark, raw).count() == 2


def test_registered_stream_goes_on_from_its_checkpoint(spark, scratch):
    spark.conf.set(WORK_DIR, f"{scratch}/work")
    try:
        raw = write_tables(spark, f"{scratch}/raw", flight_legs=rows(2))
        assert jobs.live_origin_delay_board(spark, raw).first().flights == 1
        spark.read.parquet(f"{raw}/flight_legs.parquet").selectExpr("* except (MKT_CARRIER_FL_NUM)", "7 AS MKT_CARRIER_FL_NUM").write.mode(
            "append").parquet(f"{raw}/flight_legs.parquet")
        assert jobs.live_origin_delay_board(spark, raw).first().flights == 2
        assert sorted(os.listdir(f"{scratch}/work"))[0].startswith("delay_board") and len(os.listdir(f"{scratch}/work")) == 1
    finally:
        spark.conf.unset(WORK_DIR)
