"""The punctuality pipeline: raw tables to stored, reusable derived tables.

A :class:`FlightWarehouse` reads the raw tables from one folder and builds each
derived table at most once, writing it as Parquet (partitioned by date where later
jobs filter or rebuild by date). The tables go under the folder that the setting
``spark.contrail.workDir`` names, where later applications reuse them as long as the
raw files, the parameters and this library stay the same; without it, under the
session's shared checkpoint folder. Later stages read the written tables, which keeps
plans short and lets a lost executor recompute from files instead of from raw input.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from contrail.functions.registry import DEFAULT_AS_OF, DEFAULT_REGISTRY_BASE_URL
from contrail.plans import analysis, cleaning, modeling, registry, stations
from contrail.session import apply_runtime_conf, kept_work_dir, new_work_dir
from contrail.sources.raw import RawTables, raw_state
from contrail.sources.csv_io import csv_sink
from contrail.sources.store import publish, write_table

_LOCK = threading.RLock()
_WAREHOUSES: dict[tuple[str, str], "FlightWarehouse"] = {}


def library_state() -> str:
    """A text that changes with the code that builds tables."""
    root = resources.files("contrail")
    folders = [root, *(root / name for name in ("functions", "operators", "plans", "sources"))]
    code = [f.read_bytes() for folder in folders for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".py")]
    return hashlib.sha256(b"".join(code)).hexdigest()


class FlightWarehouse:
    """Derived tables of one raw-data folder, built on first use."""

    def __init__(self, spark: SparkSession, raw_dir: str, work_dir: str | None = None,
                 as_of: dt.date = DEFAULT_AS_OF, registry_base_url: str = DEFAULT_REGISTRY_BASE_URL):
        apply_runtime_conf(spark)
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        self.work_dir = work_dir or new_work_dir(spark, "warehouse")
        self.as_of = as_of
        self.registry_base_url = registry_base_url
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.RLock] = defaultdict(threading.RLock)

    @classmethod
    def for_folder(cls, spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                   registry_base_url: str = DEFAULT_REGISTRY_BASE_URL) -> "FlightWarehouse":
        """The warehouse of ``raw_dir`` as its files are now. Changed raw files, parameters
        or code get a new one, so no job answers from tables built before the change."""
        parts = (raw_state(spark, raw_dir), as_of, registry_base_url, library_state())
        state = hashlib.sha256(repr(parts).encode()).hexdigest()[:16]
        key = (spark.sparkContext.applicationId, state)
        with _LOCK:
            wh = _WAREHOUSES.get(key)
            if wh is None:
                wh = cls(spark, raw_dir, kept_work_dir(spark, f"tables-{state}"), as_of, registry_base_url)
                _WAREHOUSES[key] = wh
            return wh

    def path(self, name: str) -> str:
        return os.path.join(self.work_dir, name)

    def stored(self, name: str, build, partition_by: list[str] | None = None, rebalance: bool = True) -> DataFrame:
        """Build ``name`` once, or take it over from another application that finished it
        in the same work folder. Each table has its own lock, so independent tables
        can be built at the same time; tables are only ever locked from a table
        that depends on them, so the locks cannot wait on each other in a cycle."""
        with _LOCK:
            lock = self._locks[name]
        with lock:
            if name not in self._tables:
                columns = []

                def write(folder: str) -> None:
                    table = build()
                    columns.extend(table.columns)
                    write_table(table, folder, partition_by, rebalance=rebalance)

                publish(self.spark, self.path(name), write)
                table = self.spark.read.parquet(self.path(name))
                self._tables[name] = table.select(*columns) if columns else table
            return self._tables[name]

    # -- cleaning -------------------------------------------------------------
    def clean_weather(self) -> DataFrame:
        def build():
            self.stored("weather_quarantine", lambda: cleaning.quarantined_weather_rows(self.raw.weather_reports))
            return cleaning.clean_weather_rows(self.raw.weather_reports)
        return self.stored("clean_weather", build)

    def leg_sequence(self) -> DataFrame:
        """All complete, zoned legs in aircraft order, swapped ones included. Their times
        follow from the raw columns: they are worked out on reading, not stored."""
        return cleaning.dated_legs(self.stored("leg_sequence", lambda: cleaning.sequenced_legs(
            self.raw.flight_legs, self.raw.airport_zones).drop(*cleaning.LEG_TIMES)))

    def clean_flights(self) -> DataFrame:
        def build():
            # The page fetcher reads the list of aircraft as headed CSV.
            publish(self.spark, self.path("registry_lookup_csv"), lambda folder: csv_sink(self.lookup_list(), folder))
            return cleaning.clean_flights_from_sequence(self.leg_sequence())
        return self.stored("clean_flights", build, ["crs_dep_date"], rebalance=False)

    def lookup_list(self) -> DataFrame:
        return self.stored("registry_lookup_list", lambda: registry.lookup_list(self.leg_sequence(), self.registry_base_url))

    # -- stations and aircraft --------------------------------------------------
    def airport_matches(self) -> DataFrame:
        """Every airport row with a code and coordinates, with its nearest station,
        the distance and its own name test. It does not depend on the legs, so it
        is built alongside the leg cleaning."""
        def build():
            codes = self.raw.airport_sites.select("iata_code").filter("iata_code IS NOT NULL").distinct()
            airports = stations.active_airports(self.raw.airport_sites, codes)
            points = stations.station_points(self.raw.weather_reports)
            return stations.nearest_stations(airports, points)
        return self.stored("airport_matches", build)

    def matched_airports(self) -> DataFrame:
        """Matches of the airports that some cleaned leg uses."""
        def build():
            with ThreadPoolExecutor(1) as pool:
                matches = pool.submit(self.airport_matches)
                codes = stations.active_airport_codes(self.clean_flights())
                return matches.result().join(codes, "iata_code", "left_semi")
        return self.stored("matched_airports", build)

    def station_map(self) -> DataFrame:
        return self.stored("station_map",
                            lambda: stations.apply_reviews(self.matched_airports(), self.raw.station_reviews))

    def all_airport_station_map(self) -> DataFrame:
        """The station map over every airport row (for streams, where the set of
        active airports grows as legs arrive)."""
        return self.stored("all_airport_station_map",
                            lambda: stations.apply_reviews(self.airport_matches(), self.raw.station_reviews))

    def registrations(self) -> DataFrame:
        return self.stored("registrations", lambda: registry.extract_registrations(self.raw.registry_pages))

    def page_failures(self) -> DataFrame:
        return self.stored("page_failures", lambda: registry.page_failures(self.lookup_list(), self.raw.registry_pages))

    def aircraft_ages(self) -> DataFrame:
        return self.stored("aircraft_ages", lambda: registry.aircraft_ages(self.registrations(), self.as_of))

    # -- joined tables ------------------------------------------------------------
    def star(self) -> DataFrame:
        def build():
            # Aircraft ages do not depend on the legs: build them alongside.
            with ThreadPoolExecutor(2) as pool:
                ages = pool.submit(self.aircraft_ages)
                smap = pool.submit(self.station_map)
                return analysis.flight_star_join(self.clean_flights(), ages.result(), smap.result())
        return self.stored("flight_star_join", build)

    def analysis(self) -> DataFrame:
        def build():
            # Weather cleaning and the flight side are independent jobs.
            with ThreadPoolExecutor(2) as pool:
                weather = pool.submit(self.clean_weather)
                star = pool.submit(self.star)
                return analysis.build_analysis_table(star.result(), weather.result())
        return self.stored("analysis", build, ["crs_dep_date"], rebalance=False)

    def model_rows(self) -> DataFrame:
        """Analysis rows with a report within 30 minutes of departure."""
        return analysis.fresh_rows(self.analysis())

    def model_table(self) -> DataFrame:
        """Modelling rows (flight key, label, features) with their train/test split
        and cross-validation fold, stored for the training jobs."""
        def build():
            rows = self.model_rows().select(*modeling.FLIGHT_KEY, modeling.LABEL, *modeling.FEATURES)
            rows = modeling.assign_split(rows, modeling.DEFAULT_SEED, modeling.DEFAULT_TEST_SHARE)
            return modeling.assign_folds(rows, modeling.DEFAULT_FOLDS, modeling.DEFAULT_SEED)
        return self.stored("model_table", build)

    def train_rows(self) -> DataFrame:
        return self.model_table().filter("split = 'train'")

    def test_rows(self) -> DataFrame:
        return self.model_table().filter("split = 'test'")
