"""Features known ahead of departure against a direct search over all legs and reports."""

import datetime as dt
import os
import zoneinfo

import pytest

from contrail import jobs
from contrail.pipeline import FlightWarehouse
from contrail.plans.analysis import FLIGHT_KEY


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_forecast_table(spark, raw):
    wh = FlightWarehouse.for_folder(spark, raw)
    zones = {r.iata_code: r.iana_tz for r in wh.raw.airport_zones.collect()}
    legs, reports = {}, {}
    for r in wh.leg_sequence().select("TAIL_NUM", "utc_dep_datetime", "dep_del15").collect():
        legs.setdefault(r[0] if r[0].startswith("N") else "N" + r[0], []).append((r[1], r[2]))
    for r in wh.clean_weather().select("station_name", "report_datetime", "thunderstorm").collect():
        reports.setdefault(r[0], []).append((r[1], r[2]))
    stations = {tuple(r)[:5]: r.dep_station for r in wh.star().select(*FLIGHT_KEY, "dep_station").collect()}
    got = jobs.build_forecast_table(spark, raw).collect()
    assert {tuple(r)[:5] for r in got} == set(stations) and len(got) == len(stations) > 0
    for r in got[::7]:
        cut = r.crs_dep_datetime - dt.timedelta(hours=3)
        at = r.crs_dep_datetime.replace(tzinfo=zoneinfo.ZoneInfo(zones[r.origin])).astimezone(dt.timezone.utc).replace(tzinfo=None)
        left = max((x for x in legs[r.tail_num] if x[0] <= at - dt.timedelta(hours=3)), default=(None, 0))
        seen = max((x for x in reports.get(stations[tuple(r)[:5]], []) if x[0] <= cut), default=(None, 0))
        assert (r.known_prev_del, r.known_report_datetime, r.known_thunderstorm) == (left[1], *seen)
