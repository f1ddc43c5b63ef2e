"""Sketch-based jobs stay within their stated error of the exact answers."""

import math
import os

import pytest

from contrail import jobs
from contrail.plans.reference_sql import reference_queries, with_blocks
from reference_check import duck


@pytest.fixture(scope="module")
def raw_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(raw_dir):
    return duck(raw_dir)


def test_approx_box_statistics(spark, raw_dir, con):
    exact = {(r[0], r[1]): r for r in con.execute(reference_queries()["box_statistics"]).fetchall()}
    vals = con.execute(with_blocks("""
        SELECT 'dep_wind_speed', dep_del15, CAST(dep_wind_speed AS DOUBLE) FROM analysis WHERE dep_wind_speed IS NOT NULL
        UNION ALL SELECT 'crs_dep_hour', dep_del15, CAST(crs_dep_hour AS DOUBLE) FROM analysis WHERE crs_dep_hour IS NOT NULL
        UNION ALL SELECT 'aircraft_age', dep_del15, aircraft_age FROM analysis WHERE aircraft_age IS NOT NULL""")).fetchall()
    groups = {}
    for c, lab, v in vals:
        groups.setdefault((c, lab), []).append(v)
    for r in jobs.approx_box_statistics(spark, raw_dir).collect():
        key = (r.column, r.dep_del15)
        xs = sorted(groups[key])
        n = len(xs)
        assert r.n == exact[key][2] == n
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            pos = p * (n - 1)
            ranks = [i for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(i - pos) for i in ranks) <= max(0.01 * n, 0.5)  # no value may be nearer than half a rank
        lo, hi = r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1)
        assert r.lower_whisker == min(x for x in xs if x >= lo)
        assert r.upper_whisker == max(x for x in xs if x <= hi)
        assert r.outliers == sum(1 for x in xs if x < lo or x > hi)


def test_approx_gap_percentiles(spark, raw_dir, con):
    rows = con.execute(with_blocks("SELECT dep_station, dep_w_diff FROM analysis")).fetchall()
    groups = {}
    for s, g in rows:
        groups.setdefault(s, []).append(g)
    out = jobs.approx_gap_percentiles(spark, raw_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        xs = sorted(groups[r.dep_station])
        n = len(xs)
        assert r.flights == n
        for v, p in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            target = math.ceil(p * n)  # 1-based nearest rank
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(i - target) for i in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_aircraft(spark, raw_dir, con):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(with_blocks(
        "SELECT mkt_carrier, crs_dep_date, count(*), count(DISTINCT tail_num) FROM clean_flights GROUP BY 1, 2")).fetchall()}
    out = jobs.approx_distinct_aircraft(spark, raw_dir).collect()
    assert len(out) == len(exact)
    close = 0
    for r in out:
        legs, n = exact[(r.mkt_carrier, r.crs_dep_date)]
        assert r.legs == legs and r.aircraft <= legs
        close += abs(r.aircraft - n) <= 0.05 * n
    assert close >= 0.95 * len(out)
