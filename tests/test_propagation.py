"""Turnaround profile and delay runs on made-up leg sequences."""

import datetime as dt
import random

import numpy as np
import pytest

from contrail.plans.propagation import delay_chains, turnaround_profile

SCHEMA = ("tail_num string, leg_seq int, crs_dep_datetime timestamp_ntz, crs_arr_datetime timestamp_ntz, origin string, dest string, "
          "utc_dep_datetime timestamp_ntz, utc_crs_dep_datetime timestamp_ntz, utc_crs_arr_datetime timestamp_ntz, dep_del15 int")
START = dt.datetime(2019, 10, 7, 5)


def legs_of(tail, late, gaps, start=START):
    """Hourly legs with given turnaround minutes; local time is UTC."""
    rows, at = [], start
    for i, (delayed, gap) in enumerate(zip(late, gaps)):
        dep = at + dt.timedelta(minutes=gap if i else 0)
        at = dep + dt.timedelta(hours=1)
        rows.append((tail, i + 1, dep, at, f"A{i % 3}", f"A{(i + 1) % 3}", dep + dt.timedelta(minutes=20 * delayed), dep, at, delayed))
    return rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    found = []
    for n in range(12):
        size = rng.choice([1, 2, 30, 90])
        found += legs_of(f"N{n}", [rng.randint(0, 1) for _ in range(size)], [rng.choice([5, 19, 20, 45, 200]) for _ in range(size)])
    return found


def test_delay_chains(spark, rows):
    resent = [r[:1] + (99,) + r[2:6] + (r[6] - dt.timedelta(minutes=3),) + r[7:9] + (1 - r[9],) for r in rows[::7]]
    want, day = {}, {}
    for prev, r in zip([None, *rows], rows):
        if r[9]:
            if prev is None or prev[0] != r[0] or not prev[9]:
                key = (r[0], r[2].date())
                day[key] = day.get(key, 0) + 1
                run = (*key, day[key])
                want[run] = [0, r[4], None]
            want[run] = [want[run][0] + 1, want[run][1], r[5]]
    got = delay_chains(spark.createDataFrame(rows + resent + rows[:5], SCHEMA)).collect()
    assert {tuple(r)[:3]: [r.legs, r.origin, r.dest] for r in got} == want and len(got) == len(want)


def test_turnaround_profile(spark, rows):
    groups = {}
    for prev, r in zip(rows, rows[1:]):
        if prev[0] == r[0]:
            groups.setdefault((r[4], r[2].hour), []).append((r[2] - prev[3]).total_seconds() / 60)
    got = turnaround_profile(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.origin, r.dep_hour): tuple(r)[2:] for r in got} == {
        k: pytest.approx((len(v), *np.quantile(v, [0.1, 0.25, 0.5, 0.75, 0.9]), np.mean(np.array(v) < 20))) for k, v in groups.items()}
