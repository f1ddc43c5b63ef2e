"""Jobs end to end on small made-up raw tables with known answers."""

import datetime as dt

import pytest

from contrail import jobs
from tables import leg, page, registry_row, report, write_tables

D = dt.date(2019, 10, 7)
ZONES = [dict(iata_code=c, iana_tz="America/New_York", windows_tz="Eastern Standard Time")
         for c in ("AAA", "BBB", "CCC", "DDD")]
SITES = [
    dict(ident="KAAA", type="large_airport", name="Alpha Field", iso_country="US", iso_region="US-NY",
         iata_code="AAA", coordinates="-73.0, 40.0"),
    dict(ident="KBBB", type="large_airport", name="Bravo", iso_country="US", iso_region="US-NY",
         iata_code="BBB", coordinates="-74.0, 41.0"),
    dict(ident="KCCC", type="large_airport", name="Charlie", iso_country="US", iso_region="US-NY",
         iata_code="CCC", coordinates="-75.0, 42.0"),
]
AAA_STN, BBB_STN, CCC_STN = "ALPHA FIELD, NY US", "BRAVO AP, NY US", "FAR AWAY, NY US"


def stamp(d, hhmm):
    return f"{d.isoformat()}T{hhmm[:2]}:{hhmm[2:]}:00"


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    legs = [
        # Aircraft 1: on time, then a swapped and delayed leg, then a third leg.
        leg(D, "N1AA", "AAA", "BBB", 800, 900, 800),
        leg(D, "N1AA", "BBB", "AAA", 905, 1000, 930, DEP_DEL15=1.0),
        leg(D, "N1AA", "AAA", "BBB", 1030, 1130, 1030, MKT_CARRIER_FL_NUM=7),
        # Aircraft 2 (without its N): a flight at 10:00 between reports at 09:50 and 10:10.
        leg(D, "2BB", "AAA", "BBB", 1000, 1100, 1000),
        # Aircraft 3: departs 00:05; reports at 23:58 the day before and 00:53.
        leg(D, "N3CC", "AAA", "BBB", 5, 200, 5),
        # Nearest reports 30 and 31 minutes away.
        leg(D, "N5EE", "AAA", "BBB", 1301, 1400, 1301),
        leg(D, "N6FF", "AAA", "BBB", 1302, 1400, 1302),
        # Unknown aircraft (no registry page).
        leg(D, "N9ZZ", "AAA", "BBB", 1200, 1300, 1200),
        # Destination with an unverified station.
        leg(D, "N4DD", "AAA", "CCC", 1300, 1400, 1300),
        # Cancelled leg and a leg at an airport without a zone.
        leg(D, "N1AA", "AAA", "BBB", 1500, 1600, None, DEP_DEL15=None, ARR_TIME=None),
        leg(D, "N1AA", "AAA", "EEE", 1700, 1800, 1700),
    ]
    reports = [
        report(AAA_STN, stamp(D, "0750"), 40.0, -73.0),
        report(AAA_STN, stamp(D, "0950"), 40.0, -73.0, HourlyPresentWeatherType="+TSRA"),
        report(AAA_STN, stamp(D, "1010"), 40.0, -73.0),
        report(AAA_STN, stamp(D - dt.timedelta(days=1), "2358"), 40.0, -73.0),
        report(AAA_STN, stamp(D, "0053"), 40.0, -73.0),
        report(AAA_STN, stamp(D, "1231"), 40.0, -73.0),
        report(AAA_STN, "not a time", 40.0, -73.0),
        report(BBB_STN, stamp(D, "1200"), 41.0, -74.0),
        report(CCC_STN, stamp(D, "1200"), 48.0, -80.0),
    ]
    pages = [registry_row(t, page(t)) for t in ("N1AA", "N2BB", "N3CC", "N4DD", "N5EE", "N6FF")]
    pages.append(registry_row("N3CC", None, status=503, at=dt.datetime(2019, 11, 30)))
    reviews = [dict(iata_code="BBB", matched_stn_name=None, correct_match=1, reviewed_at=dt.datetime(2019, 12, 1))]
    return write_tables(spark, folder, flight_legs=legs, weather_reports=reports, airport_sites=SITES,
                        airport_zones=ZONES, station_reviews=reviews, registry_pages=pages)


def by_tail(df):
    return {r.tail_num: r for r in df.collect()}


def test_swapped_leg_removed_and_delay_carried(spark, raw):
    flights = [r for r in jobs.clean_flights(spark, raw).collect() if r.tail_num == "N1AA"]
    assert sorted((r.crs_dep_time, r.prev_fl_del) for r in flights) == [("08:00:00", 0), ("10:30:00", 1)]
    seq = [r for r in jobs.aircraft_leg_sequence(spark, raw).collect() if r.tail_num == "N1AA"]
    assert sorted((r.leg_seq, r.aircraft_swap, r.arr_dep_diff) for r in seq) == [(1, 0, 60), (2, 1, 5), (3, 0, 30)]


def test_registration_prefix_added(spark, raw):
    tails = {r.tail_num for r in jobs.registry_lookup_list(spark, raw).collect()}
    assert "N2BB" in tails and "2BB" not in tails


def test_station_matching_and_review(spark, raw):
    smap = {r.iata_code: r for r in jobs.match_airport_stations(spark, raw).collect()}
    assert smap["AAA"].matched_stn_name == AAA_STN and smap["AAA"].correct_match == 1
    assert smap["BBB"].matched_stn_name == BBB_STN and smap["BBB"].correct_match == 1  # review accepts
    assert smap["CCC"].correct_match == 0
    queue = {r.iata_code for r in jobs.station_review_queue(spark, raw).collect()}
    assert queue == {"CCC"}


def test_star_join_rules(spark, raw):
    star = jobs.flight_star_join(spark, raw).collect()
    tails = {r.tail_num for r in star}
    assert "N9ZZ" not in tails and "N4DD" not in tails
    audit = {(r.constraint, r.value): r.rows for r in jobs.foreign_key_audit(spark, raw).collect()}
    assert audit[("tail_num_fk", "N9ZZ")] == 1


def test_nearest_report_tie_and_midnight(spark, raw):
    rows = by_tail(jobs.build_analysis_table(spark, raw))
    tie = rows["N2BB"]
    assert tie.dep_report_time == "09:50:00" and tie.dep_w_diff == 10 and tie.dep_thunderstorm == 1
    night = rows["N3CC"]
    assert night.dep_report_time == "00:53:00" and night.dep_w_diff == 48
    ties = [r for r in jobs.nearest_weather_join_ties(spark, raw).collect() if r.tail_num == "N2BB"]
    assert sorted(r.dep_report_time for r in ties) == ["09:50:00", "10:10:00"]


def test_freshness_boundary(spark, raw):
    rows = {(r.tail_num, r.dep_w_diff) for r in jobs.build_analysis_table(spark, raw).collect()}
    assert {("N5EE", 30), ("N6FF", 31)} <= rows
    fresh = {tuple(r) for r in jobs.model_input_table(spark, raw).collect()}
    assert len(fresh) >= 1
    split = {r.tail_num for r in jobs.train_test_split(spark, raw).collect()}
    assert "N5EE" in split and "N6FF" not in split and "N3CC" not in split


def test_page_failures(spark, raw):
    fails = {r.tail_num: r for r in jobs.page_failure_report(spark, raw).collect()}
    assert fails["N9ZZ"].reason == "not fetched" and fails["N9ZZ"].attempts == 0
    assert "N3CC" not in fails


def test_quarantined_report_left_out(spark, raw):
    assert jobs.clean_weather(spark, raw).count() == 8
