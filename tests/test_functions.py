"""Column rules on hand-made rows, including odd and dirty values."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from contrail.functions import clock, geo, registry, weather


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_wind_speed(spark):
    df = one_col(spark, ["7", "07", "12s", "100", "7.0", None, " 7", "7\n"])
    got = [r[0] for r in df.select(weather.clean_wind_speed(F.col("v"))).collect()]
    assert got == [7, 7, 0, 0, 0, 0, 0, 0]


def test_gust_falls_back_to_wind(spark):
    df = spark.createDataFrame([("25",), ("25s",), (None,)], "g string")
    got = [r[0] for r in df.select(weather.clean_gust_speed(F.col("g"), F.lit(9))).collect()]
    assert got == [25, 9, 9]


def test_visibility(spark):
    df = one_col(spark, ["0.25", "10.5", "10.00", "15", "2.50V", None, "*", "10", "10."])
    got = [r[0] for r in df.select(weather.clean_visibility(F.col("v"))).collect()]
    assert got == [0.25, 10.5, 10.0, 10.0, 10.0, 10.0, 10.0, 10.0, 10.0]


def test_weather_flags(spark):
    df = one_col(spark, ["+TSRA", "FZFG", "VCTS", "ra", None])
    got = [tuple(r) for r in df.select(*[weather.weather_flag(F.col("v"), c)
                                         for c in ("FG", "TS", "RA")]).collect()]
    assert got == [(0, 1, 1), (1, 0, 0), (0, 1, 0), (0, 0, 0), (0, 0, 0)]


def test_arrival_date(spark):
    d = dt.date(2019, 8, 1)
    pairs = [(900, 1100), (1000, 955), (1000, 1000), (1000, 201), (1000, 200), (2300, 600)]
    df = spark.createDataFrame([(d, a, b) for a, b in pairs], "d date, dep int, arr int")
    got = [r[0] for r in df.select(clock.scheduled_arrival_date(F.col("d"), F.col("dep"), F.col("arr"))).collect()]
    nxt = d + dt.timedelta(days=1)
    assert got == [d, d, d, d, nxt, nxt]


def test_actual_departure_date(spark):
    d = dt.date(2019, 8, 1)
    pairs = [(1000, 901), (5, 2358), (1000, 900), (2350, 10), (2350, 2400)]
    df = spark.createDataFrame([(d, a, b) for a, b in pairs], "d date, crs int, dep int")
    dep = clock.normalize_midnight(F.col("dep"))
    got = [r[0] for r in df.select(clock.actual_departure_date(F.col("d"), F.col("crs"), dep)).collect()]
    nxt = d + dt.timedelta(days=1)
    assert got == [d, d, nxt, nxt, nxt]


def test_clock_text_and_midnight_rollover(spark):
    d = dt.date(2019, 8, 1)
    df = one_col(spark, [0, 5, 45, 154, 1738, 2400], "int")
    ts = clock.at_clock(F.lit(d), F.col("v"))
    got = [tuple(r) for r in df.select(clock.hhmmss(ts), F.to_date(ts)).collect()]
    assert [g[0] for g in got] == ["00:00:00", "00:05:00", "00:45:00", "01:54:00", "17:38:00", "00:00:00"]
    assert got[-1][1] == dt.date(2019, 8, 2)


def test_local_to_utc_new_york(spark):
    rows = [(dt.datetime(2019, 8, 1, 8, 0),), (dt.datetime(2019, 11, 3, 1, 30),), (dt.datetime(2019, 3, 10, 2, 30),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(clock.local_to_utc(F.col("t"), F.lit("America/New_York"))).collect()]
    assert got == [dt.datetime(2019, 8, 1, 12, 0), dt.datetime(2019, 11, 3, 5, 30), dt.datetime(2019, 3, 10, 7, 30)]


def test_minute_gap_counts_boundaries(spark):
    rows = [(dt.datetime(2019, 8, 1, 10, 0, 59), dt.datetime(2019, 8, 1, 10, 1, 0)),
            (dt.datetime(2019, 8, 1, 10, 0, 0), dt.datetime(2019, 8, 1, 10, 0, 59))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(F.abs(clock.minute_index(F.col("b")) - clock.minute_index(F.col("a")))).collect()]
    assert got == [1, 0]


def test_tail_numbers(spark):
    df = one_col(spark, ["123AA", "N12NN", "n5"])
    got = [tuple(r) for r in df.select(registry.with_n_prefix(F.col("v")).alias("t")).select(
        "t", registry.lookup_key(F.col("t"))).collect()]
    assert got == [("N123AA", "123AA"), ("N12NN", "12NN"), ("Nn5", "n5")]
    url = one_col(spark, ["https://x.example/a?b=1&nNumberTxt=12NN"])
    assert url.select(registry.tail_from_url(F.col("v"))).first()[0] == "N12NN"


def test_coordinates_longitude_first(spark):
    df = one_col(spark, ["-73.78, 40.64", "garbage", None, "1,2,3"])
    lon, lat = geo.parse_coordinates(F.col("v"))
    got = [tuple(r) for r in df.select(lon, lat).collect()]
    assert got[0] == (-73.78, 40.64)
    assert got[1:] == [(None, None)] * 3


def test_haversine(spark):
    pts = [(0, 0, 0, 1), (0, 179.5, 0, -179.5), (60, 0, 60, 1), (0, 0, 0, 180)]
    df = spark.createDataFrame([tuple(float(x) for x in p) for p in pts], "a double, b double, c double, d double")
    got = [round(r[0], 3) for r in df.select(geo.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got == [111.195, 111.195, 55.597, 20015.087]


def test_year_and_date_validation(spark):
    df = one_col(spark, ["1999", "1899", "None", "", "2004?", " 1999"])
    got = [r[0] for r in df.select(registry.valid_year(F.col("v"))).collect()]
    assert got == [1999, None, None, None, None, None]
    d = one_col(spark, ["08/01/2019", "8/1/2019", "02/31/2020", "13/01/2019", "", None])
    got = [r[0] for r in d.select(registry.valid_cancel_date(F.col("v"))).collect()]
    assert got == [dt.date(2019, 8, 1), None, None, None, None, None]


def test_build_year_resolution(spark):
    rows = [("2015", "1998", None), ("2015", "1998", "07/31/2019"), ("2015", "1998", "08/01/2019"),
            ("2015", None, "09/01/2019")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(registry.resolve_build_year(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [2015, 2015, 1998, None]


def test_aircraft_age(spark):
    df = one_col(spark, [1998, 2019, 2020, None], "int")
    got = [r[0] for r in df.select(registry.aircraft_age(F.col("v"))).collect()]
    assert got == [21.0, 0.0, -1.0, None]


@pytest.mark.parametrize("markup,model", [
    ('<td data-label="Engine Model"> E-1 </td><td data-label="Model">\n  A&amp;B-1\n </td><td data-label="Model">SECOND</td>', "A&B-1"),
    ('<!-- <td data-label="Model">OLD</td> --><td data-label="Model">NEW</td>', "NEW"),
    ('<div data-label="Model"><div>A</div>B<b> c</b></div>d', "AB c"),
    ("<TD DATA-LABEL=Model>U-1</TD>", "U-1"), ("<td data-label='Model'>Q<br>R", "QR"),
    ('<tr><td data-label="Model">M-1<td>next</tr>', "M-1"), ('<tr><td data-label="Model">M-2</tr>after', "M-2"),
    ('<td data-label="Model">a<table><tr><td>b</td></tr></table>c</td>d', "abc"),
    ('<td data-label="Model"></td>', ""), ('<img data-label="Model">text', ""), ("<td>Model</td>", None), (None, None)])
def test_registry_fields(spark, markup, model):
    # Made-up registry page markup for the test.
    got = one_col(spark, [markup]).select(registry.registry_fields(F.col("v")).alias("f")).first().f
    assert got.ac_model == model
    assert got.eng_model == ("E-1" if markup and "E-1" in markup else None) and got.cncl_date is None


def test_station_name_test(spark):
    from contrail.plans.stations import name_test
    df = spark.createDataFrame([("Alpha Field", "ALPHA FIELD, NY US"), ("Alpha Field", "ALPHA FLD"),
                                ("Alpha Field", "Alpha Field"), ("Alpha Field", None)], "a string, s string")
    got = [r[0] for r in df.select(name_test(F.col("a"), F.col("s"))).collect()]
    assert got == [1, 0, 0, 0]
