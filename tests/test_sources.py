"""CSV at the edges: dirty text survives a write and a typed read."""

import datetime as dt

from pyspark.sql import types as T

from contrail.sources.csv_io import csv_scan, csv_sink, normalize_columns
from contrail.sources.store import materialize


def test_csv_round_trip_with_dirty_values(spark, scratch):
    rows = [("N1AA", "07", "1.00", "2019-08-01", "12s"), ("N2BB", "NA", "", "", None), ("N3CC", "x", "3", "bad", "7")]
    df = spark.createDataFrame(rows, "Tail_Num string, WIND string, n string, FL_DATE string, gust string")
    csv_sink(df, f"{scratch}/out")
    schema = T.StructType([T.StructField("tail_num", T.StringType()), T.StructField("wind", T.StringType()),
                           T.StructField("n", T.IntegerType()), T.StructField("fl_date", T.DateType()),
                           T.StructField("gust", T.StringType()), T.StructField("missing", T.IntegerType())])
    got = sorted(tuple(r) for r in csv_scan(spark, f"{scratch}/out", schema).collect())
    assert got == [("N1AA", "07", 1, dt.date(2019, 8, 1), "12s", None),
                   ("N2BB", None, None, None, None, None),
                   ("N3CC", "x", 3, None, "7", None)]


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "DEP_TIME int, HourlyWindSpeed int")
    assert normalize_columns(df, {"HourlyWindSpeed": "wind_speed"}).columns == ["dep_time", "wind_speed"]


def test_partitioned_materialize_replaces_dates(spark, scratch):
    df = spark.createDataFrame([(dt.date(2019, 10, 1), 1), (dt.date(2019, 10, 2), 2)], "d date, v int")
    path = f"{scratch}/t"
    materialize(df, path, ["d"])
    again = spark.createDataFrame([(dt.date(2019, 10, 2), 3)], "d date, v int")
    out = materialize(again, path, ["d"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("d", "v").collect()) == [
        (dt.date(2019, 10, 1), 1), (dt.date(2019, 10, 2), 3)]
    assert out.columns == ["d", "v"]
