from pyspark.sql import types as T

from contrail.sources.csv_io import csv_scan, import_csv

SCHEMA = T.StructType([T.StructField("NAME", T.StringType()), T.StructField("Day", T.DateType()),
                       T.StructField("N", T.IntegerType()), T.StructField("X", T.DoubleType())])


def test_text_is_kept_and_misfits_are_set_aside(spark, scratch):
    # Made-up export with odd quoting, null marks and two broken records.
    files = {"a": 'Day,NAME,X,N,\n2019-10-01,"PLACE, ""X"" \\ US",1.5,07,\n,"two\nlines",NaN,N/A,\n2019-10-02,SOD  ,,,\n',
             "b": "Day,NAME,X,N,\n2019-10-03,short,1\n2019-10-03,long,1,1,,,\n2019-10-03,typed,1,abc,\n2019-10-03,,#NA,3,\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w", newline="") as f:
            f.write(text)
    got = import_csv(spark, f"{scratch}/*.csv", SCHEMA, f"{scratch}/table", f"{scratch}/rejects", renamed={"N": "Count"})
    rows = {(r.name, str(r.day), r["count"], r.x) for r in got.collect()}
    assert got.columns == ["name", "day", "count", "x"]
    assert rows == {('PLACE, "X" \\ US', "2019-10-01", 7, 1.5), ("two\nlines", "None", None, None),
                    ("SOD  ", "2019-10-02", None, None), (None, "2019-10-03", 3, None)}
    assert {r.NAME for r in spark.read.parquet(f"{scratch}/rejects").collect()} == {"short", "long", "typed"}


def test_types_are_inferred_without_a_schema(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write("Day,N,X,NAME\n2019-10-01,7,1.5,a\n2019-10-02,,2,7\n")
    got = csv_scan(spark, f"{scratch}/a.csv")
    assert got.dtypes == [("Day", "date"), ("N", "int"), ("X", "double"), ("NAME", "string")]
    assert got.where("N is null").first().X == 2.0
