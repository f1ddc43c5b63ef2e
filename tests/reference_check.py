"""Run a job on Spark and its reference SQL on DuckDB, and compare the rows."""

import datetime as dt
import decimal
import math
import os

import duckdb

from contrail.sources.raw import SCHEMAS


def duck(raw_dir):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(raw_dir, name + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, float(f"{v:.9g}"))
    if isinstance(v, (dt.datetime, dt.date)):
        return (2, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    return (4, str(v))


def rows_of(values):
    return sorted(tuple(_norm(x) for x in r) for r in values)


# DuckDB result types and the Spark types they correspond to.
TYPE_NAMES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
              "TIMESTAMP": "timestamp_ntz", "VARCHAR[]": "array<string>", "BOOLEAN": "boolean"}


def compare(spark_df, con, sql):
    got = rows_of(tuple(r) for r in spark_df.collect())
    res = con.execute(sql)
    exp = rows_of(res.fetchall())
    names = [d[0] for d in res.description]
    return got, exp, names


def schema_pairs(spark_df, con, sql):
    """(name, type) of both results, DuckDB types written the Spark way."""
    res = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    duck_types = [(d[0], TYPE_NAMES.get(str(d[1]), str(d[1]))) for d in res.description]
    return [(f.name, f.dataType.simpleString()) for f in spark_df.schema.fields], duck_types
