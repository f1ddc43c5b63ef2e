"""Every job with reference SQL returns the same rows as DuckDB on the small tables."""

import os

import pytest

from contrail import jobs
from contrail.plans.reference_sql import reference_queries

from reference_check import compare, duck, schema_pairs

SQL = reference_queries()
SKIP_HERE = {"departure_weather_stream_match"}  # covered in test_streaming


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(raw_dir):
    return duck(raw_dir)


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in SKIP_HERE))
def test_matches_reference(spark, raw_dir, con, name):
    df = getattr(jobs, name)(spark, raw_dir)
    got, exp, names = compare(df, con, SQL[name])
    assert [f.name for f in df.schema.fields] == names
    spark_types, duck_types = schema_pairs(df, con, SQL[name])
    assert spark_types == duck_types
    assert len(got) == len(exp)
    assert got == exp
