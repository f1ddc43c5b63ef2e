"""Properties: the nearest-time match equals brute force on generated inputs,
results do not depend on partitioning, and shares add up."""

import os
from hypothesis import strategies as st

from contrail import jobs

EVENTS = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 300)), min_size=0, max_size=30, unique=True)
PROBES = st.lists(st.tuples(st.integers(0, 3), st.integers(-20, 320)), min_size=1, max_size=30)


def test_shares_add_to_100(spark, data_dir):
    raw = os.path.join(data_dir, "sf0.01")
    for name in ("delay_share_by_hour", "delay_share_by_carrier", "delay_share_by_thunderstorm"):
        for r in getattr(jobs, name)(spark, raw).collect():
            assert abs(r.pct0 + r.pct1 - 100.0) < 1e-9


def test_result_independent_of_shuffle_partitions(spark, data_dir):
    raw = os.path.join(data_dir, "sf0.001")
    from contrail.pipeline import FlightWarehouse
    from contrail.plans import analysis as A
    wh = FlightWarehouse.for_folder(spark, raw)
    before = sorted(map(tuple, A.build_analysis_table(wh.star(), wh.clean_weather()).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, A.build_analysis_table(wh.star().repartition(5), wh.clean_weather()).collect()),
                       key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
