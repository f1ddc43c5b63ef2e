"""Ranking of weather reports per flight, with flights and reports delivered many times."""

import datetime as dt
import random

from pyspark.sql import functions as F

from contrail.plans.analysis import FLIGHT_KEY, rank_candidates

FLIGHTS = ("tail_num string, crs_dep_datetime timestamp_ntz, crs_arr_datetime timestamp_ntz, origin string, dest string, "
           "dep_station string, crs_dep_date date, dep_del15 int")
REPORTS = "station_name string, report_date date, report_datetime timestamp_ntz, rain int"
DAY = dt.datetime(2019, 8, 1)


def at(minute):
    return DAY + dt.timedelta(minutes=minute)


def moved_rows(plan):
    """Rows that each shuffle of an executed adaptive plan wrote."""
    kind, children = plan.nodeName(), plan.children()
    inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlan" else [plan.plan()] if kind.endswith("QueryStage") else [
        children.apply(i) for i in range(children.size())]
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if kind == "Exchange" else []
    return own + [n for child in inner for n in moved_rows(child)]


def test_numbers_equal_a_sort_of_all_pairs(spark):
    rng = random.Random(4)
    flights = [(f"N{rng.randrange(3)}", at(rng.choice([600, 700, 1440])), at(1500), "AAA", "BBB", rng.choice("ST"),
                (DAY + dt.timedelta(days=rng.randrange(2))).date(), rng.randrange(2)) for _ in range(60)]
    reports = [(s, at(m).date(), at(m), rng.randrange(2)) for s in "ST" for m in rng.choices(range(0, 2880, 50), k=40)]
    want = []
    for key in {f[:5] for f in flights}:
        pairs = sorted((abs((r[2] - f[1]).total_seconds()) // 60, r[2]) for f in flights for r in reports if f[:5] == key and f[5:7] == r[:2])
        want += [(*key, time, int(gap), i) for i, (gap, time) in enumerate(pairs, 1)]
    got = rank_candidates(spark.createDataFrame(flights, FLIGHTS), spark.createDataFrame(reports, REPORTS))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_a_flight_repeated_many_times_is_numbered_in_many_tasks(spark):
    flight = spark.createDataFrame([("N1", at(600), at(700), "AAA", "BBB", "S", DAY.date(), 0)], FLIGHTS)
    reports = spark.createDataFrame([("S", DAY.date(), at(m), 0) for m in (590, 610, 650)], REPORTS)
    copies = flight.crossJoin(spark.range(100_000)).withColumn("dep_del15", F.col("id") % 1000)
    ranked = rank_candidates(copies, reports).withColumn("task", F.spark_partition_id()).cache()
    per_report = {r.report_datetime: (r.n, r.low, r.high) for r in ranked.groupBy("report_datetime").agg(
        F.countDistinct("row_num").alias("n"), F.min("row_num").alias("low"), F.max("row_num").alias("high")).collect()}
    assert per_report == {at(m): (100_000, i * 100_000 + 1, (i + 1) * 100_000) for i, m in enumerate((590, 610, 650))}
    assert max(r["count"] for r in ranked.groupBy("task").count().collect()) < 300_000
    assert ranked.columns[:5] == FLIGHT_KEY


def test_pairs_are_neither_moved_nor_sorted(spark):
    flight = spark.createDataFrame([("N1", at(600), at(700), "AAA", "BBB", "S", DAY.date(), 0)], FLIGHTS)
    flights = flight.crossJoin(spark.range(50)).withColumn("tail_num", F.col("id").cast("string"))
    reports = spark.createDataFrame([("S", DAY.date(), at(m), 0) for m in range(400)], REPORTS)
    ranked = rank_candidates(flights, reports)
    assert len(ranked.collect()) == 50 * 400
    assert max(moved_rows(ranked._jdf.queryExecution().executedPlan())) <= 400


def test_reports_of_one_minute_are_numbered_in_the_order_of_time(spark):
    flight = spark.createDataFrame([("N1", at(600), at(700), "AAA", "BBB", "S", DAY.date(), 0)], FLIGHTS)
    times = [at(m) + dt.timedelta(seconds=s) for m in (599, 600, 601) for s in (50, 0, 10)]
    ranked = rank_candidates(flight, spark.createDataFrame([("S", DAY.date(), t, 0) for t in times], REPORTS))
    got = [r.report_datetime for r in ranked.orderBy("row_num").collect()]
    assert got == sorted(times, key=lambda t: (abs((t.replace(second=0) - at(600)).total_seconds()), t))
