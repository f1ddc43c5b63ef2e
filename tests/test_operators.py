"""Operators checked against brute-force versions on random small tables."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from contrail.operators.nearest_point import nearest_site
from contrail.operators.sequence import segmented_lag


def test_segmented_lag_matches_window_lag(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["A", "B", "C", "hot"]), rng.randrange(0, 5000), rng.randrange(0, 2)) for _ in range(800)]
    rows += [("hot", t, 1) for t in range(0, 5000, 7)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    seq = segmented_lag(df, key=["k"], bucket=F.floor(F.col("t") / 500), order=[F.col("t")],
                        values={"v": F.col("v"), "t": F.col("t")})
    w = Window.partitionBy("k").orderBy("t", "v")
    ref = df.select("k", "t", "v", F.lag("v").over(w).alias("pv"), F.lag("t").over(w).alias("pt"),
                    F.row_number().over(w).alias("n"))
    got = sorted((r.k, r.t, r.v, r.prev_v, r.prev_t, r._seq) for r in seq.collect())
    exp = sorted((r.k, r.t, r.v, r.pv, r.pt, r.n) for r in ref.collect())
    assert got == exp


def _km(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_site_matches_brute_force(spark):
    rng = random.Random(11)
    sites = [(f"S{i:03d}", rng.uniform(20, 60), rng.uniform(-130, -60)) for i in range(60)]
    sites.append(("FAR", -40.0, 100.0))
    sites.append(("S000", sites[0][1] + 0.5, sites[0][2]))  # a station that moved
    pts = [(f"P{i}", rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(40)]
    pts.append(("TIE", sites[5][1], sites[5][2]))
    pdf = spark.createDataFrame(pts, "id string, lat double, lon double")
    sdf = spark.createDataFrame(sites, "name string, lat double, lon double")
    got = {r.id: (r.nearest_name, r.distance_km) for r in
           nearest_site(pdf, sdf, "id", "lat", "lon", "name", "lat", "lon").collect()}
    for pid, la, lo in pts:
        best = min((_km((la, lo), (sla, slo)), n) for n, sla, slo in sites)
        assert got[pid][0] == best[1]
        assert abs(got[pid][1] - best[0]) < 1e-6
