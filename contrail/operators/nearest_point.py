"""Exact nearest site for each point on the sphere, by grid blocking.

Points and sites are placed on the unit sphere and bucketed into cubic grid
cells of edge ``h``. A point is compared only with sites in its own and the 26
neighbouring cells. Any site outside that block is more than ``h`` away (chord
length), so when the best candidate lies within ``h`` it is the true nearest,
ties included. Points not settled at one level move on to a grid twice as
coarse; every level is an equi-join on the cell id, never a cross join.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.geo import haversine_km, unit_vector
from contrail.session import checkpoint_root

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))
# Finest cell edge as a chord of the unit sphere (about 400 km); coarsened by two
# per level until the edge exceeds the sphere's diameter.
BASE_CELL = 1.0 / 16
DIAMETER = 2.0


def _with_xyz(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})


def _cell(prefix: str, h: float):
    return [F.floor(F.col(f"{prefix}{a}") / F.lit(h)).cast("long") for a in "xyz"]


def nearest_site(points: DataFrame, sites: DataFrame, point_id: str, lat: str, lon: str,
                 site_name: str, site_lat: str, site_lon: str,
                 base_cell: float = BASE_CELL) -> DataFrame:
    """For each point (unique ``point_id``) with non-null coordinates, the nearest
    site by great-circle distance, ties to the lowest site name.

    Returns ``point_id``, ``nearest_name`` and ``distance_km``. Points with null
    coordinates, or when there are no sites, are absent. Each level's result is
    checkpointed so the loop does not grow the plan.
    """
    checkpoint_root(points.sparkSession)
    pts = (points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
           .select(point_id, F.col(lat).alias("_plat"), F.col(lon).alias("_plon")))
    pts = _with_xyz(pts, "_plat", "_plon", "_p")
    st = (sites.filter(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull())
          .select(F.col(site_name).alias("_sname"), F.col(site_lat).alias("_slat"),
                  F.col(site_lon).alias("_slon")).distinct())
    st = _with_xyz(st, "_slat", "_slon", "_s").cache()

    settled: list[DataFrame] = []
    remaining = pts
    to_settle = pts.count()
    h = base_cell
    offsets = F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS])
    last = False
    while not last and (to_settle or not settled):
        last = h >= DIAMETER  # every site is then in a neighbouring cell
        pcell = _cell("_p", h)
        probe = (remaining.withColumn("_off", F.explode(offsets))
                 .withColumn("_cx", pcell[0] + F.col("_off")[0])
                 .withColumn("_cy", pcell[1] + F.col("_off")[1])
                 .withColumn("_cz", pcell[2] + F.col("_off")[2])
                 .drop("_off"))
        scell = _cell("_s", h)
        keyed = st.withColumns({"_cx": scell[0], "_cy": scell[1], "_cz": scell[2]})
        cand = probe.join(keyed, on=["_cx", "_cy", "_cz"], how="inner")
        cand = cand.withColumn("_km", haversine_km(F.col("_plat"), F.col("_plon"),
                                                   F.col("_slat"), F.col("_slon")))
        cand = cand.withColumn("_chord", F.sqrt(
            F.pow(F.col("_px") - F.col("_sx"), 2) + F.pow(F.col("_py") - F.col("_sy"), 2)
            + F.pow(F.col("_pz") - F.col("_sz"), 2)))
        best = (cand.groupBy(point_id)
                .agg(F.min(F.struct("_km", "_sname", "_chord")).alias("_b")))
        ok = F.lit(True) if last else (F.col("_b._chord") <= F.lit(h))
        done = best.filter(ok).select(point_id, F.col("_b._sname").alias("nearest_name"),
                                      F.col("_b._km").alias("distance_km")).checkpoint(eager=True)
        settled.append(done)
        to_settle -= done.count()
        remaining = remaining.join(done.select(point_id), on=point_id, how="left_anti")
        h *= 2.0
    st.unpersist()
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out

