"""Writers for small raw tables made up inside tests."""

import datetime as dt
import os

from contrail.sources.raw import SCHEMAS

LEG_DEFAULTS = dict(MKT_CARRIER="XK", MKT_CARRIER_AIRLINE_ID=1, MKT_CARRIER_FL_NUM=100, ORIGIN_AIRPORT_ID=1,
                    ORIGIN_CITY_MARKET_ID=1, ORIGIN_CITY_NAME="Aaa, XX", ORIGIN_STATE_NM="Xx",
                    DEST_AIRPORT_ID=2, DEST_CITY_MARKET_ID=2, DEST_CITY_NAME="Bbb, YY", DEST_STATE_NM="Yy",
                    ARR_TIME=1200, DEP_DEL15=0.0)


def leg(fl_date, tail, origin, dest, crs_dep, crs_arr, dep, **kw):
    row = dict(LEG_DEFAULTS, FL_DATE=fl_date, TAIL_NUM=tail, ORIGIN=origin, DEST=dest, CRS_DEP_TIME=crs_dep,
               CRS_ARR_TIME=crs_arr, DEP_TIME=dep)
    row.update(kw)
    return row


def report(name, when, lat, lon, **kw):
    row = dict(STATION="00000000001", DATE=when, LATITUDE=lat, LONGITUDE=lon, ELEVATION=0.0, NAME=name,
               REPORT_TYPE="FM-15", SOURCE="7", HourlyWindSpeed="5")
    row.update(kw)
    return row


def write_tables(spark, folder, **tables):
    """Write each given table (list of dicts) as ``folder/<name>.parquet``; missing ones empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def page(tail, year="2010", extra=""):
    # Made-up registry page for the test.
    return (f'<html><body><table><tr><td data-label="Model">M-1</td><td data-label="Engine Model">E-1</td>'
            f'<td data-label="Mfr Year">{year}</td></tr></table>{extra}</body></html>')


def registry_row(tail, html, status=200, at=dt.datetime(2019, 12, 1)):
    return dict(url=f"https://registry.example.org/aircraft/inquiry/result?nNumberTxt={tail[1:]}",
                fetched_at=at, status=status, html=html)
