"""Readers for the raw tables, each with a fixed schema.

Raw tables arrive as one Parquet folder or file per table. Reading with an
explicit schema keeps dirty text columns as text (wind ``12s``, visibility
``2.50V``) and makes a drifted file fail loudly instead of changing types.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLIGHT_LEGS_SCHEMA = T.StructType([
    T.StructField("FL_DATE", T.DateType()),
    T.StructField("MKT_CARRIER", T.StringType()),
    T.StructField("MKT_CARRIER_AIRLINE_ID", T.IntegerType()),
    T.StructField("MKT_CARRIER_FL_NUM", T.IntegerType()),
    T.StructField("TAIL_NUM", T.StringType()),
    T.StructField("ORIGIN_AIRPORT_ID", T.IntegerType()),
    T.StructField("ORIGIN", T.StringType()),
    T.StructField("ORIGIN_CITY_MARKET_ID", T.IntegerType()),
    T.StructField("ORIGIN_CITY_NAME", T.StringType()),
    T.StructField("ORIGIN_STATE_NM", T.StringType()),
    T.StructField("DEST_AIRPORT_ID", T.IntegerType()),
    T.StructField("DEST", T.StringType()),
    T.StructField("DEST_CITY_MARKET_ID", T.IntegerType()),
    T.StructField("DEST_CITY_NAME", T.StringType()),
    T.StructField("DEST_STATE_NM", T.StringType()),
    T.StructField("CRS_DEP_TIME", T.IntegerType()),
    T.StructField("DEP_TIME", T.IntegerType()),
    T.StructField("DEP_DEL15", T.DoubleType()),
    T.StructField("CRS_ARR_TIME", T.IntegerType()),
    T.StructField("ARR_TIME", T.IntegerType()),
])

_S = T.StringType()
WEATHER_REPORTS_SCHEMA = T.StructType([
    T.StructField("STATION", _S),
    T.StructField("DATE", _S),
    T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()),
    T.StructField("ELEVATION", T.DoubleType()),
    T.StructField("NAME", _S),
    T.StructField("REPORT_TYPE", _S),
    T.StructField("SOURCE", _S),
    T.StructField("HourlyPresentWeatherType", _S),
    T.StructField("HourlyRelativeHumidity", _S),
    T.StructField("HourlyVisibility", _S),
    T.StructField("HourlyWetBulbTemperature", _S),
    T.StructField("HourlyWindGustSpeed", _S),
    T.StructField("HourlyWindSpeed", _S),
    T.StructField("HourlyPressureTendency", _S),
    T.StructField("Sunrise", _S),
    T.StructField("Sunset", _S),
])

AIRPORT_SITES_SCHEMA = T.StructType([
    T.StructField("ident", _S),
    T.StructField("type", _S),
    T.StructField("name", _S),
    T.StructField("elevation_ft", T.IntegerType()),
    T.StructField("iso_country", _S),
    T.StructField("iso_region", _S),
    T.StructField("municipality", _S),
    T.StructField("gps_code", _S),
    T.StructField("iata_code", _S),
    T.StructField("local_code", _S),
    T.StructField("coordinates", _S),
])

AIRPORT_ZONES_SCHEMA = T.StructType([
    T.StructField("iata_code", _S),
    T.StructField("iana_tz", _S),
    T.StructField("windows_tz", _S),
])

STATION_REVIEWS_SCHEMA = T.StructType([
    T.StructField("iata_code", _S),
    T.StructField("matched_stn_name", _S),
    T.StructField("correct_match", T.IntegerType()),
    T.StructField("reviewed_at", T.TimestampNTZType()),
])

REGISTRY_PAGES_SCHEMA = T.StructType([
    T.StructField("url", _S),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", _S),
])

SCHEMAS = {
    "flight_legs": FLIGHT_LEGS_SCHEMA,
    "weather_reports": WEATHER_REPORTS_SCHEMA,
    "airport_sites": AIRPORT_SITES_SCHEMA,
    "airport_zones": AIRPORT_ZONES_SCHEMA,
    "station_reviews": STATION_REVIEWS_SCHEMA,
    "registry_pages": REGISTRY_PAGES_SCHEMA,
}


# Bytes of files that one batch of a stream takes at most.
STREAM_BATCH_SIZE = 16 * 1024 ** 3


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table by name from ``base_dir`` with its fixed schema.

    How a scan is split follows from the files and Spark's own file settings.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class RawTables:
    """The six raw inputs of the punctuality jobs, read lazily from one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_raw(self.spark, self.base_dir, name)
        raise AttributeError(name)


def file_at(spark: SparkSession, path: str):
    """``path`` and its file system, whatever kind it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    target, files = file_at(spark, path)
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def raw_state(spark: SparkSession, base_dir: str) -> str:
    """A short text that changes when a raw table's files do: from their number, size
    and time of change."""
    found = []
    for name in SCHEMAS:
        target, files = file_at(spark, table_path(base_dir, name))
        if files.exists(target):
            held = files.getContentSummary(target)
            found.append((name, held.getFileCount(), held.getLength(), files.getFileStatus(target).getModificationTime()))
    return hashlib.sha256(repr((base_dir, found)).encode()).hexdigest()[:16]


def read_stream(spark: SparkSession, schema: T.StructType, source: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files under ``source`` as a stream.

    A batch takes ``files_per_batch`` files, or by default as many as ``STREAM_BATCH_SIZE``
    holds. A backlog of many files is then worked off in few batches: each one rewrites the
    dates it touches, so a batch for every file would rewrite every date over and over.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", STREAM_BATCH_SIZE)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def stream_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """A path a file stream can watch for one raw table.

    A table stored as a folder is watched as that folder. A table stored as a
    single file is watched through a glob that matches exactly that file (the
    last letter as a one-letter class), because a file stream needs a folder
    or a pattern.
    """
    path = table_path(base_dir, name)
    if is_folder(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"
