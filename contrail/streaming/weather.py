"""Continuous weather cleaning with Structured Streaming.

Each micro-batch is cleaned with the batch rules and written into its own
``_batch`` partition with partition overwrite; a batch replayed after a
restart (same id, same input) therefore replaces its own output and never
adds rows twice. Progress lives in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.cleaning import WEATHER_COLUMNS, clean_weather_rows, quarantined_weather_rows
from contrail.session import apply_runtime_conf
from contrail.sources.raw import WEATHER_REPORTS_SCHEMA, read_stream


def read_report_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw weather reports appended as Parquet files under ``source``."""
    return read_stream(spark, WEATHER_REPORTS_SCHEMA, source, files_per_batch)


def _write_batch(out_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_weather_rows(batch).withColumn("_batch", F.lit(batch_id))
        cleaned.write.mode("overwrite").partitionBy("_batch").parquet(out_path)
        bad = quarantined_weather_rows(batch).withColumn("_batch", F.lit(batch_id))
        bad.write.mode("overwrite").partitionBy("_batch").parquet(quarantine_path)
    return write


def run_weather_stream(spark: SparkSession, source: str, out_path: str, quarantine_path: str,
                       checkpoint: str, available_now: bool = True, files_per_batch: int | None = None):
    """Start (and with ``available_now`` finish) the cleaning stream."""
    apply_runtime_conf(spark)
    q = (read_report_stream(spark, source, files_per_batch).writeStream
         .foreachBatch(_write_batch(out_path, quarantine_path))
         .option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="30 seconds")
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query


def cleaned_reports(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*WEATHER_COLUMNS)
