"""Live per-origin delay board from a stream of raw legs.

A flight is (FL_DATE, MKT_CARRIER, MKT_CARRIER_FL_NUM, ORIGIN, DEST,
CRS_DEP_TIME); repeats and re-sent corrections of a flight must not count
twice, and a late row may flip an earlier flight to delayed or departed.

Each micro-batch writes its per-flight flags (any delayed row, any row with a
departure time) into a state table partition keyed by (FL_DATE, batch id),
then recomputes the board rows of only the dates the batch touched from all
state of those dates, replacing those board partitions. Both writes overwrite
whole partitions, so replaying a batch after a restart is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import apply_runtime_conf
from contrail.sources.raw import FLIGHT_LEGS_SCHEMA, read_stream

FLIGHT_ID = ["FL_DATE", "MKT_CARRIER", "MKT_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME"]
BOARD_COLUMNS = ["origin", "fl_date", "flights", "delayed", "cancelled"]


def flight_flags(legs: DataFrame) -> DataFrame:
    """Per flight: delayed when any row says so; departed when any row has a time."""
    return legs.groupBy(*FLIGHT_ID).agg(
        F.max((F.col("DEP_DEL15") == 1).cast("int")).alias("any_delayed"),
        F.max(F.col("DEP_TIME").isNotNull().cast("int")).alias("any_departed"))


def board_from_flags(flags: DataFrame) -> DataFrame:
    """Board rows from per-flight flags (flags of one flight may come from several batches)."""
    per_flight = flags.groupBy(*FLIGHT_ID).agg(
        F.max("any_delayed").alias("d"), F.max("any_departed").alias("a"))
    return per_flight.groupBy(F.col("ORIGIN").alias("origin"), F.col("FL_DATE").alias("fl_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("d") == 1).alias("delayed"),
        F.count_if(F.coalesce(F.col("a"), F.lit(0)) == 0).alias("cancelled"))


def _update(state_path: str, board_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        flags = flight_flags(batch).withColumn("_batch", F.lit(batch_id))
        flags.write.mode("overwrite").partitionBy("FL_DATE", "_batch").parquet(state_path)
        # The dates one batch touches are few; list them to prune the state scan.
        dates = [r[0] for r in batch.select("FL_DATE").distinct().collect()]
        if not dates:
            return
        state = spark.read.parquet(state_path).filter(F.col("FL_DATE").isin(dates))
        board = board_from_flags(state)
        board.write.mode("overwrite").partitionBy("fl_date").parquet(board_path)
    return write


def run_board_stream(spark: SparkSession, source: str, state_path: str, board_path: str,
                     checkpoint: str, files_per_batch: int | None = None, available_now: bool = True):
    apply_runtime_conf(spark)
    stream = read_stream(spark, FLIGHT_LEGS_SCHEMA, source, files_per_batch)
    q = stream.writeStream.foreachBatch(_update(state_path, board_path)).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="30 seconds")
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    return spark.read.parquet(board_path).select(*BOARD_COLUMNS)
