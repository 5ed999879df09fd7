"""Streaming upsert of order completions into a stored orders table.

The base orders are stored once. Every micro-batch appends the latest
completion time per order to a log, so it writes no more than it received,
and readers merge the log into the base. A completion time is a maximum, so
duplicates, replays and late, out-of-order updates all converge to the same
table, and an older update never moves ``updated_at`` back.

To fold a long log into the base, stop the stream, prepare a new store from
``read_orders`` of the old one, and start the stream on it with the same checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoreline.operators import snapshots as N
from shoreline.sources.tables import read_if_exists

ORDER_COLUMNS = ("id", "member_id", "created_at", "updated_at", "status")
COMPLETION_SCHEMA = "order_id string, completed_at timestamp"


def prepare_order_store(spark: SparkSession, orders: DataFrame, store: str) -> None:
    """Write the base orders.

    A finished base stays as it is. One that a stopped run left unfinished is written
    again, so the preparation can be repeated after a stop at any point.
    """
    path = os.path.join(store, "base")
    if read_if_exists(spark, os.path.join(path, "_SUCCESS"), "value string", "text") is None:
        orders.select(*ORDER_COLUMNS).write.option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)


def start_order_completions(spark: SparkSession, landing: str, schema, store: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def log(batch: DataFrame, batch_id: int):
        N.completion_times(batch).write.mode("append").parquet(os.path.join(store, "completions"))

    writer = stream.writeStream.foreachBatch(log).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_orders(spark: SparkSession, store: str) -> DataFrame:
    """The current orders: the base with every logged completion applied."""
    orders = spark.read.parquet(os.path.join(store, "base"))
    log = read_if_exists(spark, os.path.join(store, "completions"), COMPLETION_SCHEMA)
    if log is None:
        return orders.select(*ORDER_COLUMNS)
    return N.complete_orders(orders, log).select(*ORDER_COLUMNS)
