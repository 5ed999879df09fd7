"""Streaming landing of image uploads as stored objects with queryable metadata.

The object store itself is the record of what has landed: each micro-batch
chooses the uploads to store from their ids alone (one copy of each, and none that
the stored folders of the batch's upload dates hold), then reads the content of
just those rows and appends them, partitioned by upload date. Redeliveries however
late, replays and restarts therefore store every upload once.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreline.operators import snapshots as N
from shoreline.sources import files

METADATA_COLUMNS = ("upload_id", "channel", "object_key", "content_type", "size_bytes", "sha256",
                    "uploaded_at", "landed_at", "upload_date")


def start_upload_ingest(spark: SparkSession, landing: str, schema, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = N.with_places(reader.parquet(landing))

    def land(batch: DataFrame, batch_id: int):
        arrived = N.first_copies(batch).persist(StorageLevel.MEMORY_AND_DISK)
        dates = [r[0].isoformat() for r in arrived.select("upload_date").distinct().collect()]
        stored = files.read_partitions(spark.read.format("parquet"), store, "upload_date", dates)
        new = arrived
        if stored is not None:
            new = arrived.join(stored.select("upload_date", "upload_id"), ["upload_date", "upload_id"], "left_anti") \
                .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Counting fills the stored list, so that the join is planned by its measured size.
            if new.count():
                N.upload_metadata(N.at_places(batch, new), keep=("content", "uploader_ref")) \
                    .write.mode("append").partitionBy("upload_date").parquet(store)
        finally:
            new.unpersist()
            arrived.unpersist()

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_upload_metadata(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*METADATA_COLUMNS)
