"""Keeps hourly upload counts and bytes per channel current while images arrive.

The stream remembers the ids it has counted, so an upload counts once however late it is delivered again. Each batch adds the new
totals of the hours that it changed to a log. Totals only grow, so the highest ones are the current ones, and a repeated batch
changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

FIGURES = ("nb_uploads", "total_bytes", "nb_late", "late_bytes")
LOG_SCHEMA = "hour timestamp, channel string, " + ", ".join(f"{c} long" for c in FIGURES)


def hourly_volume(uploads: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Uploads and bytes of each UTC hour and channel, with those that landed too long after the hour's end apart."""
    micros, hour = F.unix_micros("uploaded_at"), 3_600_000_000
    start = micros - F.pmod(micros, F.lit(hour))
    single = uploads.select("upload_id", "channel", F.timestamp_micros(start).alias("hour"), F.octet_length("content").cast("long").alias("size"),
                            (F.unix_micros("landed_at") > start + hour * (1 + late_after_hours)).alias("late")).dropDuplicates(["upload_id"])
    return single.groupBy("hour", "channel").agg(
        F.count_if(~F.col("late")).alias("nb_uploads"), F.sum(F.when(~F.col("late"), F.col("size")).otherwise(0)).alias("total_bytes"),
        F.count_if("late").alias("nb_late"), F.sum(F.when(F.col("late"), F.col("size")).otherwise(0)).alias("late_bytes"))


def start_upload_volume(spark: SparkSession, landing: str, schema, store: str, checkpoint: str, late_after_hours: int = 24,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def log(batch: DataFrame, batch_id: int):
        batch.write.mode("append").parquet(os.path.join(store, "changes"))

    writer = hourly_volume(reader.parquet(landing), late_after_hours).writeStream.outputMode("update").foreachBatch(log) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_upload_volume(spark: SparkSession, store: str) -> DataFrame:
    """The current figures: (hour, channel, nb_uploads, total_bytes, nb_late, late_bytes)."""
    return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(store, "changes")).groupBy("hour", "channel").agg(*[F.max(c).alias(c) for c in FIGURES])


# DuckDB statement over views named after the tables.
UPLOAD_VOLUME_SQL = """WITH u AS (
  SELECT DISTINCT upload_id, channel, date_trunc('hour', uploaded_at) AS hour, octet_length(content) AS size,
         landed_at > date_trunc('hour', uploaded_at) + INTERVAL 25 HOUR AS late FROM image_uploads)
SELECT hour, channel, count(*) FILTER (NOT late) AS nb_uploads, CAST(coalesce(sum(size) FILTER (NOT late), 0) AS BIGINT) AS total_bytes,
       count(*) FILTER (late) AS nb_late, CAST(coalesce(sum(size) FILTER (late), 0) AS BIGINT) AS late_bytes
FROM u GROUP BY 1, 2"""
