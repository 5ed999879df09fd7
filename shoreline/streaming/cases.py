"""Streaming daily new cases from landed API responses.

The store keeps the latest record of every series and day. Each micro-batch
merges its usable records into the series that it touched, reading only their
folders, then replaces their partitions of the result. A later fetch wins
whatever the arrival order, a revised figure updates its day and the
neighbouring differences, and a replayed batch changes nothing.

A series has two sides, written in turn with its whole state. So its last state
is complete at any stop, and fetching the same days again does not grow the store.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreline.operators import timeseries as TS
from shoreline.sources import case_api as API
from shoreline.sources import files

SERIES = ["series_country", "series_status"]
RECORDS = "date date, cases bigint, fetched_at timestamp, response_id bigint, version bigint, " \
          "series_country string, series_status string, side int"


def _stored_records(spark: SparkSession, path: str, series: DataFrame, countries: set[str]) -> DataFrame:
    """Both sides of the given series; none for series that are new."""
    found = files.read_partitions(spark.read.format("parquet").schema(RECORDS), path, SERIES[0], countries)
    return spark.createDataFrame([], RECORDS) if found is None else found.join(series, SERIES, "left_semi")


def _merged(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The latest record of each series and day, for the side that the series did not write last."""
    versions = stored.groupBy(*SERIES).agg(F.max("version").alias("last"))
    latest = F.max(F.struct("fetched_at", "response_id", "cases")).alias("record")
    return stored.select(arrived.columns).unionByName(arrived).groupBy(*SERIES, "date").agg(latest) \
        .join(versions, SERIES, "left").withColumn("version", F.coalesce(F.col("last") + 1, F.lit(0))) \
        .select(*SERIES, "date", "record.*", "version", (F.col("version") % 2).cast("int").alias("side"))


def start_case_stream(spark: SparkSession, landing: str, schema, out_dir: str, checkpoint: str,
                      status: str = "confirmed", start: dt.date = dt.date(2022, 1, 1),
                      end: dt.date = dt.date(2023, 6, 30), max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    records_path = os.path.join(out_dir, "latest_records")
    result_path = os.path.join(out_dir, "daily_new_cases")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def merge(batch: DataFrame, batch_id: int):
        arrived = API.flatten_case_responses(batch).where("date is not null") \
            .select(*SERIES, "date", "cases", "fetched_at", "response_id")
        touched = [tuple(r) for r in arrived.select(*SERIES).distinct().collect()]
        if not touched:
            return
        series = spark.createDataFrame(touched, "series_country string, series_status string")
        countries = {country for country, _ in touched}
        (_merged(_stored_records(spark, records_path, series, countries), arrived).repartition(*SERIES)
         .write.option("partitionOverwriteMode", "dynamic").partitionBy(*SERIES, "side")
         .mode("overwrite").parquet(records_path))
        days = TS.latest_daily_records(_stored_records(spark, records_path, series, countries))
        fresh = TS.daily_new_cases(TS.select_series_range(days, status, start, end))
        (fresh.write.option("partitionOverwriteMode", "dynamic").partitionBy("status", "country")
         .mode("overwrite").parquet(result_path))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_new_cases(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.schema("country string, status string, date date, cases bigint, new_cases double") \
        .parquet(os.path.join(out_dir, "daily_new_cases"))
    return df.select("country", "status", "date", "cases", "new_cases")
