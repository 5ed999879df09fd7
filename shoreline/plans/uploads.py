"""Upload queries: the seven-day retention split and daily storage volume."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators import activity as V
from shoreline.operators import snapshots as N
from shoreline.plans.snapshots import write_snapshot
from shoreline.session import new_work_dir
from shoreline.sources.tables import read_table

RETENTION_AS_OF = dt.datetime(2024, 3, 22, tzinfo=dt.timezone.utc)
RETENTION_DAYS = 7


def purge_expired_uploads(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RETENTION_AS_OF,
                          days: int = RETENTION_DAYS, out_dir: str | None = None) -> DataFrame:
    """Keep-or-purge decision per upload; writes the kept uploads and the purge list.

    The decisions are written first (cutting the lineage), then the kept
    uploads, content included, go to a new snapshot partitioned by upload
    date, and the purged objects to a list; the data read is never
    overwritten.
    """
    out_dir = out_dir or new_work_dir(spark, "upload-retention")
    uploads = read_table(spark, tables_dir, "image_uploads")
    decisions_path = os.path.join(out_dir, "decisions")
    N.retention_actions(uploads, as_of, days).write.mode("errorifexists").parquet(decisions_path)
    decisions = spark.read.parquet(decisions_path)
    # Copies are told by their places, so that the content of the kept uploads is only read and written.
    current = N.with_places(uploads.where(F.col("landed_at") > N.retention_cutoff(as_of, days)))
    places = write_snapshot(spark, N.first_copies(current), "kept_places", out_dir)
    kept = N.at_places(current, places).select(uploads.columns)
    kept.withColumn("upload_date", N.utc_date("uploaded_at")).write.mode("errorifexists") \
        .partitionBy("upload_date").parquet(os.path.join(out_dir, "kept"))
    decisions.where(F.col("action") == "purge").select("upload_id", "object_key", "upload_date") \
        .write.mode("errorifexists").parquet(os.path.join(out_dir, "purge_list"))
    return decisions


def upload_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads, bytes and uploaders per UTC day and channel."""
    return N.upload_daily_volume(read_table(spark, tables_dir, "image_uploads"))


def upload_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata of every distinct upload (size, SHA-256, upload date), as the landing job stores it."""
    return N.upload_metadata(read_table(spark, tables_dir, "image_uploads")).dropDuplicates(["upload_id"])


def duplicate_image_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pictures stored under several upload ids, with the bytes that the extra copies take."""
    return N.duplicate_content(read_table(spark, tables_dir, "image_uploads"))


def upload_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Each uploader's uploads grouped into sessions, with what each session brought."""
    return V.upload_sessions(read_table(spark, tables_dir, "image_uploads"), gap_seconds)


# ------------------------------------------------------------ check SQL

RETENTION_ACTIONS_SQL = """SELECT DISTINCT upload_id, object_key, landed_at,
       CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE) AS upload_date,
       CASE WHEN landed_at > TIMESTAMPTZ '2024-03-22 00:00:00+00' - INTERVAL 7 DAY THEN 'keep' ELSE 'purge' END
         AS action
FROM image_uploads"""

UPLOAD_DAILY_VOLUME_SQL = """WITH u AS (SELECT DISTINCT upload_id, channel, uploaded_at, uploader_ref,
                               octet_length(content) AS size_bytes FROM image_uploads)
SELECT CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE) AS upload_date, channel, count(*) AS nb_uploads,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, count(DISTINCT uploader_ref) AS nb_uploaders
FROM u GROUP BY 1, 2"""

UPLOAD_OBJECTS_SQL = """SELECT DISTINCT upload_id, channel, object_key, content_type,
       CAST(octet_length(content) AS BIGINT) AS size_bytes, lower(sha256(content)) AS sha256, uploaded_at,
       landed_at, CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE) AS upload_date
FROM image_uploads"""

DUPLICATE_IMAGE_CONTENT_SQL = """WITH u AS (SELECT DISTINCT upload_id, content, uploaded_at FROM image_uploads)
SELECT lower(sha256(content)) AS sha256, CAST(octet_length(content) AS BIGINT) AS size_bytes, count(*) AS nb_uploads,
       arg_min(upload_id, (uploaded_at, upload_id)) AS first_upload_id,
       CAST(octet_length(content) * (count(*) - 1) AS BIGINT) AS extra_bytes
FROM u GROUP BY content HAVING count(*) > 1"""

UPLOAD_SESSIONS_SQL = """WITH u AS (SELECT DISTINCT upload_id, uploader_ref, uploaded_at, octet_length(content) AS size FROM image_uploads),
s AS (SELECT *, count(*) FILTER (before IS NULL OR uploaded_at - before >= INTERVAL 1 HOUR)
        OVER (PARTITION BY uploader_ref ORDER BY uploaded_at, upload_id) AS session
      FROM (SELECT *, lag(uploaded_at) OVER (PARTITION BY uploader_ref ORDER BY uploaded_at, upload_id) AS before FROM u))
SELECT uploader_ref, min(uploaded_at) AS started_at, max(uploaded_at) AS ended_at, count(*) AS nb_uploads, CAST(sum(size) AS BIGINT) AS total_bytes
FROM s GROUP BY uploader_ref, session"""
