"""Objects that land as plain files (images dropped by an upload service).

Spark's ``binaryFile`` source reads each file whole as one row (path,
modification time, length, content), in batch or as a stream. ``as_uploads``
maps those rows to the upload schema the landing job stores, so files and
API or stream deliveries go through the same job. Spark's file scans skip
zero-length files, so an empty object must arrive through the API or the
message stream to be recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Content types by file extension, for the image formats the shop accepts.
CONTENT_TYPES = {"png": "image/png", "jpg": "image/jpeg", "jpeg": "image/jpeg", "gif": "image/gif",
                 "webp": "image/webp"}


def object_files(spark: SparkSession, path: str, pattern: str = "*", streaming: bool = False) -> DataFrame:
    """Files under ``path`` (recursively) whose names match ``pattern``, one row each."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(path))


def as_uploads(files: DataFrame, root: str, channel: str = "files", uploader_ref: str = "unknown") -> DataFrame:
    """Upload rows from ``binaryFile`` rows.

    The object key is the path below ``root``; the upload id is a hash of
    that key, so the same file landed twice is one upload; the modification
    time stands for both the upload and the landing time.
    """
    prefix = root.rstrip("/") + "/"
    key = F.regexp_replace(F.col("path"), r"^(file:)?" + prefix.replace(".", r"\."), "")
    ext = F.lower(F.regexp_extract(F.col("path"), r"\.([A-Za-z0-9]+)$", 1))
    types = F.create_map(*[x for k, v in CONTENT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return files.select(
        F.xxhash64(key).alias("upload_id"), F.lit(channel).alias("channel"), key.alias("object_key"),
        F.coalesce(F.element_at(types, ext), F.lit("application/octet-stream")).alias("content_type"),
        F.col("content"), F.col("modificationTime").alias("uploaded_at"),
        F.col("modificationTime").alias("landed_at"), F.lit(uploader_ref).alias("uploader_ref"),
        F.lit(None).cast("int").alias("stream_partition"), F.lit(None).cast("long").alias("stream_offset"))
