"""The hourly application job and its reruns.

Run folders hold the raw files of one run each. The job reads them, decides
every application with native expressions, and writes:

* ``<out>/accepted`` and ``<out>/rejected``: the nine published columns as
  Parquet, partitioned by ``etl_time``. Only the runs being processed are
  replaced (dynamic partition overwrite); when a rerun leaves a run with no
  rows on a side, that side's stored partition is emptied, so no row is ever
  left on both sides.
* ``<out>/stats``: one quality row per run as headerless CSV, either appended
  to a log (the hourly job) or replaced per run (backfills and the stream).

Layout of a landing root: ``<root>/run_label=<label>/<files>``, so a rerun of
named runs reads only their folders through partition pruning.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoreline.operators import applications as A
from shoreline.sources import files

LABEL = "run_label"
PUBLISHED_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("mobile_no", T.IntegerType()), T.StructField("date_of_birth", T.StringType()),
    T.StructField("over_18", T.BooleanType()), T.StructField("membership_id", T.StringType()),
    T.StructField("etl_time", T.StringType()),
])
STATS_SCHEMA = T.StructType([
    T.StructField("etl_time", T.StringType()), T.StructField("nb_rows", T.LongType()),
    T.StructField("percent_valid_email", T.DoubleType()), T.StructField("percent_valid_mobile_number", T.DoubleType()),
    T.StructField("percent_over_18", T.DoubleType()), T.StructField("percent_succeed_application", T.DoubleType()),
    T.StructField("input_path", T.StringType()),
])
SIDES = {"accepted": True, "rejected": False}
EMPTY_WRITES_AT_ONCE = 16


def default_etl_time() -> str:
    """UTC now as ``yyyyMMddHHmmss``, resolved once per run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")


def run_schema() -> T.StructType:
    """The raw fields as text plus the run label taken from the folder name."""
    return files.text_schema([*files.APPLICATION_FIELDS, LABEL])


def read_runs(spark: SparkSession, root: str, fmt: str = "csv", labels: Iterable[str] | None = None) -> DataFrame:
    """All rows of a landing root, with ``run_label`` from the folders and ``input_path`` per file.

    With ``labels`` only those run folders are listed and read; labels
    without a folder give no rows.
    """
    fmt = files.check_format(fmt)
    path = root if labels is None else files.partition_glob(root, LABEL, labels)
    try:
        df = files.read_named(spark, path, fmt, files.APPLICATION_FIELDS, LABEL, root) if labels != [] else None
    except AnalysisException as err:
        if labels is None or "PATH_NOT_FOUND" not in str(err):
            raise
        df = None
    if df is None:
        schema = T.StructType([*run_schema().fields, T.StructField("input_path", T.StringType())])
        return spark.createDataFrame([], schema)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]+$", 1)
    return df.select(*files.APPLICATION_FIELDS, LABEL, folder.alias("input_path"))


def read_run_folder(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """One run folder (or file) in any supported format, every column as text."""
    return files.read_batch(spark, path, fmt).withColumn("input_path", F.lit(path))


def _write_empty_sides(spark: SparkSession, out_dir: str, decided: DataFrame, labels: set[str]) -> None:
    """Leave an empty partition for each processed run on the side where it has no rows.

    Dynamic overwrite replaces only partitions that receive rows, so without
    this a rerun whose rows all moved to the other side would leave them on
    both sides. A first run leaves the same folders as a rerun.
    """
    counts = {r["etl_time"]: (r["n_ok"], r["n"]) for r in
              decided.groupBy("etl_time").agg(F.sum(F.col("is_succeed").cast("long")).alias("n_ok"),
                                              F.count(F.lit(1)).alias("n")).collect()}
    empty = spark.createDataFrame([], T.StructType(PUBLISHED_SCHEMA.fields[:-1]))
    folders = []
    for label in sorted(set(labels) | {c for c in counts if c is not None}):
        n_ok, n = counts.get(label, (0, 0))
        folders += [os.path.join(out_dir, side, files.partition_folder("etl_time", label))
                    for side, accepted in SIDES.items() if (n_ok if accepted else n - n_ok) == 0]
    # Each is a job without rows that mostly waits, so they run side by side.
    with ThreadPoolExecutor(EMPTY_WRITES_AT_ONCE) as pool:
        list(pool.map(lambda folder: empty.write.mode("overwrite").parquet(folder), folders))


def write_decided(spark: SparkSession, decided: DataFrame, out_dir: str, stats: str | None,
                  expected_labels: Iterable[str] = ()) -> None:
    """Write both sides by run and the statistics ("append", "replace" or None)."""
    _write_empty_sides(spark, out_dir, decided, set(expected_labels))
    for side, ok in SIDES.items():
        rows = decided.where(F.col("is_succeed") == F.lit(ok)).select(*A.PUBLISHED_COLUMNS)
        files.write_run_partitions(rows, os.path.join(out_dir, side))
    if stats is None:
        return
    summary = A.run_quality_stats(decided, F.col("input_path"))
    if stats == "append":
        files.append_run_stats(summary, os.path.join(out_dir, "stats"))
    elif stats == "replace":
        (summary.coalesce(1).write.option("partitionOverwriteMode", "dynamic").partitionBy("etl_time")
         .mode("overwrite").csv(os.path.join(out_dir, "stats_by_run")))
    else:
        raise ValueError(f"stats must be 'append', 'replace' or None, not {stats!r}")


def process_rows(spark: SparkSession, raw: DataFrame, out_dir: str, stats: str | None = "append",
                 etl_time: str | None = None, expected_labels: Iterable[str] | None = None) -> DataFrame:
    """Decide raw rows (``run_label`` or a fixed ``etl_time``), write outputs, return the decided rows.

    Only the rows of ``expected_labels`` are returned, or all stored rows without them. The decided rows are persisted once and reused by the three sinks.
    """
    decided = A.decide_applications(raw, etl_time=etl_time, keep=("input_path",))
    decided = decided.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = {etl_time} if etl_time else None if expected_labels is None else set(expected_labels)
        write_decided(spark, decided, out_dir, stats, labels or ())
    finally:
        decided.unpersist()
    return read_outputs(spark, out_dir, labels)


def read_outputs(spark: SparkSession, out_dir: str, labels: Iterable[str] | None = None) -> DataFrame:
    """Both written sides with an ``accepted`` flag; with ``labels`` only those runs' folders are read."""
    frames = []
    for side, ok in SIDES.items():
        path = os.path.join(out_dir, side)
        reader = spark.read.schema(PUBLISHED_SCHEMA).format("parquet")
        if labels is None:
            df = reader.load(path)
        else:
            df = files.read_partitions(reader, path, "etl_time", labels)
            if df is None:
                df = spark.createDataFrame([], PUBLISHED_SCHEMA)
        frames.append(df.select(*PUBLISHED_SCHEMA.fieldNames()).withColumn("accepted", F.lit(ok)))
    return frames[0].unionByName(frames[1])


def read_stats(spark: SparkSession, out_dir: str, replaced: bool = False) -> DataFrame:
    """The statistics written by the job: the appended log, or the per-run replaced rows."""
    if replaced:
        schema = T.StructType([f for f in STATS_SCHEMA.fields if f.name != "etl_time"] + [STATS_SCHEMA["etl_time"]])
        return spark.read.schema(schema).csv(os.path.join(out_dir, "stats_by_run")).select(*STATS_SCHEMA.fieldNames())
    return spark.read.schema(STATS_SCHEMA).csv(os.path.join(out_dir, "stats"))


def process_application_batch(spark: SparkSession, input_path: str, out_dir: str, fmt: str = "csv",
                              etl_time: str | None = None, stats: bool = True) -> DataFrame:
    """The hourly job: one run folder in, both sides and an appended statistics row out.

    ``etl_time`` defaults to UTC now. Empty input yields empty typed
    outputs. Returns the run's written rows with ``accepted``.
    """
    etl_time = etl_time or default_etl_time()
    raw = read_run_folder(spark, input_path, fmt)
    return process_rows(spark, raw, out_dir, "append" if stats else None, etl_time=etl_time)


def process_application_runs(spark: SparkSession, root: str, out_dir: str, fmt: str = "csv",
                             labels: Iterable[str] | None = None, stats: str | None = "append") -> DataFrame:
    """Process every run under a landing root (or only ``labels``), each run labelled by its folder."""
    labels = None if labels is None else sorted(set(labels))
    raw = read_runs(spark, root, fmt, labels)
    return process_rows(spark, raw, out_dir, stats, expected_labels=labels)


def backfill_runs(spark: SparkSession, root: str, out_dir: str, labels: Iterable[str],
                  fmt: str = "csv") -> DataFrame:
    """Reprocess named past runs from their raw folders, replacing only their partitions.

    Statistics are replaced per run, so running twice equals running once.
    """
    return process_application_runs(spark, root, out_dir, fmt, labels, stats="replace")


def hourly_labels(day: dt.date, fmt: str = "%Y%m%dT%H%M%S") -> list[str]:
    """The 24 scheduled run labels of a day."""
    start = dt.datetime.combine(day, dt.time())
    return [(start + dt.timedelta(hours=h)).strftime(fmt) for h in range(24)]
