"""Streaming ingest of application run folders.

Newly landed files are discovered by a file stream whose checkpoint records
every file already seen. A micro-batch only tells which runs changed; each
changed run is then rebuilt whole from all of its files (a late file never
overwrites a run with a fraction of it), with statistics replaced per run.
Replaying a batch or restarting rebuilds the same runs from the same files,
so the outputs converge to the batch job over the whole landing root.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoreline.plans import application_runs as R
from shoreline.sources import files


def start_application_ingest(spark: SparkSession, root: str, out_dir: str, checkpoint: str, fmt: str = "csv",
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             processing_time: str = "1 minute") -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once the landed files are processed."""
    fmt = files.check_format(fmt)
    reader = spark.readStream.schema(R.run_schema()).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(root).select(R.LABEL)

    def rebuild(batch, batch_id):
        labels = [r[0] for r in batch.where(F.col(R.LABEL).isNotNull()).distinct().collect()]
        if labels:
            R.process_application_runs(spark, root, out_dir, fmt, labels, stats="replace")

    writer = stream.writeStream.foreachBatch(rebuild).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
