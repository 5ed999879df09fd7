"""Raw batch readers and the run-partitioned sinks of the application job.

A *run folder* holds the files of one hourly batch. Readers return every
column as text, as the files were typed; nothing is inferred.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUPPORTED_FORMATS = ("csv", "json", "parquet")

# Raw application fields, in the order the batch files carry them.
APPLICATION_FIELDS = ("name", "email", "date_of_birth", "mobile_no")


def text_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def check_format(fmt: str) -> str:
    """Normalise a format name; refuse anything but CSV, JSON Lines or Parquet."""
    if fmt is None or fmt.lower() not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported input format {fmt!r}; use one of {', '.join(SUPPORTED_FORMATS)}")
    return fmt.lower()


def scan_csv(spark: SparkSession, path, names: Sequence[str] | None = None) -> DataFrame:
    """CSV with a header; every column is read as a string, the ``names`` by their header."""
    if names is not None:
        return read_named(spark, path, "csv", names)
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)


def scan_parquet(spark: SparkSession, path) -> DataFrame:
    return spark.read.parquet(path)


def scan_json(spark: SparkSession, path, names: Sequence[str] | None = None) -> DataFrame:
    """JSON Lines. With ``names`` the fields are read as text without inference."""
    reader = spark.read
    if names is not None:
        reader = reader.schema(text_schema(names))
    return reader.json(path)


def scan_headerless_csv(spark: SparkSession, path, names: Sequence[str]) -> DataFrame:
    """CSV without a header, columns named by the caller, all text."""
    return spark.read.option("header", "false").schema(text_schema(names)).csv(path)


def read_batch(spark: SparkSession, path, fmt: str = "csv",
               names: Sequence[str] = APPLICATION_FIELDS) -> DataFrame:
    """Read a run folder (or several) in one of the supported formats, all columns as text."""
    return read_named(spark, path, check_format(fmt), names)


def read_named(spark: SparkSession, path, fmt: str, names: Sequence[str], partition: str | None = None,
               base: str | None = None) -> DataFrame:
    """The ``names`` of a dataset as text, found by name whatever their order or type.

    ``partition`` names the partition column below ``base``, which stays text
    too. A missing name is an error; so is a CSV file whose header differs from
    the first file's, rather than values under the wrong name.
    """
    reader = spark.read.format(fmt)
    if base:
        reader = reader.option("basePath", base)
    columns = [*names, partition] if partition else list(names)
    if fmt == "json":
        return reader.schema(text_schema(columns)).load(path)
    if fmt == "csv":
        reader = reader.option("header", "true").option("enforceSchema", "false")
    fields = [f for f in reader.load(path).schema.fields if f.name != partition]
    if not fields:
        return spark.createDataFrame([], text_schema(columns)).withColumn("_metadata", F.lit(None).cast(
            "struct<file_path:string>"))
    missing = sorted(set(names) - {f.name for f in fields})
    if missing:
        raise ValueError(f"{path} lacks the column{'s' * (len(missing) > 1)} {', '.join(missing)}")
    if partition:
        fields = [*fields, T.StructField(partition, T.StringType())]
    return reader.schema(T.StructType(fields)).load(path).withColumns({n: F.col(n).cast("string") for n in names})


# Characters that Spark writes as %XX in the names of partition folders.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_GLOB_SPECIAL = re.compile(r"([},])")


def partition_folder(column: str, value) -> str:
    """The folder name that Spark gives a partition."""
    return f"{column}={_ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', str(value))}"


def partition_glob(root: str, column: str, values) -> str:
    """A path pattern matching only the ``column=value`` folders of ``values`` under ``root``.

    Reading through it lists just those folders, instead of every partition
    of the dataset, which matters once a dataset holds years of hourly runs.
    """
    escaped = sorted({_GLOB_SPECIAL.sub(r"\\\1", partition_folder("", v)[1:]) for v in values})
    return f"{root.rstrip('/')}/{column}={{{','.join(escaped)}}}"


def read_partitions(reader, root: str, column: str, values) -> DataFrame | None:
    """Only the named partitions of a partitioned dataset (partition column kept), or None if none exist."""
    values = list(values)
    if not values:
        return None
    try:
        return reader.option("basePath", root).load(partition_glob(root, column, values))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_run_partitions(df: DataFrame, path: str, partition_col: str = "etl_time") -> None:
    """Write Parquet partitioned by run, replacing only the runs present in ``df``."""
    (df.write.option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).mode("overwrite").parquet(path))


def append_run_stats(stats: DataFrame, path: str) -> None:
    """Append statistics rows as one headerless CSV file (the rows are one per run)."""
    stats.coalesce(1).write.mode("append").csv(path)
