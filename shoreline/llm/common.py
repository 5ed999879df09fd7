"""What the corpus operators share: the definition of a word and saved intermediate tables."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.session import new_work_dir

# A word is a maximal run of characters other than ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then reread a small table, also after an executor is lost,
    instead of repeating the work that made it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def as_binary(text: str) -> Column:
    """A text column as UTF-8 bytes, null as empty: Arrow hands bytes to Python without decoding."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def release_memory() -> None:
    """Return what earlier batches of texts took: Arrow and the C library keep freed memory, and Spark keeps Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    # Not every C library has this call.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def hashed_fraction(key: str, salt: str) -> Column:
    """A number in [0, 1) that depends on the key alone, for samples that reruns repeat."""
    return F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(salt)), F.lit(1 << 20)) / F.lit(float(1 << 20))
