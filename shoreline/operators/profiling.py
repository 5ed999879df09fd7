"""Table profiles and frequency counts, computed in one pass with partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_text_columns(df: DataFrame, cols: Sequence[str], name: str = "column_name") -> DataFrame:
    """Unpivot ``cols`` into (name, value) pairs, values as text."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias("value")) for c in cols])).alias("p")
    ).select("p.*")


def value_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, nb) for every non-NULL value of every column."""
    cols = list(cols if cols is not None else df.columns)
    pairs = _as_text_columns(df, cols).where(F.col("value").isNotNull())
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("nb"))


def facet_counts(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """(feature, value, target, nb): target counts within each value of each feature."""
    pairs = df.select(F.col(target).alias(target), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features])).alias("p"))
    return (pairs.select("p.feature", "p.value", target)
            .groupBy("feature", "value", target).agg(F.count(F.lit(1)).alias("nb")))


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: its SQL type, non-NULL count and the table's row count, from one aggregation."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_c{i}").alias("non_null")) for i, f in enumerate(fields)])
    return agg.select(F.explode(rows).alias("r"), F.col("_n").alias("nb_rows")) \
        .select("r.column_name", "r.data_type", "r.non_null", "nb_rows")


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a sort of the whole table)."""
    return df.orderBy(*order_by).limit(n)
