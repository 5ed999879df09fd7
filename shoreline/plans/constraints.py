"""Constraint checks of the four sales tables, and a checked load into typed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreline.operators import constraints as K
from shoreline.session import checkpoint_root, new_work_dir
from shoreline.sources.tables import read_table

SALES_TABLES = ("members", "catalog_items", "shop_orders", "order_lines")


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose non-NULL foreign key matches no parent row."""
    t = {n: read_table(spark, tables_dir, n) for n in SALES_TABLES}
    return K.union_all([K.orphan_rows(t[child], t[parent], fk, pk, name)
                        for name, child, fk, parent, pk in K.FOREIGN_KEYS])


def column_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking a NOT NULL rule or a text length limit."""
    return K.union_all([K.column_violations(read_table(spark, tables_dir, n), n) for n in SALES_TABLES])


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values carried by more than one row where the schema demands uniqueness."""
    return K.union_all([K.duplicate_keys(read_table(spark, tables_dir, t), t, c) for t, c in K.UNIQUE_KEYS])


def refusal_reasons(df: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Adds ``_reasons``, the rules a typed row of table ``name`` breaks (empty when it may be loaded).

    Of the rows that carry one unique key, the newest that breaks no other rule
    may be loaded (a member exported again keeps the latest record), and the others
    are refused as duplicates; foreign keys are checked against the already loaded
    parent tables in ``parents``.
    """
    reasons = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in K.not_null_columns(name)]
    reasons += [F.when(F.length(c) > n, F.lit(f"max_length:{c}")) for c, n in K.MAX_LENGTHS.get(name, {}).items()]
    if "_malformed" in df.columns:
        reasons += [F.when(F.array_contains("_malformed", f.name), F.lit(f"malformed:{f.name}"))
                    for f in K.SALES_SCHEMAS[name].fields]
    columns = K.SALES_SCHEMAS[name].fieldNames()
    newest = [F.desc_nulls_last("updated_at")] if "updated_at" in columns else []
    for table, c in K.UNIQUE_KEYS:
        if table == name:
            # Rows without a key never meet in one group.
            key = [F.col(c), F.when(F.col(c).isNull(), F.xxhash64(*columns))]
            order = Window.partitionBy(*key).orderBy(F.size(F.array_compact(F.array(*reasons))) > 0, *newest, F.xxhash64(*columns))
            df = df.withColumn(f"_copy_{c}", F.col(c).isNotNull() & (F.row_number().over(order) > 1))
            reasons.append(F.when(F.col(f"_copy_{c}"), F.lit(f"duplicate:{c}")))
    for fk_name, child, fk, parent, pk in K.FOREIGN_KEYS:
        if child == name:
            known = parents[parent].select(F.col(pk).alias(f"_pk_{fk}"), F.lit(True).alias(f"_has_{fk}"))
            df = df.join(known, df[fk] == known[f"_pk_{fk}"], "left").drop(f"_pk_{fk}")
            reasons.append(F.when(F.col(fk).isNotNull() & F.col(f"_has_{fk}").isNull(),
                                  F.lit(f"foreign_key:{fk_name}")))
    return df.withColumn("_reasons", F.array_compact(F.array(*reasons)))


def _load_report(spark: SparkSession, name: str, loaded_path: str, refused_path: str) -> DataFrame:
    """Rows loaded, and rows refused per reason, for one table."""
    loaded = spark.read.parquet(loaded_path).agg(F.count(F.lit(1)).alias("nb_rows")).select(
        F.lit(name).alias("table_name"), F.lit("loaded").alias("outcome"),
        F.lit(None).cast("string").alias("reason"), "nb_rows")
    refused = (spark.read.parquet(refused_path).select(F.explode("reasons").alias("reason"))
               .groupBy("reason").agg(F.count(F.lit(1)).alias("nb_rows"))
               .select(F.lit(name).alias("table_name"), F.lit("quarantined").alias("outcome"), "reason", "nb_rows"))
    return loaded.unionByName(refused)


def load_sales_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw exports into the typed sales tables, quarantining refused rows.

    Each table is conformed to its schema, given its defaults and a key
    where one is missing, and checked: a row is refused when it breaks a
    NOT NULL or length rule, holds a value that its column's type cannot,
    repeats the unique key of a newer row, or points to a missing parent. Tables load parents first, so foreign keys are checked
    against what was actually loaded. The checked rows are checkpointed to
    the shared checkpoint folder, so surrogate keys are drawn once and both
    outputs agree even if an executor is lost. Accepted rows go to
    ``<out>/<table>``, refused rows with their reasons to
    ``<out>/quarantine/<table>``. Returns one row per (table, outcome,
    reason) with its row count.
    """
    out_dir = out_dir or new_work_dir(spark, "sales-snapshot")
    checkpoint_root(spark)
    raw = {n: read_table(spark, tables_dir, n) for n in SALES_TABLES}
    raw["order_lines"] = raw["order_lines"].dropDuplicates()
    loaded: dict[str, DataFrame] = {}
    report = []
    for name in SALES_TABLES:
        typed = K.conform_table(K.apply_defaults(K.assign_surrogate_keys(raw[name]), name), name, "_malformed")
        checked = refusal_reasons(typed, name, loaded).checkpoint()
        table_cols = [f.name for f in K.SALES_SCHEMAS[name].fields]
        loaded_path = os.path.join(out_dir, name)
        refused_path = os.path.join(out_dir, "quarantine", name)
        checked.where(F.size("_reasons") == 0).select(*table_cols).write.mode("errorifexists").parquet(loaded_path)
        (checked.where(F.size("_reasons") > 0).select(*table_cols, F.col("_reasons").alias("reasons"))
         .write.mode("errorifexists").parquet(refused_path))
        loaded[name] = spark.read.parquet(loaded_path)
        report.append(_load_report(spark, name, loaded_path, refused_path))
    return K.union_all(report)


# ------------------------------------------------------------ check SQL

_NOT_NULL_RULES = [(t, c) for t in SALES_TABLES for c in K.not_null_columns(t)]
_LENGTH_RULES = [(t, c, n) for t, lim in K.MAX_LENGTHS.items() for c, n in lim.items()]

COLUMN_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, CAST(id AS VARCHAR) AS row_id, '{c}' AS column_name, 'not_null' AS rule "
     f"FROM {t} WHERE {c} IS NULL" for t, c in _NOT_NULL_RULES]
    + [f"SELECT '{t}', CAST(id AS VARCHAR), '{c}', 'max_length' FROM {t} WHERE length({c}) > {n}"
       for t, c, n in _LENGTH_RULES]) + "\n)"

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS key_column, CAST({c} AS VARCHAR) AS key_value, count(*) AS nb_rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for t, c in K.UNIQUE_KEYS)

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{name}' AS fk, id AS row_id, {fk} AS missing_value FROM {child} "
    f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"
    for name, child, fk, parent, pk in K.FOREIGN_KEYS)
