"""Constraint checks for the sales tables.

Parquet tables enforce no keys, NOT NULL or length limits, so each rule is
a job that scans a whole table and returns the rows that break it. Joins
against the catalog are left to Spark's size-based planning (the catalog
is small and is broadcast when its measured size allows; otherwise a
sort-merge join with adaptive skew splitting runs instead).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
WEIGHT = T.DecimalType(18, 3)

# Typed schemas of the four sales tables.
SALES_SCHEMAS = {
    "members": T.StructType([
        T.StructField("id", T.StringType(), False),
        T.StructField("first_name", T.StringType(), False),
        T.StructField("last_name", T.StringType(), False),
        T.StructField("email", T.StringType(), False),
        T.StructField("mobile", T.IntegerType(), False),
        T.StructField("date_of_birth", T.TimestampType(), False),
        T.StructField("approved", T.BooleanType(), True),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
    ]),
    "catalog_items": T.StructType([
        T.StructField("id", T.StringType(), False),
        T.StructField("item_name", T.StringType(), False),
        T.StructField("manufacture_name", T.StringType(), True),
        T.StructField("cost", MONEY, False),
        T.StructField("weight_kg", WEIGHT, True),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
    ]),
    "shop_orders": T.StructType([
        T.StructField("id", T.StringType(), False),
        T.StructField("member_id", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
        T.StructField("status", T.StringType(), True),
    ]),
    "order_lines": T.StructType([
        T.StructField("id", T.StringType(), False),
        T.StructField("item_id", T.StringType(), True),
        T.StructField("order_id", T.StringType(), True),
        T.StructField("total_items_price", MONEY, False),
        T.StructField("total_items_weight", WEIGHT, False),
    ]),
}

# Text length limits, in characters.
MAX_LENGTHS = {
    "members": {"first_name": 100, "last_name": 100},
    "catalog_items": {"item_name": 255, "manufacture_name": 255},
}

# Unique keys: (table, column).
UNIQUE_KEYS = (
    ("members", "id"), ("members", "email"), ("catalog_items", "id"),
    ("shop_orders", "id"), ("order_lines", "id"),
)

# Foreign keys: (name, child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("shop_orders.member_id", "shop_orders", "member_id", "members", "id"),
    ("order_lines.order_id", "order_lines", "order_id", "shop_orders", "id"),
    ("order_lines.item_id", "order_lines", "item_id", "catalog_items", "id"),
)

# Column defaults, applied only when a column is missing from the input.
DEFAULTS = {
    "members": {"approved": True},
    "catalog_items": {"cost": 0, "weight_kg": 0},
}
AUDIT_COLUMNS = ("created_at", "updated_at")


def not_null_columns(table: str) -> list[str]:
    return [f.name for f in SALES_SCHEMAS[table].fields if not f.nullable]


def conform_table(df: DataFrame, table: str, malformed: str | None = None) -> DataFrame:
    """Cast and order columns into a sales schema; missing columns become NULL.

    A value that its type cannot hold becomes NULL; ``malformed`` names a
    column that then lists the columns where this happened.
    """
    schema = SALES_SCHEMAS[table]
    present = set(df.columns)
    cols = [(F.col(f.name) if f.name in present else F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in schema.fields]
    if malformed:
        lost = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name))
                for f in schema.fields if f.name in present]
        cols.append(F.array_compact(F.array(*lost)).alias(malformed))
    return df.select(*cols)


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add the table's default for each column the input omits.

    A default applies only to an omitted column, never to a NULL value.
    Audit timestamps default to the time of the load.
    """
    types = {f.name: f.dataType for f in SALES_SCHEMAS[table].fields}
    defaults = {c: F.lit(v).cast(types[c]) for c, v in DEFAULTS.get(table, {}).items()}
    for c in AUDIT_COLUMNS:
        if c in SALES_SCHEMAS[table].fieldNames():
            defaults[c] = F.current_timestamp()
    missing = {c: e for c, e in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def assign_surrogate_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Give rows without a key a random UUID.

    ``uuid()`` is not deterministic, so the result must be written out
    before it is read twice.
    """
    if key in df.columns:
        return df.withColumn(key, F.coalesce(F.col(key), F.expr("uuid()")))
    return df.withColumn(key, F.expr("uuid()"))


def column_violations(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Distinct (table, row id, column, rule) for NOT NULL and length breaks."""
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule")))
              for c in not_null_columns(table)]
    checks += [F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.lit("max_length").alias("rule")))
               for c, n in MAX_LENGTHS.get(table, {}).items()]
    broken = df.select(F.col(key).cast("string").alias("row_id"),
                       F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return broken.select(F.lit(table).alias("table_name"), "row_id",
                         F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule")).distinct()


def duplicate_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` carried by more than one row."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
                    F.col(column).cast("string").alias("key_value"), F.col("count").alias("nb_rows")))


def orphan_rows(child: DataFrame, parent: DataFrame, fk: str, pk: str, name: str,
                row_key: str = "id") -> DataFrame:
    """Child rows whose non-NULL key matches no parent key; copies sharing ``row_key`` count once."""
    keys = child.select(F.col(row_key).alias("row_id"), F.col(fk).alias("missing_value")) \
        .where(F.col("missing_value").isNotNull())
    parents = parent.select(F.col(pk).alias("missing_value"))
    return keys.join(parents, "missing_value", "left_anti") \
        .select(F.lit(name).alias("fk"), "row_id", "missing_value").distinct()


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
