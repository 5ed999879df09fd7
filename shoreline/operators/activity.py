"""How members and uploaders come back: months after a first order, active members of any span, and sessions of uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.operators.snapshots import utc_date


def order_retention(orders: DataFrame) -> DataFrame:
    """Members still ordering in the months after their first order: (first_month, months_later, nb_members, nb_active).

    ``orders`` holds ``member_id`` and ``created_at``. Every month up to the latest with an order is listed, also without active members.
    """
    months = orders.select("member_id", F.trunc(utc_date("created_at"), "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("member_id"))
    active = months.withColumn("first_month", first) \
        .groupBy("first_month", F.months_between("month", "first_month").cast("int").alias("months_later")).agg(F.count("*").alias("nb_active"))
    # From here on there is one row for each pair of months.
    everyone = Window.partitionBy(F.lit(0))
    grid = active.withColumn("latest", F.max(F.add_months("first_month", F.col("months_later"))).over(everyone)).where("months_later = 0") \
        .select("first_month", F.col("nb_active").alias("nb_members"),
                F.explode(F.sequence(F.lit(0), F.months_between("latest", "first_month").cast("int"))).alias("months_later"))
    return grid.join(active, ["first_month", "months_later"], "left") \
        .select("first_month", "months_later", "nb_members", F.coalesce("nb_active", F.lit(0)).alias("nb_active"))


def month_summaries(orders: DataFrame, precision: int = 14) -> DataFrame:
    """One small sketch of each month's ordering members: (month, members).

    A sketch takes up to 2**precision bytes, and estimates from it are off by about 1%. Sketches merge, and adding a member twice
    changes nothing.
    """
    return orders.where("member_id IS NOT NULL AND created_at IS NOT NULL") \
        .groupBy(F.trunc(utc_date("created_at"), "month").alias("month")).agg(F.hll_sketch_agg("member_id", precision).alias("members"))


def active_by_span(summaries: DataFrame) -> DataFrame:
    """(first_month, last_month, nb_members_estimate) for every span between two months of the summaries.

    A month may have several summaries. The spans from one first month share their work: each adds one month to the one before.
    """
    months = summaries.groupBy("month").agg(F.hll_union_agg("members").alias("members"))
    earlier = F.collect_list("month").over(Window.partitionBy(F.lit(0)).orderBy("month"))
    firsts = months.select("month", earlier.alias("earlier")).select("month", F.explode("earlier").alias("first_month"))
    so_far = F.hll_union_agg("members").over(Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return firsts.join(months, "month").select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(so_far).cast("double").alias("nb_members_estimate"))


def _joined(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Spans of one key that lie less than the gap apart become one."""
    in_order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    numbered = spans.withColumn("starts", F.coalesce((pause >= gap_seconds * 1_000_000).cast("int"), F.lit(1))) \
        .withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy(*keys, "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("nb_uploads").alias("nb_uploads"),
        F.sum("total_bytes").alias("total_bytes")).drop("session")


def upload_sessions(uploads: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Sessions of each uploader: uploads that follow one another in less than the gap.

    Returns (uploader_ref, started_at, ended_at, nb_uploads, total_bytes). Sessions are formed inside
    each day first and then joined across days, so one busy uploader's uploads are spread over tasks.
    """
    single = uploads.select("upload_id", "uploader_ref", F.col("uploaded_at").alias("started_at"), F.octet_length("content").cast("long").alias("total_bytes")) \
        .dropDuplicates(["upload_id"]).select("uploader_ref", "started_at", F.col("started_at").alias("ended_at"), F.lit(1).cast("long").alias("nb_uploads"),
                                              "total_bytes", utc_date("started_at").alias("day"))
    return _joined(_joined(single, ["uploader_ref", "day"], gap_seconds), ["uploader_ref"], gap_seconds) \
        .select("uploader_ref", "started_at", "ended_at", "nb_uploads", "total_bytes")
