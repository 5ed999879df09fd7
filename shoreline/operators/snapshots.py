"""New snapshots of business tables: order completions, catalog changes, member
upserts, masking for analysts, and upload metadata with retention.

Each job returns a new DataFrame; writers put it in a new location and never
overwrite the table being read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def normalized(c) -> Column:
    """Text stripped of outer spaces and lower-cased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


# ---------------------------------------------------------------- orders

def completion_times(updates: DataFrame, status: str = "completed") -> DataFrame:
    """Latest ``updated_at`` per order among updates reporting ``status``.

    Redelivered updates and arrival order change nothing: this is a max.
    """
    return (updates.where(normalized("new_status") == status)
            .groupBy("order_id").agg(F.max("updated_at").alias("completed_at")))


def late_completion_updates(updates: DataFrame, status: str = "completed") -> DataFrame:
    """Counted updates that arrived after a later-dated one of the same order had already arrived.

    Such an update must not move the order's ``updated_at`` back; listing
    them shows how often teams deliver out of order. Redelivered copies
    (same ``update_id``) count once. The window is per order, which holds
    only that order's few updates.
    """
    counted = (updates.where(normalized("new_status") == status)
               .select("update_id", "order_id", "updated_at", "received_at", "team").dropDuplicates(["update_id"]))
    earlier = Window.partitionBy("order_id").orderBy("received_at", "update_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    seen = counted.withColumn("latest_applied", F.max("updated_at").over(earlier))
    return seen.where(F.col("updated_at") < F.col("latest_applied")).select(
        "update_id", "order_id", "team", "updated_at", "received_at", "latest_applied")


def complete_orders(orders: DataFrame, completions: DataFrame) -> DataFrame:
    """Orders with a reported completion become ``completed`` at the latest reported time.

    ``completions`` holds ``order_id`` and ``completed_at`` (possibly several
    rows per order, as from an append-only log); unknown orders are ignored.
    """
    latest = completions.groupBy("order_id").agg(F.max("completed_at").alias("completed_at"))
    joined = orders.join(latest, orders["id"] == latest["order_id"], "left")
    done = F.col("completed_at").isNotNull()
    return joined.select(
        orders["id"], orders["member_id"], orders["created_at"],
        F.when(done, F.col("completed_at")).otherwise(orders["updated_at"]).alias("updated_at"),
        F.when(done, F.lit("completed")).otherwise(orders["status"]).alias("status"),
    )


# ---------------------------------------------------------------- catalog

def apply_catalog_changes(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay additions and removals per item, in (changed_at, change_id) order.

    After any change the item is present exactly when that change was an
    add, so only the last change decides presence. A present item's values
    are the first add after its last remove; with no remove, the catalog row
    if it was there, else its first add. This needs only aggregates per
    item, so no change history is ever gathered in one place. Repeated
    change rows apply once by construction (a second identical add or
    remove has no effect).
    """
    action = normalized("action")
    ev = (changes.where(action.isin("add", "remove"))
          .select("item_id", (action == "add").alias("is_add"),
                  F.struct("changed_at", "change_id").alias("k"),
                  "item_name", "manufacture_name", "cost", "weight_kg", "changed_at"))
    last = ev.groupBy("item_id").agg(
        F.max(F.struct("k", "is_add")).alias("last"),
        F.max(F.when(~F.col("is_add"), F.col("k"))).alias("last_remove"))
    adds = (ev.where("is_add").join(last.select("item_id", "last_remove"), "item_id")
            .where(F.col("last_remove").isNull() | (F.col("k") > F.col("last_remove")))
            .groupBy("item_id")
            .agg(F.min(F.struct("k", "item_name", "manufacture_name", "cost", "weight_kg",
                                "changed_at")).alias("a")))
    state = last.join(adds, "item_id", "left").select(
        "item_id", F.col("last.is_add").alias("present"), "last_remove", "a")
    j = items.join(state, items["id"] == state["item_id"], "full_outer")
    in_catalog = items["id"].isNotNull()
    evented = state["item_id"].isNotNull()
    keep_original = in_catalog & (~evented | (F.col("present") & F.col("last_remove").isNull()))
    take_add = evented & F.col("present") & ~keep_original
    picked = j.where(keep_original | take_add)
    orig = keep_original
    return picked.select(
        F.when(orig, items["id"]).otherwise(state["item_id"]).alias("id"),
        F.when(orig, items["item_name"]).otherwise(F.col("a.item_name")).alias("item_name"),
        F.when(orig, items["manufacture_name"]).otherwise(F.col("a.manufacture_name")).alias("manufacture_name"),
        F.when(orig, items["cost"]).otherwise(F.coalesce(F.col("a.cost"), F.lit(0).cast("decimal(18,2)")))
         .cast("decimal(18,2)").alias("cost"),
        F.when(orig, items["weight_kg"]).otherwise(F.coalesce(F.col("a.weight_kg"), F.lit(0).cast("decimal(18,3)")))
         .cast("decimal(18,3)").alias("weight_kg"),
        F.when(orig, items["created_at"]).otherwise(F.col("a.changed_at")).alias("created_at"),
        F.when(orig, items["updated_at"]).otherwise(F.col("a.changed_at")).alias("updated_at"),
    )


def lines_orphaned_by_removal(items: DataFrame, new_items: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct order lines whose item was in the catalog before and is gone after."""
    removed = items.select("id").join(new_items.select("id"), "id", "left_anti") \
        .select(F.col("id").alias("item_id"))
    lines = order_lines.select(F.col("id").alias("line_id"), "item_id", "order_id") \
        .join(removed, "item_id", "left_semi")
    return lines.dropDuplicates(["line_id"]).select("line_id", "item_id", "order_id")


# ---------------------------------------------------------------- members

def latest_member_records(members: DataFrame) -> DataFrame:
    """One current row per member id: newest ``updated_at``, then approved true > false > NULL.

    A max over a struct led by the ordering keys, merged map-side, so a
    member exported many times is reduced before the shuffle.
    """
    rank = F.when(F.col("approved"), 2).when(~F.col("approved"), 1).otherwise(0)
    cols = [c for c in members.columns if c != "id"]
    best = members.groupBy("id").agg(
        F.max(F.struct(F.col("updated_at").alias("_u"), rank.alias("_r"), *cols)).alias("s"))
    return best.select("id", *[F.col(f"s.{c}").alias(c) for c in cols])


def member_key(member_id: str, salt: str) -> Column:
    """The pseudonymous key that stands for a member in analysts' data."""
    return F.sha2(F.concat(F.lit(salt), F.col(member_id)), 256)


def mask_member_data(members: DataFrame, salt: str = "analytics") -> DataFrame:
    """Analyst-safe members: salted SHA-256 key, email domain, birth year, status and audit times."""
    email = F.col("email")
    return members.select(
        member_key("id", salt).alias("member_key"),
        F.when(email.contains("@"), F.lower(F.substring_index(email, "@", -1))).alias("email_domain"),
        F.year(utc_date("date_of_birth")).alias("birth_year"),
        "approved", "created_at", "updated_at",
    )


# ---------------------------------------------------------------- uploads

def upload_metadata(uploads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Queryable metadata per upload row: size, SHA-256 and UTC upload date (plus ``keep``)."""
    return uploads.select(
        "upload_id", "channel", "object_key", "content_type",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"),
        "uploaded_at", "landed_at", utc_date("uploaded_at").alias("upload_date"), *keep,
    )


def distinct_uploads(uploads: DataFrame, *cols: str) -> DataFrame:
    """One row per upload id (rows sharing an id are redelivered copies)."""
    keep = ["upload_id", *[c for c in cols if c != "upload_id"]]
    return uploads.select(*keep).dropDuplicates(["upload_id"])


def with_places(uploads: DataFrame) -> DataFrame:
    """Upload rows with their file and their position in it."""
    return uploads.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def first_copies(batch: DataFrame) -> DataFrame:
    """Where the first copy of every upload lies: (upload_id, _file, _row, upload_date)."""
    place = F.struct("_file", "_row", utc_date("uploaded_at").alias("upload_date"))
    return batch.groupBy("upload_id").agg(F.min(place).alias("p")).select("upload_id", "p.*")


def at_places(batch: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``batch`` at the given places, content included.

    A list of places that Spark measures as small is broadcast, so no content moves; a larger one is joined
    by a shuffle.
    """
    return batch.join(places.select("_file", "_row"), ["_file", "_row"], "left_semi")


def retention_cutoff(as_of: dt.datetime | str, days: int) -> Column:
    """Uploads that landed after this instant are kept."""
    return utc_instant(as_of) - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))


def retention_actions(uploads: DataFrame, as_of: dt.datetime | str = "2024-03-22T00:00:00",
                      days: int = 7) -> DataFrame:
    """``keep`` when an upload landed after ``as_of - days``, else ``purge``."""
    cutoff = retention_cutoff(as_of, days)
    u = distinct_uploads(uploads, "object_key", "landed_at", "uploaded_at")
    return u.select(
        "upload_id", "object_key", "landed_at", utc_date("uploaded_at").alias("upload_date"),
        F.when(F.col("landed_at") > cutoff, F.lit("keep")).otherwise(F.lit("purge")).alias("action"),
    )


def upload_daily_volume(uploads: DataFrame) -> DataFrame:
    """Per UTC upload day and channel: distinct uploads, their bytes and distinct uploaders."""
    u = uploads.select("upload_id", "channel", "uploaded_at", "uploader_ref",
                       F.octet_length("content").cast("long").alias("size_bytes"))
    u = u.dropDuplicates(["upload_id"])
    return (u.groupBy(utc_date("uploaded_at").alias("upload_date"), "channel")
            .agg(F.count(F.lit(1)).alias("nb_uploads"),
                 F.sum("size_bytes").cast("long").alias("total_bytes"),
                 F.count_distinct("uploader_ref").alias("nb_uploaders")))


def duplicate_content(uploads: DataFrame) -> DataFrame:
    """Contents stored under several upload ids, with the bytes their extra copies take.

    Contents count as equal when their SHA-256 and size are. Digests are computed at the scan, so
    no image is shuffled.
    """
    stored = upload_metadata(uploads).select("upload_id", "sha256", "size_bytes", "uploaded_at").dropDuplicates(["upload_id"])
    first = F.min(F.struct("uploaded_at", "upload_id"))["upload_id"]
    return stored.groupBy("sha256", "size_bytes") \
        .agg(F.count(F.lit(1)).alias("nb_uploads"), first.alias("first_upload_id")).where("nb_uploads > 1") \
        .select("sha256", "size_bytes", "nb_uploads", "first_upload_id",
                (F.col("size_bytes") * (F.col("nb_uploads") - 1)).alias("extra_bytes"))
