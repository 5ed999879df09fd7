"""Turning accepted applications into members, with unique member ids and emails.

Candidates have an order, and an earlier one takes an id or an email before a
later one. A candidate that is the first of all open ones for both its id and its
email can only win, so all such candidates win together; those they block are
refused, and the rest go to the next round. Each round needs aggregates that
merge map-side, so repeated applications of one person are never gathered in one
task. Chains of candidates that block one another in turn are short, and so are the rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ("run_label", "landed_at", "email", "membership_id", "mobile_no", "first_name", "date_of_birth", "last_name")
MEMBER_COLUMNS = ("id", "first_name", "last_name", "email", "mobile", "date_of_birth", "approved", "etl_time")
LONGEST_NAME = 100

NO_ID = "no membership id"
LONG_NAME = "name too long"
ID_TAKEN = "membership id in use"
EMAIL_TAKEN = "email in use"

Save = Callable[[DataFrame, str], DataFrame]


def _settled(candidates: DataFrame, ids: DataFrame, emails: DataFrame) -> DataFrame:
    """Candidates with the reason of their refusal, given who owns ids and emails.

    ``ids`` (membership_id, id_owner) and ``emails`` (email, email_owner) name each owner by its row;
    the owner itself is marked as ``won``.
    """
    joined = candidates.join(ids, "membership_id", "left").join(emails, "email", "left")
    won = F.coalesce(F.col("id_owner") == F.col("row"), F.lit(False))
    reason = F.when(won, None).when(F.col("id_owner").isNotNull(), ID_TAKEN) \
        .when(F.col("email_owner").isNotNull(), EMAIL_TAKEN)
    return joined.select(*candidates.columns, won.alias("won"), reason.alias("reason"))


def _first(key: str, candidates: DataFrame) -> DataFrame:
    order = F.struct(*ORDER, "row")
    return candidates.groupBy(key).agg(F.min(order).alias("first")).select("first.*")


def onboard(accepted: DataFrame, members: DataFrame, save: Save) -> tuple[DataFrame, DataFrame]:
    """Winning and refused candidates; the refused ones carry a ``reason``.

    ``accepted`` has the columns of ``ORDER``; further columns pass through. ``save(df, name)`` stores a
    DataFrame and returns the stored copy, so that every round starts from a table. A candidate is refused
    without a membership id, with a first or last name of over ``LONGEST_NAME`` characters, or when its
    id or email belongs to a member or an earlier winner. Refused candidates block nobody.
    """
    candidates = save(accepted.withColumn("row", F.monotonically_increasing_id()), "candidates")
    too_long = F.greatest(F.length("first_name"), F.length("last_name")) > LONGEST_NAME
    unfit = F.when(F.col("membership_id").isNull(), NO_ID).when(too_long, LONG_NAME)
    checked = candidates.withColumn("unfit", unfit)
    columns = candidates.columns

    stored = F.lit(-1).cast("long")
    settled = save(_settled(
        checked.where("unfit is null").select(columns),
        members.select(F.col("id").alias("membership_id"), stored.alias("id_owner")).distinct(),
        members.select("email", stored.alias("email_owner")).distinct()), "round-0")
    refused = checked.where("unfit is not null").select(*columns, F.col("unfit").alias("reason"))
    winners = settled.where("won").select(columns)
    turn = 0
    while True:
        refused = refused.unionByName(settled.where("reason is not null").select(*columns, "reason"))
        waiting = settled.where("not won and reason is null").select(columns)
        if waiting.isEmpty():
            return winners, refused
        turn += 1
        first = save(_first("membership_id", waiting).select("row", "membership_id", "email")
                     .join(_first("email", waiting).select("row"), "row"), f"winners-{turn}")
        settled = save(_settled(waiting, first.select("membership_id", F.col("row").alias("id_owner")),
                                first.select("email", F.col("row").alias("email_owner"))), f"round-{turn}")
        winners = winners.unionByName(settled.where("won").select(columns))


def _midnight(date: str) -> Column:
    """The instant at which a date begins in UTC."""
    return F.timestamp_micros(F.unix_date(date) * F.lit(86_400_000_000))


def as_members(winners: DataFrame) -> DataFrame:
    """The new members: ``MEMBER_COLUMNS`` and the time at which their application landed."""
    return winners.select(
        F.col("membership_id").alias("id"), "first_name", "last_name", "email", F.col("mobile_no").cast("int").alias("mobile"),
        _midnight("birth_date").alias("date_of_birth"), F.lit(True).alias("approved"), F.col("run_label").alias("etl_time"),
        "landed_at")


def with_new_members(members: DataFrame, new: DataFrame) -> DataFrame:
    """All members, the new ones created when their application landed."""
    created = new.withColumn("created_at", F.col("landed_at")).withColumn("updated_at", F.col("landed_at"))
    return members.unionByName(created.select(members.columns))
