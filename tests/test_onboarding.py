"""New members from accepted applications, against taking candidates one at a time."""

import datetime as dt
import os

import pytest

from shoreline.operators import onboarding as O
from shoreline.plans import applications as Q
from shoreline.plans.snapshots import write_snapshot

SCHEMA = ("run_label string, landed_at timestamp, email string, membership_id string, mobile_no int, "
          "first_name string, date_of_birth string, last_name string")


def one_at_a_time(candidates, ids, emails):
    ids, emails, won = set(ids), set(emails), []
    for row in sorted(candidates, key=lambda r: tuple((v is not None, v) for v in r)):
        email, key, first, last = row[2], row[3], row[5], row[7]
        if key is None or len(first or "") > 100 or len(last or "") > 100 or key in ids or email in emails:
            continue
        ids.add(key)
        emails.add(email)
        won.append((key, email))
    return sorted(won)


def test_candidates_win_in_order(spark, scratch):
    # Made-up applicants: chains of shared ids and emails, copies, a missing id and a long name.
    noon = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    pairs = [("A", "x"), ("A", "y"), ("B", "y"), ("B", "z"), ("C", "z"), ("C", "z"), (None, "q"), ("M", "p"), ("P", "m"),
             ("a", "X"), ("D", "q")]
    rows = [(f"R{i:02}", noon, email, key, 1, "F", "19900101", "L") for i, (key, email) in enumerate(pairs)]
    rows += [("R00", noon, "long", "E", 1, "F" * 101, "19900101", "L"), ("R99", noon, "long", "E", 1, "F", "19900101", "L"),
             ("R99", noon, "long", "E", 1, "F", "19900101", "L")]
    members = spark.createDataFrame([("M", "m"), ("M", "m2")], "id string, email string")
    won, refused = O.onboard(spark.createDataFrame(rows, SCHEMA), members,
                             lambda df, name: write_snapshot(spark, df, name, scratch))
    assert sorted((r.membership_id, r.email) for r in won.collect()) == one_at_a_time(rows, ["M"], ["m", "m2"])
    reasons = {(r.run_label, r.email): r.reason for r in refused.collect()}
    assert reasons["R01", "y"] == O.ID_TAKEN and reasons["R03", "z"] == O.ID_TAKEN
    assert reasons["R06", "q"] == O.NO_ID and reasons["R00", "long"] == O.LONG_NAME
    assert reasons["R08", "m"] == O.EMAIL_TAKEN
    assert won.count() + refused.count() == len(rows)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_whole_table(spark, request, scratch, which):
    tables = request.getfixturevalue(which)
    new = Q.onboard_accepted_applicants(spark, tables, scratch)
    rows = Q.A.decide_applications(spark.read.parquet(os.path.join(tables, "applications.parquet")),
                                   keep=("run_label", "landed_at")).where("is_succeed").select(*O.ORDER).collect()
    members = spark.read.parquet(os.path.join(tables, "members.parquet"))
    known = members.select("id", "email").collect()
    expected = one_at_a_time(rows, [r.id for r in known], [r.email for r in known])
    assert sorted((r.id, r.email) for r in new.collect()) == expected
    assert spark.read.parquet(os.path.join(scratch, "members")).count() == members.count() + len(expected)
    assert spark.read.parquet(os.path.join(scratch, "refused_applications")).count() == len(rows) - len(expected)
