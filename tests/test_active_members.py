import datetime as dt
import os

import pytest

from shoreline.plans import sales as Q
from tests.helpers import duckdb_rows


def spans(df):
    return {(r["first_month"], r["last_month"]): r["nb_members_estimate"] for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_estimates_are_close_to_exact_counts(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {(first, last): n for first, last, n in duckdb_rows(Q.ACTIVE_MEMBERS_BY_SPAN_SQL, tables)[1]}
    got = spans(Q.active_members_by_span(spark, tables))
    assert set(got) == set(exact)
    assert all(abs(got[s] - n) <= 0.05 * n for s, n in exact.items())


def test_a_new_month_is_added_without_the_older_orders(spark, scratch):
    def tables(name, orders):
        path = os.path.join(scratch, name)
        rows = [(f"{m}{month}", m, dt.datetime(2023, month, 9, tzinfo=dt.timezone.utc), "paid") for m, month in orders]
        spark.createDataFrame(rows, "id string, member_id string, created_at timestamp, status string").write.parquet(os.path.join(path, "shop_orders.parquet"))
        spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "id string").write.parquet(os.path.join(path, "members.parquet"))
        return path

    store, day = os.path.join(scratch, "store"), lambda month: dt.date(2023, month, 1)
    Q.active_members_by_span(spark, tables("before", [("a", 1), ("b", 1), ("a", 2), ("stranger", 2)]), store)
    # The orders of January are gone, and February has one more.
    got = spans(Q.active_members_by_span(spark, tables("after", [("a", 2), ("c", 2), ("b", 4)]), store))
    assert {s: round(n) for s, n in got.items()} == {(day(1), day(1)): 2, (day(1), day(2)): 3, (day(1), day(4)): 3, (day(2), day(2)): 2,
                                                     (day(2), day(4)): 3, (day(4), day(4)): 1}
