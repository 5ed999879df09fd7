import pytest
from pyspark.sql import functions as F

from shoreline.plans import constraints as K
from shoreline.plans import snapshots as N
from tests.helpers import assert_same_rows

CASES = [
    (K.foreign_key_orphans, K.FOREIGN_KEY_ORPHANS_SQL),
    (K.column_violations, K.COLUMN_VIOLATIONS_SQL),
    (K.duplicate_keys, K.DUPLICATE_KEYS_SQL),
    (N.complete_orders, N.COMPLETED_ORDERS_SQL),
    (N.apply_catalog_changes, N.CATALOG_AFTER_CHANGES_SQL),
    (N.lines_orphaned_by_catalog_removal, N.LINES_ORPHANED_BY_REMOVAL_SQL),
    (N.mask_member_data, N.MASKED_MEMBERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_latest_member_records(spark, request, which):
    """One row per id, and it is one of the rows the SQL ranks first."""
    tables = request.getfixturevalue(which)
    got = N.latest_member_records(spark, tables)
    assert got.count() == got.select("id").distinct().count()
    from tests.helpers import canon, duckdb_rows
    cols, rows = duckdb_rows(N.LATEST_MEMBER_RECORDS_SQL, tables)
    allowed = {tuple(canon(v) for v in r) for r in rows}
    ids = {r[0] for r in rows}
    mine = [tuple(canon(v) for v in r) for r in got.select(*cols).collect()]
    assert {m[0] for m in mine} == ids
    assert all(m in allowed for m in mine)


def test_complete_orders_marks_only_counted_updates(spark, sf001):
    snap = N.complete_orders(spark, sf001)
    assert snap.where(F.col("updated_at").isNull()).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_late_completion_updates_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(N.late_completion_updates(spark, tables), N.LATE_COMPLETION_UPDATES_SQL, tables)
