import pytest

from shoreline.operators import activity, history
from shoreline.plans import snapshots as S
from shoreline.plans import uploads as U
from tests.helpers import assert_same_rows

CASES = [
    (S.sales_with_catalog_when_ordered, S.SALES_WITH_CATALOG_SQL),
    (S.order_status_history, S.ORDER_STATUS_HISTORY_SQL),
    (U.upload_sessions, U.UPLOAD_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


def test_items_removed_and_added_again(spark):
    items = spark.sql("select 'a' as id, 'old' as item_name, 'm' as manufacture_name, 5.00BD as cost, 1.000BD as weight_kg")
    changes = spark.sql("""select * from values
        (1, 'add', 'a', 'ignored', timestamp'2023-01-01'), (2, ' Remove', 'a', null, timestamp'2023-02-01'),
        (2, ' Remove', 'a', null, timestamp'2023-02-01'), (3, 'remove', 'a', null, timestamp'2023-02-02'),
        (4, 'ADD', 'a', 'new', timestamp'2023-03-01'), (5, 'remove', 'b', null, timestamp'2023-01-01'),
        (6, 'add', 'b', 'b1', timestamp'2023-05-01'), (7, 'remove', 'b', null, timestamp'2023-05-01'), (8, 'move', 'a', null, timestamp'2023-03-02')
        as t(change_id, action, item_id, item_name, changed_at)""").selectExpr(
            "cast(change_id as long) as change_id", "action", "item_id", "item_name", "'m' as manufacture_name", "cast(null as decimal(18,2)) as cost",
            "cast(2 as decimal(18,3)) as weight_kg", "changed_at")
    periods = history.catalog_history(items, changes)
    found = sorted((r.item_id, r.item_name, str(r.valid_from)[:10], str(r.valid_to)[:10]) for r in periods.collect())
    assert found == [("a", "new", "2023-03-01", "None"), ("a", "old", "None", "2023-02-01"), ("b", "b1", "2023-05-01", "2023-05-01")]


def test_sessions_across_midnight_and_at_the_gap(spark):
    times = ["2024-03-01 23:30:00", "2024-03-02 00:10:00", "2024-03-02 01:10:00", "2024-03-02 02:09:59.999999", "2024-03-02 02:09:59.999999"]
    uploads = spark.createDataFrame([(k, "u", t, b"ab") for k, t in enumerate(times)], "upload_id long, uploader_ref string, t string, content binary") \
        .selectExpr("upload_id", "uploader_ref", "cast(t as timestamp) as uploaded_at", "content")
    found = activity.upload_sessions(uploads.union(uploads)).orderBy("started_at").collect()
    assert [(str(r.started_at), r.nb_uploads, r.total_bytes) for r in found] == [("2024-03-01 23:30:00", 2, 4), ("2024-03-02 01:10:00", 3, 6)]
