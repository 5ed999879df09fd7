import pytest

from shoreline.plans import sales as Q
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (Q.member_spending, Q.MEMBER_SPENDING_SQL),
    (Q.item_order_counts, Q.ITEM_ORDER_COUNTS_SQL),
    (Q.orders_with_lines, Q.ORDERS_WITH_LINES_SQL),
    (Q.orders_of_members, Q.ORDERS_OF_MEMBERS_SQL),
    (Q.order_shipping_totals, Q.ORDER_SHIPPING_TOTALS_SQL),
    (Q.sales_by_member_status, Q.SALES_BY_MEMBER_STATUS_SQL),
    (Q.items_bought_together, Q.ITEMS_BOUGHT_TOGETHER_SQL),
    (Q.catalog_items_last_ordered, Q.CATALOG_ITEMS_LAST_ORDERED_SQL),
    (Q.monthly_manufacturer_sales, Q.MONTHLY_MANUFACTURER_SALES_SQL),
    (Q.build_sales_facts, Q.SALES_FACTS_SQL),
    (Q.member_order_retention, Q.MEMBER_ORDER_RETENTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


@pytest.mark.parametrize("query,sql", [(Q.top_spending_members, Q.TOP_SPENDING_MEMBERS_SQL),
                                       (Q.top_frequent_items, Q.TOP_FREQUENT_ITEMS_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_top_k_rows_in_order(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    s_cols, s_rows = spark_rows(query(spark, tables))
    d_cols, d_rows = duckdb_rows(sql, tables)
    assert s_cols == d_cols
    assert [tuple(r) for r in s_rows] == [tuple(r) for r in d_rows]


def test_approx_counts_within_bounds(spark, sf001):
    exact = {r[0]: r[1] for r in Q.item_order_counts(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in Q.approx_item_order_counts(spark, sf001).collect()}
    assert set(exact) == set(approx)
    big = []
    for item, n in exact.items():
        est = approx[item]
        if n >= 1000:
            big.append(abs(est - n) / n)
            assert abs(est - n) / n <= 0.05
        else:
            assert abs(est - n) <= max(0.05 * n, 10)
    if big:
        assert sum(big) / len(big) <= 0.02
