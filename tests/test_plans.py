"""Physical plans of the table queries: no Python evaluation and no funnel into one partition."""

import os

import pytest

from shoreline.plans import applications, cases, constraints, sales, snapshots, uploads

QUERIES = [
    applications.decide_applications, applications.accepted_applications, applications.application_run_stats,
    applications.membership_id_collisions, applications.application_rejection_reasons,
    sales.member_spending, sales.item_order_counts, sales.approx_item_order_counts, sales.orders_with_lines,
    sales.orders_of_members, sales.order_shipping_totals, sales.sales_by_member_status,
    constraints.foreign_key_orphans, constraints.column_violations, constraints.duplicate_keys,
    snapshots.lines_orphaned_by_catalog_removal, snapshots.latest_member_records, snapshots.mask_member_data,
    snapshots.late_completion_updates,
    cases.daily_new_cases, cases.case_series_backfill, cases.case_series_gaps, cases.order_case_series,
    uploads.upload_daily_volume, uploads.upload_objects, uploads.upload_sessions, snapshots.order_status_history, cases.unusual_case_days,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_stays_native_and_partitioned(spark, query):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = plan_text(query(spark, tables))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("query", [sales.top_spending_members, sales.top_frequent_items])
def test_top_k_is_a_bounded_sort(spark, query):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert "TakeOrderedAndProject" in plan_text(query(spark, tables))


def test_scans_read_only_needed_columns(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = plan_text(sales.item_order_counts(spark, tables))
    assert "ReadSchema: struct<item_id:string,order_id:string>" in plan
