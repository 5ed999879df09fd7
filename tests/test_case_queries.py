import pytest

from shoreline.plans import cases as Q
from tests.helpers import assert_same_rows

CASES = [
    (Q.flatten_case_responses, Q.FLAT_CASE_RECORDS_SQL),
    (Q.failed_case_requests, Q.FAILED_CASE_REQUESTS_SQL),
    (Q.select_case_range, Q.CASE_RANGE_SQL),
    (Q.order_case_series, Q.ORDERED_CASE_SERIES_SQL),
    (Q.case_series_diff, Q.CASE_SERIES_DIFF_SQL),
    (Q.case_series_backfill, Q.CASE_SERIES_BACKFILL_SQL),
    (Q.daily_new_cases, Q.DAILY_NEW_CASES_SQL),
    (Q.unusual_case_days, Q.UNUSUAL_CASE_DAYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_series_gaps_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(Q.case_series_gaps(spark, tables), Q.CASE_SERIES_GAPS_SQL, tables)


def test_range_defaults_to_last_30_days_and_filters_country(spark):
    import datetime as dt

    from shoreline.operators import timeseries as TS
    rows = [("a", "confirmed", dt.date(2023, 5, d), d) for d in range(1, 32)] + \
           [("b", "confirmed", dt.date(2023, 5, 31), 7), ("a", "deaths", dt.date(2023, 5, 31), 1)]
    days = spark.createDataFrame(rows, "country string, status string, date date, cases long")
    last30 = TS.select_series_range(days, end=dt.date(2023, 5, 31))
    assert sorted({r["date"].day for r in last30.collect()}) == list(range(1, 32))
    assert last30.where("status = 'deaths'").count() == 0
    only_b = TS.select_series_range(days, start="2023-05-01", end="2023-05-31", country="b").collect()
    assert [(r["country"], r["cases"]) for r in only_b] == [("b", 7)]
    one_day = TS.select_series_range(days, start="2023-05-10", end="2023-05-10", country="a").collect()
    assert [r["cases"] for r in one_day] == [10]
