"""Case-count queries over landed API responses (``case_responses``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators import timeseries as TS
from shoreline.sources import case_api as API
from shoreline.sources.tables import read_table

DEFAULT_STATUS = "confirmed"
DASHBOARD_START = dt.date(2022, 1, 1)
DASHBOARD_END = dt.date(2023, 6, 30)
RANGE_START = dt.date(2023, 5, 1)
RANGE_END = dt.date(2023, 5, 31)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_responses")


def daily_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest figure per series and day across all usable responses."""
    return TS.latest_daily_records(API.flatten_case_responses(_responses(spark, tables_dir)))


def flatten_case_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per daily record of every usable response."""
    flat = API.flatten_case_responses(_responses(spark, tables_dir))
    return flat.select("response_id", "country", "country_code", "status", "date", "cases", "fetched_at")


def failed_case_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that produced no usable records, for refetching."""
    return API.failed_case_requests(_responses(spark, tables_dir))


def select_case_range(spark: SparkSession, tables_dir: str, status: str = DEFAULT_STATUS,
                      start: dt.date = RANGE_START, end: dt.date = RANGE_END,
                      country: str | None = None) -> DataFrame:
    """Days of one status in a date range (both ends inclusive), latest figures."""
    return TS.select_series_range(daily_records(spark, tables_dir), status, start, end, country)


def order_case_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' days numbered in date order."""
    return TS.order_series(daily_records(spark, tables_dir)).withColumn("seq", F.col("seq").cast("int"))


def case_series_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each cumulative series from its previous present day."""
    return TS.series_diff(daily_records(spark, tables_dir))


def case_series_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing counts filled from the next known count of the series."""
    return TS.series_backfill(daily_records(spark, tables_dir))


def case_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days missing inside each series (between its first and last present day), for refetching."""
    return TS.series_gaps(daily_records(spark, tables_dir))


def daily_new_cases(spark: SparkSession, tables_dir: str, status: str | None = DEFAULT_STATUS,
                    start: dt.date = DASHBOARD_START, end: dt.date = DASHBOARD_END) -> DataFrame:
    """Daily new cases of every country series, as the case dashboard shows them."""
    days = TS.select_series_range(daily_records(spark, tables_dir), status, start, end)
    return TS.daily_new_cases(days)


def unusual_case_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of any series whose new cases are out of line with the four weeks before, to check for errors."""
    return TS.unusual_days(daily_new_cases(spark, tables_dir, status=None))


# ------------------------------------------------------------ check SQL

_RECORD_TYPE = ("STRUCT(Country VARCHAR, CountryCode VARCHAR, Status VARCHAR, Cases BIGINT, \"Date\" VARCHAR)[]")

USABLE_RESPONSES_CTE = f"""usable AS (
  SELECT response_id, country AS series_country, status AS series_status, fetched_at,
         try_cast(json(body) AS {_RECORD_TYPE}) AS recs
  FROM case_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(json(body)) = 'ARRAY'),
flat AS (
  SELECT response_id, fetched_at, series_country, series_status, r.Country AS country,
         r.CountryCode AS country_code, r.Status AS status, CAST(left(r."Date", 10) AS DATE) AS date,
         r.Cases AS cases
  FROM (SELECT *, unnest(recs) AS r FROM usable)),
days AS (
  SELECT series_country AS country, series_status AS status, date, cases
  FROM flat WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_country, series_status, date
                             ORDER BY fetched_at DESC, response_id DESC, cases DESC NULLS LAST) = 1)"""

FLAT_CASE_RECORDS_SQL = f"""WITH {USABLE_RESPONSES_CTE}
SELECT response_id, country, country_code, status, date, cases, fetched_at FROM flat"""

FAILED_CASE_REQUESTS_SQL = """SELECT response_id, country, status, requested_from, requested_to, http_status, fetched_at
FROM case_responses
WHERE NOT coalesce(http_status = 200 AND body IS NOT NULL AND json_valid(body)
                   AND json_type(json(body)) = 'ARRAY', false)"""

CASE_RANGE_SQL = f"""WITH {USABLE_RESPONSES_CTE}
SELECT country, status, date, cases FROM days
WHERE status = 'confirmed' AND date BETWEEN DATE '2023-05-01' AND DATE '2023-05-31'"""

ORDERED_CASE_SERIES_SQL = f"""WITH {USABLE_RESPONSES_CTE}
SELECT country, status, date, cases,
       CAST(row_number() OVER (PARTITION BY country, status ORDER BY date) AS INTEGER) AS seq
FROM days"""

CASE_SERIES_DIFF_SQL = f"""WITH {USABLE_RESPONSES_CTE}
SELECT country, status, date, cases,
       CAST(cases - lag(cases) OVER (PARTITION BY country, status ORDER BY date) AS DOUBLE) AS diff
FROM days"""

CASE_SERIES_BACKFILL_SQL = f"""WITH {USABLE_RESPONSES_CTE}
SELECT country, status, date, cases,
       coalesce(cases, first_value(cases IGNORE NULLS) OVER (PARTITION BY country, status ORDER BY date
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS cases_filled
FROM days"""

DAILY_NEW_CASES_SQL = f"""WITH {USABLE_RESPONSES_CTE},
ranged AS (SELECT * FROM days WHERE status = 'confirmed'
           AND date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'),
d AS (SELECT *, CAST(cases - lag(cases) OVER (PARTITION BY country, status ORDER BY date) AS DOUBLE) AS d
      FROM ranged)
SELECT country, status, date, cases,
       coalesce(d, first_value(d IGNORE NULLS) OVER (PARTITION BY country, status ORDER BY date
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS new_cases
FROM d"""

CASE_SERIES_GAPS_SQL = f"""WITH {USABLE_RESPONSES_CTE},
bounds AS (SELECT country, status, min(date) AS lo, max(date) AS hi FROM days GROUP BY country, status),
calendar AS (SELECT country, status, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
             FROM bounds)
SELECT c.country, c.status, c.d AS missing_date FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM days x WHERE x.country = c.country AND x.status = c.status AND x.date = c.d)"""

UNUSUAL_CASE_DAYS_SQL = f"""WITH n AS ({DAILY_NEW_CASES_SQL.replace("status = 'confirmed'", "true")}),
k AS (SELECT * FROM n WHERE new_cases IS NOT NULL),
e AS (SELECT k.country, k.status, k.date, any_value(k.new_cases) AS new_cases, median(b.new_cases) AS expected, list(b.new_cases) AS background
      FROM k JOIN k b ON b.country = k.country AND b.status = k.status AND b.date BETWEEN k.date - 28 AND k.date - 1
      GROUP BY 1, 2, 3 HAVING count(*) >= 14),
s AS (SELECT country, status, date, new_cases, expected, list_median(list_transform(background, lambda x: abs(x - expected))) AS spread FROM e)
SELECT * FROM s WHERE abs(new_cases - expected) > 8 * greatest(spread, 1)"""
