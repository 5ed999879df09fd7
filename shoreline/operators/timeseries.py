"""Cumulative case series: latest figure per day, ordering, differences and back-filling.

A series is keyed by the request's (country, status); many series run at
once, each window partitioned by the series key, so a series is sorted on
one task (a series holds one row per day) and series spread over the
cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEYS = ("country", "status")


def latest_daily_records(records: DataFrame) -> DataFrame:
    """Per series and day, the record of the latest fetch (ties: larger response id).

    ``records`` is ``flatten_case_responses`` output. Revised figures from a
    later fetch replace earlier ones; the winner's ``cases`` may be NULL.
    """
    win = F.max(F.struct("fetched_at", "response_id", "cases")).alias("w")
    days = (records.where(F.col("date").isNotNull())
            .groupBy(F.col("series_country").alias("country"), F.col("series_status").alias("status"), "date")
            .agg(win))
    return days.select("country", "status", "date", F.col("w.cases").alias("cases"))


def select_series_range(days: DataFrame, status: str | None = "confirmed",
                        start: dt.date | str | None = None, end: dt.date | str | None = None,
                        country: str | None = None, last_days: int = 30) -> DataFrame:
    """Days of one status between two dates, both inclusive; optionally one country.

    Without ``start`` the range is the ``last_days`` days up to ``end``
    (or today), as the dashboard defaults.
    """
    end_c = F.lit(dt.date.fromisoformat(end) if isinstance(end, str) else end) if end else F.current_date()
    start_c = (F.lit(dt.date.fromisoformat(start) if isinstance(start, str) else start) if start
               else F.date_sub(end_c, last_days))
    cond = F.col("date").between(start_c, end_c)
    if status is not None:
        cond = cond & (F.col("status") == status)
    if country is not None:
        cond = cond & (F.col("country") == country)
    return days.where(cond)


def _series_window(keys: Sequence[str], ts: str, descending: bool = False) -> Window:
    order = F.col(ts).desc() if descending else F.col(ts).asc()
    return Window.partitionBy(*keys).orderBy(order)


def order_series(days: DataFrame, ts: str = "date", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Adds ``seq``, the 1-based position of each day in its series."""
    return days.withColumn("seq", F.row_number().over(_series_window(keys, ts)))


def series_diff(days: DataFrame, value: str = "cases", ts: str = "date",
                keys: Sequence[str] = SERIES_KEYS, out: str = "diff") -> DataFrame:
    """Adds ``value`` minus the previous present day's value, as a double."""
    prev = F.lag(value).over(_series_window(keys, ts))
    return days.withColumn(out, (F.col(value) - prev).cast("double"))


def next_known(c: Column | str, ts: str = "date", keys: Sequence[str] = SERIES_KEYS) -> Column:
    """The value itself, else the nearest later non-NULL value of the series.

    A running frame over descending time, which costs O(1) per row (a frame
    running to the end of the partition would be recomputed for every row).
    """
    c = F.col(c) if isinstance(c, str) else c
    w = _series_window(keys, ts, descending=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(c, ignorenulls=True).over(w)


def series_backfill(days: DataFrame, value: str = "cases", ts: str = "date",
                    keys: Sequence[str] = SERIES_KEYS, out: str = "cases_filled") -> DataFrame:
    return days.withColumn(out, next_known(value, ts, keys))


def daily_new_cases(days: DataFrame, ts: str = "date", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """New cases per day: the difference, back-filled from the next known difference.

    The first day therefore takes the second day's change; a one-day series
    stays NULL; gaps stay and negative changes are kept.
    """
    with_diff = series_diff(days, "cases", ts, keys, out="_d")
    return (with_diff.withColumn("new_cases", next_known("_d", ts, keys))
            .select(*keys, ts, "cases", "new_cases"))


def series_gaps(days: DataFrame, ts: str = "date", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Days missing between consecutive present days of each series, one row per missing day.

    Each present day looks back at the previous one; the gap between them
    is expanded with ``sequence``, so the output grows with the missing days
    only, never with pairs of rows.
    """
    prev = F.lag(ts).over(_series_window(keys, ts))
    with_prev = days.select(*keys, ts, prev.alias("_prev")).where(F.datediff(F.col(ts), F.col("_prev")) > 1)
    missing = F.sequence(F.date_add("_prev", 1), F.date_sub(F.col(ts), 1))
    return with_prev.select(*keys, F.explode(missing).alias("missing_date"))


def _median(values: Column) -> Column:
    """Median of an array without nulls; the mean of the middle two if their number is even."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_days(daily: DataFrame, days_before: int = 28, least_days: int = 14, times: float = 8.0,
                 keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Days whose ``new_cases`` jump out of line with the calendar days before them: (keys, date, new_cases, expected, spread).

    ``expected`` is the median of the background and ``spread`` the median distance from it. A day is unusual if it
    differs by more than ``times`` the spread (1 at least) and the background has ``least_days`` values. Missing
    days do not stretch the background.
    """
    before = Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-days_before, -1)
    known = daily.where("new_cases is not null").withColumn("_background", F.collect_list("new_cases").over(before)) \
        .where(F.size("_background") >= least_days).withColumn("expected", _median(F.col("_background")))
    return known.withColumn("spread", _median(F.transform("_background", lambda x: F.abs(x - F.col("expected"))))) \
        .where(F.abs(F.col("new_cases") - F.col("expected")) > times * F.greatest("spread", F.lit(1.0))) \
        .select(*keys, "date", "new_cases", "expected", "spread")
