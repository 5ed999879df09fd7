"""Landed responses of the case-count web API.

Each landed row is one request (country, status, date range) with its HTTP
status and raw body: a JSON array of daily records for a success, an error
object or nothing otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One daily record of the API, as delivered. ``Cases`` is a cumulative count.
CASE_RECORD = T.StructType([
    T.StructField("Country", T.StringType()),
    T.StructField("CountryCode", T.StringType()),
    T.StructField("Province", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("CityCode", T.StringType()),
    T.StructField("Lat", T.StringType()),
    T.StructField("Lon", T.StringType()),
    T.StructField("Cases", T.LongType()),
    T.StructField("Status", T.StringType()),
    T.StructField("Date", T.StringType()),
])
CASE_BODY = T.ArrayType(CASE_RECORD)


def parsed_body(body: str = "body") -> Column:
    """The body as an array of records, NULL unless it is a well-formed JSON array."""
    text = F.col(body)
    is_array = text.rlike(r"^\s*\[")
    return F.when(is_array, F.from_json(text, CASE_BODY))


def usable(http_status: str = "http_status", body: str = "body") -> Column:
    return F.coalesce((F.col(http_status) == 200) & parsed_body(body).isNotNull(), F.lit(False))


def failed_case_requests(responses: DataFrame) -> DataFrame:
    """Requests that produced no usable records: non-200, empty body, or not a JSON array."""
    return responses.where(~usable()).select(
        "response_id", "country", "status", "requested_from", "requested_to", "http_status", "fetched_at")


def flatten_case_responses(responses: DataFrame) -> DataFrame:
    """One flat row per daily record of every usable response.

    The request's own ``country`` and ``status`` are kept as ``series_country``
    and ``series_status`` beside the record's fields, since a series is keyed
    by the request.
    """
    ok = responses.where(F.col("http_status") == 200).select(  # exploding skips bodies that are not arrays
        "response_id", "fetched_at", F.col("country").alias("series_country"),
        F.col("status").alias("series_status"), F.explode(parsed_body()).alias("r"))
    return ok.select(
        "response_id", "fetched_at", "series_country", "series_status",
        F.col("r.Country").alias("country"), F.col("r.CountryCode").alias("country_code"),
        F.col("r.Status").alias("status"),
        F.try_to_date(F.substring("r.Date", 1, 10), "yyyy-MM-dd").alias("date"),
        F.col("r.Cases").alias("cases"),
    )
