"""Run folders and partitions as they really land: escaped names, other column orders and types, empty sides."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoreline.plans import application_runs as R
from shoreline.plans import constraints
from shoreline.sources import case_api, files
from shoreline.streaming import application_runs as SA
from shoreline.streaming import cases as SC
from shoreline.streaming import orders as SO
from shoreline.streaming.common import run_available

# Made up for these tests.
APPLICANT = ("Arlo Pell", "arlo@pell-varn.com", "1990-01-02", "91234567")
LABELS = ["2023-02-10T00:00:00", "a,b}c", "it's"]


def applications(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (*files.APPLICATION_FIELDS, R.LABEL)))


def test_backfill_and_stream_read_runs_with_escaped_labels(spark, scratch):
    root, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    applications(spark, [(*APPLICANT, x) for x in LABELS]).write.partitionBy(R.LABEL).parquet(root)
    assert {r.etl_time for r in R.backfill_runs(spark, root, out, LABELS, "parquet").collect()} == set(LABELS)
    assert R.backfill_runs(spark, root, out, [], "parquet").count() == 0
    streamed = os.path.join(scratch, "streamed")
    run_available(SA.start_application_ingest(spark, root, streamed, os.path.join(scratch, "ck"), "parquet"))
    assert {r.etl_time for r in R.read_outputs(spark, streamed).collect()} == set(LABELS)


def test_csv_is_read_by_header_and_typed_parquet_as_text(spark, scratch):
    row = spark.createDataFrame([APPLICANT], ", ".join(f"{c} string" for c in files.APPLICATION_FIELDS))
    csv, parquet = os.path.join(scratch, "csv"), os.path.join(scratch, "parquet")
    row.select("mobile_no", "date_of_birth", "email", "name").write.option("header", True).csv(csv)
    row.withColumn("mobile_no", F.col("mobile_no").cast("bigint")).write.parquet(parquet)
    for path, fmt in ((csv, "csv"), (parquet, "parquet")):
        assert [tuple(r) for r in files.read_batch(spark, path, fmt).select(*files.APPLICATION_FIELDS).collect()] == [APPLICANT]
        out = R.process_application_batch(spark, path, os.path.join(scratch, f"out-{fmt}"), fmt, "run")
        assert [r.accepted for r in out.collect()] == [True]
        assert os.path.isdir(os.path.join(scratch, f"out-{fmt}", "rejected", "etl_time=run"))


def test_case_stream_keeps_many_series_and_escaped_names(spark, scratch):
    names = ["cote d'ivoire", *[f"land {i}" for i in range(600)]]
    body = '\n[{"Cases": %d, "Date": "2022-01-0%dT00:00:00Z"}]'
    rows = [(i, c, "confirmed", None, None, dt.datetime(2022, 2, 1), 200, body % (5 * day, day))
            for i, c in enumerate(names) for day in (1, 2)]
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    frame = spark.createDataFrame(rows, "response_id long, country string, status string, requested_from string, "
                                        "requested_to string, fetched_at timestamp, http_status int, body string")
    assert case_api.failed_case_requests(frame).count() == 0
    frame.write.parquet(landing)
    run_available(SC.start_case_stream(spark, landing, frame.schema, out, os.path.join(scratch, "ck")))
    found = SC.read_daily_new_cases(spark, out).groupBy("country").count().collect()
    assert {r.country for r in found} == set(names)


def test_order_store_is_completed_after_a_stopped_write(spark, scratch):
    orders = spark.createDataFrame([("o1", "m1", None, None, "paid")],
                                   "id string, member_id string, created_at timestamp, updated_at timestamp, status string")
    SO.prepare_order_store(spark, orders, scratch)
    os.rename(os.path.join(scratch, "base", "_SUCCESS"), os.path.join(scratch, "marker"))  # as a stopped write leaves it
    SO.prepare_order_store(spark, orders, scratch)
    assert SO.read_orders(spark, scratch).count() == 1


def test_exported_again_member_keeps_the_latest_record(spark):
    at = dt.datetime(2023, 1, 1)
    members = spark.createDataFrame(
        [("m1", "Pell", "a@x.com", "91234567", at), ("m1", "Pell", "a@x.com", "91234568", at + dt.timedelta(1)),
         ("m2", "Varn", "b@x.com", "no number", at)],
        "id string, last_name string, email string, mobile string, updated_at timestamp") \
        .withColumns({"first_name": F.lit("A"), "date_of_birth": F.lit(at), "created_at": F.lit(at), "approved": F.lit(True)})
    typed = constraints.K.conform_table(members, "members", "_malformed")
    found = {(r.id, r.mobile): r._reasons for r in constraints.refusal_reasons(typed, "members", {}).collect()}
    assert found["m1", 91234568] == []
    assert "duplicate:id" in found["m1", 91234567]
    assert "malformed:mobile" in found["m2", None]
