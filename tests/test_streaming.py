"""Streaming jobs on small made-up inputs landed file by file."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from shoreline.operators import snapshots as N
from shoreline.plans import application_runs as R
from shoreline.streaming import application_runs as SA
from shoreline.streaming import cases as SC
from shoreline.streaming import orders as SO
from shoreline.streaming import overdue as SD
from shoreline.streaming import upload_volume as SV
from shoreline.streaming import uploads as SU
from shoreline.streaming.common import run_available

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def drop_last_commit(checkpoint):
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)


UPLOAD_SCHEMA = ("upload_id long, channel string, object_key string, content_type string, content binary, "
                 "uploaded_at timestamp, landed_at timestamp, uploader_ref string, stream_partition int, "
                 "stream_offset long")


def test_uploads_land_once_despite_redelivery_restart_and_replay(spark, scratch):
    landing, store, ck = (os.path.join(scratch, p) for p in ("landing", "store", "ck"))
    a = (1, "api", "k/1.png", "image/png", bytearray(b"\x89PNG"), ts(1), ts(1, 1), "u1", None, None)
    b = (2, "stream", "k/2.jpg", "image/jpeg", bytearray(b""), ts(2), ts(2, 1), "u2", 0, 5)
    c = (3, "stream", "k/3.jpg", "image/jpeg", bytearray(b"\x89PNG"), ts(2), ts(9), "u2", 0, 6)
    land(spark, [a, b, b], UPLOAD_SCHEMA, landing)
    run_available(SU.start_upload_ingest(spark, landing, UPLOAD_SCHEMA, store, ck))
    land(spark, [b, c], UPLOAD_SCHEMA, landing)  # a late redelivery of 2 and a new upload
    run_available(SU.start_upload_ingest(spark, landing, UPLOAD_SCHEMA, store, ck))
    drop_last_commit(ck)
    run_available(SU.start_upload_ingest(spark, landing, UPLOAD_SCHEMA, store, ck))
    got = {r["upload_id"]: r for r in SU.read_upload_metadata(spark, store).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[2]["size_bytes"] == 0
    assert got[2]["sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got[1]["sha256"] == got[3]["sha256"]
    assert got[3]["upload_date"] == dt.date(2024, 3, 2)


def test_image_bytes_stay_out_of_shuffles(spark, scratch):
    row = (1, "api", "k/1.png", "image/png", bytearray(b"\x89PNG"), ts(1), ts(1, 1), "u1", None, None)
    land(spark, [row, row], UPLOAD_SCHEMA, scratch)
    batch = N.with_places(spark.read.parquet(scratch))
    chosen = N.first_copies(batch).persist()
    assert chosen.count() == 1
    objects = N.at_places(batch, chosen)
    assert objects.count() == 1
    plan = objects._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


UPDATE_SCHEMA = ("update_id long, order_id string, new_status string, updated_at timestamp, "
                 "received_at timestamp, team string")


def test_order_completions_never_move_back(spark, scratch):
    landing, store, ck = (os.path.join(scratch, p) for p in ("landing", "store", "ck"))
    orders = spark.createDataFrame([("o1", "m1", ts(1), ts(1), "paid"), ("o2", "m2", ts(1), ts(1), "paid")],
                                   "id string, member_id string, created_at timestamp, updated_at timestamp, "
                                   "status string")
    SO.prepare_order_store(spark, orders, store)
    land(spark, [(1, "o1", "Completed ", ts(5), ts(5), "logistics"), (2, "x", "completed", ts(5), ts(5), "t")],
         UPDATE_SCHEMA, landing)
    run_available(SO.start_order_completions(spark, landing, UPDATE_SCHEMA, store, ck))
    # an older completion arriving late, and a status that does not count
    land(spark, [(3, "o1", "COMPLETED", ts(3), ts(6), "logistics"), (4, "o2", "shipped", ts(6), ts(6), "logistics")],
         UPDATE_SCHEMA, landing)
    run_available(SO.start_order_completions(spark, landing, UPDATE_SCHEMA, store, ck))
    got = {r["id"]: (r["status"], r["updated_at"]) for r in SO.read_orders(spark, store).collect()}
    assert got["o1"][0] == "completed" and got["o1"][1].day == 5
    assert got["o2"][0] == "paid"
    assert sorted(got) == ["o1", "o2"]
    # Batches write what they received; the log folds into the base of a new store.
    assert spark.read.parquet(os.path.join(store, "completions")).count() == 3
    SO.prepare_order_store(spark, SO.read_orders(spark, store), os.path.join(scratch, "folded"))
    folded = SO.read_orders(spark, os.path.join(scratch, "folded"))
    assert {r["id"]: (r["status"], r["updated_at"]) for r in folded.collect()} == got


RESPONSE_SCHEMA = ("response_id long, country string, status string, requested_from string, requested_to string, "
                   "fetched_at timestamp, http_status int, body string")


def body(pairs):
    return json.dumps([{"Country": "X", "CountryCode": "XX", "Province": "", "City": "", "CityCode": "",
                        "Lat": "0", "Lon": "0", "Cases": c, "Status": "confirmed", "Date": f"{d}T00:00:00Z"}
                       for d, c in pairs])


def test_case_stream_later_fetch_wins_whatever_the_arrival(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    late_fetch = (2, "x", "confirmed", "", "", ts(10), 200,
                  body([("2023-01-02", 13), ("2023-01-03", 13), ("2023-01-04", 12)]))
    early_fetch = (1, "x", "confirmed", "", "", ts(5), 200,
                   body([("2023-01-01", 10), ("2023-01-02", 99), ("2023-01-03", 100)]))
    failed = (3, "x", "confirmed", "", "", ts(6), 503, None)
    land(spark, [late_fetch], RESPONSE_SCHEMA, landing)
    run_available(SC.start_case_stream(spark, landing, RESPONSE_SCHEMA, out, ck))
    land(spark, [early_fetch, failed], RESPONSE_SCHEMA, landing)
    run_available(SC.start_case_stream(spark, landing, RESPONSE_SCHEMA, out, ck))
    got = {r["date"].isoformat(): (r["cases"], r["new_cases"])
           for r in SC.read_daily_new_cases(spark, out).collect()}
    assert got == {"2023-01-01": (10, 3.0), "2023-01-02": (13, 3.0), "2023-01-03": (13, 0.0),
                   "2023-01-04": (12, -1.0)}


def test_case_store_does_not_grow_with_repeated_fetches(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    names = [f"country {i}" for i in range(20)] + ["cote d'ivoire"]
    stored = []
    for turn in range(4):
        days = body([("2023-01-01", 10), ("2023-01-02", 12 + turn)])
        land(spark, [(1000 * turn + i, name, "confirmed", "", "", ts(5 + turn), 200, days) for i, name in enumerate(names)],
             RESPONSE_SCHEMA, landing)
        run_available(SC.start_case_stream(spark, landing, RESPONSE_SCHEMA, out, ck))
        stored.append(spark.read.parquet(os.path.join(out, "latest_records")).count())
        if turn == 2:
            drop_last_commit(ck)  # the next start repeats this batch first
    assert stored == [2 * len(names)] + 3 * [4 * len(names)]
    got = SC.read_daily_new_cases(spark, out).where("date = '2023-01-02'").collect()
    assert sorted(r["country"] for r in got) == sorted(names)
    assert {(r["cases"], r["new_cases"]) for r in got} == {(15, 5.0)}


def test_application_stream_rebuilds_whole_runs(spark, scratch):
    root, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    schema = "name string, email string, date_of_birth string, mobile_no string"
    # made-up applicants
    first = [("Ana Lim", "ana@b.com", "1990-04-03", "91234567")]
    late = [("Bo Tan", "bo@b.com", "1990-04-03", "812")]
    spark.createDataFrame(first, schema).write.mode("append").parquet(os.path.join(root, "run_label=R1"))
    run_available(SA.start_application_ingest(spark, root, out, ck, "parquet"))
    spark.createDataFrame(late, schema).write.mode("append").parquet(os.path.join(root, "run_label=R1"))
    run_available(SA.start_application_ingest(spark, root, out, ck, "parquet"))
    rows = R.read_outputs(spark, out).collect()
    assert sorted((r["name"], r["accepted"]) for r in rows) == [("Ana Lim", True), ("Bo Tan", False)]
    stats = R.read_stats(spark, out, replaced=True).collect()
    assert len(stats) == 1 and stats[0]["percent_succeed_application"] == 0.5
    assert R.read_outputs(spark, out).where(F.col("etl_time") != "R1").count() == 0


ORDER_SCHEMA = "id string, member_id string, created_at timestamp, updated_at timestamp, status string"


def test_overdue_orders_are_alerted_once_after_their_due_time(spark, scratch):
    orders, updates, out, ck = (os.path.join(scratch, p) for p in ("orders", "updates", "out", "ck"))

    def arrive(placed, reported):
        land(spark, [(i, "m", at, at, status) for i, at, status in placed], ORDER_SCHEMA, orders)
        land(spark, [(n, i, status, at, at, "t") for n, (i, at, status) in enumerate(reported)], UPDATE_SCHEMA, updates)
        run_available(SD.start_overdue_alerts(spark, orders, ORDER_SCHEMA, updates, UPDATE_SCHEMA, out, ck, days=2))
        return sorted(r["order_id"] for r in SD.read_alerts(spark, out).collect())

    first = [("open", ts(1), "paid"), ("closed", ts(1), "Cancelled "), ("reported", ts(1), None), ("in time", ts(1), "paid"), ("late", ts(1), "paid"),
             ("newer", ts(3), "paid")]
    assert arrive(first, [("reported", ts(2), " COMPLETED"), ("reported", ts(2), "completed"), ("open", ts(2), "shipped"), ("unknown", ts(2), "completed"),
                          ("in time", ts(3), "completed")]) == []
    # The due time of the first orders passes while both streams go on.
    assert arrive([("last", ts(9), "paid")], [("late", ts(3, 1), "completed"), ("x", ts(4), "completed")]) == ["late", "open"]
    assert arrive([("next", ts(10), "paid")], [("late", ts(5), "completed"), ("x", ts(10), "completed")]) == ["late", "newer", "open"]
    drop_last_commit(ck)  # the next start repeats the last batch first
    assert arrive([("end", ts(28), "paid")], [("end", ts(28), "completed")]) == ["last", "late", "newer", "next", "open"]
    alert = SD.read_alerts(spark, out).where("order_id = 'open'").first()
    assert alert["due_at"] - alert["ordered_at"] == dt.timedelta(days=2)


def test_upload_volume_counts_each_upload_once_and_reports_late_ones(spark, scratch):
    landing, store, ck = (os.path.join(scratch, p) for p in ("landing", "store", "ck"))

    def upload(number, size, landed):
        return number, "api", "k", "image/png", bytearray(size), ts(1, 5), landed, "u", None, None

    def arrive(*rows):
        land(spark, rows, UPLOAD_SCHEMA, landing)
        run_available(SV.start_upload_volume(spark, landing, UPLOAD_SCHEMA, store, ck))
        return [tuple(r)[2:] for r in SV.read_upload_volume(spark, store).collect()]

    assert arrive(upload(1, 10, ts(1, 5)), upload(1, 10, ts(1, 5)), upload(2, 0, ts(2, 6))) == [(2, 10, 0, 0)]
    assert arrive(upload(1, 10, ts(1, 5)), upload(3, 7, ts(2, 7))) == [(2, 10, 1, 7)]
    drop_last_commit(ck)
    assert arrive(upload(3, 7, ts(2, 7)), upload(4, 1, ts(1, 6))) == [(3, 11, 1, 7)]
    assert SV.read_upload_volume(spark, store).first()["hour"].astimezone(UTC) == ts(1, 5)
