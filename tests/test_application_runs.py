"""The hourly job's formats, sinks and reruns, on small made-up batches."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from shoreline.plans import application_runs as R
from shoreline.sources import files

# Made-up applicants; the third row fails (no valid phone), the fourth has a tab-only name.
ROWS = [
    ("Mr. Ana Lim", "ana@b.com", "03/04/1990", "9123 4567"),
    ("Bo Tan PhD", "bo@c.net", "1985-12-01", "81234567"),
    ("Cy Ong", "cy@d.org", "1-2-1970", "812345"),
    ("\t", "d@e.com", "1970-01-01", "81234567"),
    (None, "", None, None),
    (" Eve  Ng ", " eve@f.com ", " 1999/1/1 ", " 8123 4567 "),
]
SCHEMA = "name string, email string, date_of_birth string, mobile_no string"


def land(spark, root, label, rows, fmt):
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    path = os.path.join(root, f"run_label={label}")
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
            .option("ignoreTrailingWhiteSpace", "false")
    writer.save(path)
    return path


def result_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_formats_give_equal_output(spark, scratch):
    outs = {}
    for fmt in ("csv", "json", "parquet"):
        root = os.path.join(scratch, fmt, "in")
        land(spark, root, "20230210T000000", ROWS, fmt)
        outs[fmt] = result_set(R.process_application_runs(spark, root, os.path.join(scratch, fmt, "out"), fmt))
    assert outs["json"] == outs["parquet"]
    # CSV cannot tell an empty field from a missing one: both read as NULL
    blank_to_null = sorted((tuple(None if v == "" else v for v in r) for r in outs["parquet"]), key=repr)
    assert outs["csv"] == blank_to_null
    assert len(outs["csv"]) == len(ROWS)
    accepted = [r for r in outs["csv"] if r[-1]]
    assert {r[0] for r in accepted} == {"Mr. Ana Lim", "Bo Tan PhD", "\t", "Eve  Ng"}


def test_refuses_other_formats(spark, scratch):
    with pytest.raises(ValueError):
        R.process_application_batch(spark, scratch, os.path.join(scratch, "out"), fmt="orc")


def test_header_only_csv_gives_empty_typed_outputs(spark, scratch):
    path = os.path.join(scratch, "in")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w") as fh:
        fh.write("name,email,date_of_birth,mobile_no\n")
    out = os.path.join(scratch, "out")
    got = R.process_application_batch(spark, path, out, "csv", etl_time="20230101000000")
    assert got.count() == 0
    assert got.schema["mobile_no"].dataType.simpleString() == "int"


def test_batch_job_labels_rows_and_appends_stats(spark, scratch):
    path = land(spark, os.path.join(scratch, "in"), "x", ROWS, "csv")
    out = os.path.join(scratch, "out")
    R.process_application_batch(spark, path, out, "csv", etl_time="20230101000000")
    R.process_application_batch(spark, path, out, "csv", etl_time="20230101000000")
    stats = R.read_stats(spark, out).collect()
    assert len(stats) == 2 and {s["etl_time"] for s in stats} == {"20230101000000"}
    assert stats[0]["nb_rows"] == 5 and stats[0]["input_path"] == path
    out_rows = R.read_outputs(spark, out).collect()
    assert len(out_rows) == len(ROWS)


def digest_tree(path):
    h = {}
    for dirpath, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                with open(os.path.join(dirpath, n), "rb") as fh:
                    h[os.path.join(os.path.relpath(dirpath, path), n)] = hashlib.sha256(fh.read()).hexdigest()
    return h


def test_rerun_replaces_only_its_run_and_empties_a_side(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    land(spark, root, "A", ROWS, "parquet")
    land(spark, root, "B", ROWS, "parquet")
    R.process_application_runs(spark, root, out, "parquet", stats="replace")
    before_b = {k: v for k, v in digest_tree(out).items() if "etl_time=B" in k}
    # run A now holds only failing rows
    land(spark, root, "A", [("Cy Ong", "cy@d.org", "1-2-1970", "812345")], "parquet")
    R.backfill_runs(spark, root, out, ["A"], "parquet")
    after = R.read_outputs(spark, out)
    assert after.where((F.col("etl_time") == "A") & F.col("accepted")).count() == 0
    assert after.where((F.col("etl_time") == "A") & ~F.col("accepted")).count() == 1
    assert {k: v for k, v in digest_tree(out).items() if "etl_time=B" in k} == before_b
    stats = R.read_stats(spark, out, replaced=True)
    assert stats.where("etl_time = 'A'").count() == 1 and stats.where("etl_time = 'B'").count() == 1
    # running the backfill twice equals running it once
    once = result_set(R.read_outputs(spark, out))
    R.backfill_runs(spark, root, out, ["A", "Z"], "parquet")
    assert result_set(R.read_outputs(spark, out)) == once


def test_read_runs_takes_label_from_folder(spark, scratch):
    land(spark, os.path.join(scratch, "in"), "20230210T010000", ROWS[:2], "csv")
    df = R.read_runs(spark, os.path.join(scratch, "in"), "csv")
    assert {r[0] for r in df.select("run_label").collect()} == {"20230210T010000"}
    assert df.where(F.col("name").isNull()).count() == 0


def test_empty_parquet_folder_gives_empty_typed_outputs(spark, scratch):
    path = os.path.join(scratch, "in")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    got = R.process_application_batch(spark, path, os.path.join(scratch, "out"), "parquet",
                                      etl_time="20230101000000")
    assert got.count() == 0 and "accepted" in got.columns
    assert files.check_format("PARQUET") == "parquet"


def test_command_line(spark, scratch, capsys):
    from shoreline.__main__ import main
    path = land(spark, os.path.join(scratch, "in"), "R", ROWS, "json")
    out = os.path.join(scratch, "out")
    assert main(["process", "--input", path, "--output", out, "--format", "json", "--etl-time", "R",
                 "--no-stats"], spark) == 0
    assert capsys.readouterr().out.strip() == "accepted 4 rejected 2"
    assert not os.path.exists(os.path.join(out, "stats"))
    assert main(["backfill", "--root", os.path.join(scratch, "in"), "--output", out, "--runs", "R",
                 "--format", "json"], spark) == 0
    assert R.read_stats(spark, out, replaced=True).count() == 1


def test_partition_glob_lists_only_named_folders():
    assert files.partition_glob("/x/out/", "etl_time", ["B", "A", "A"]) == "/x/out/etl_time={A,B}"
    assert files.partition_glob("/x", "k", ["a,b"]) == "/x/k={a\\,b}"
