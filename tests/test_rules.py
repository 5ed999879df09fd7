"""Value-level cases of every cleaning and validation rule, evaluated as Spark expressions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shoreline.functions import cleaning as C
from shoreline.functions import validation as V
from shoreline.operators import applications as A


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def evaluate(spark, values, expr, type_="string"):
    return [r[0] for r in one_column(spark, values, type_).select(expr(F.col("v"))).collect()]


# Made-up addresses, names and numbers, one for each edge of a rule.
@pytest.mark.parametrize("email,default,strict", [
    ("kiri.moe@sub.tarn-lake.com", True, True), ("9_x@q.net", True, True), ("é@ß-1.com", True, True),
    ("a@b.org", True, False), ("a@b.edu", True, False), ("a@x.co.biz", True, False),
    ("a@b.com junk", True, False), ("a@b.|", True, False), ("a@b.com..x", True, False),
    ("a@b.COM", False, False), ("a@b.info", False, False), ("a+b@c.com", False, False),
    ("a@.com", False, False), ("a@b", False, False), ("@b.com", False, False), ("a@b..com", False, False),
    (None, False, False), ("", False, False),
])
def test_email_rule(spark, email, default, strict):
    assert evaluate(spark, [email], V.is_valid_email) == [default]
    assert evaluate(spark, [email], lambda c: V.is_valid_email(c, strict=True)) == [strict]


@pytest.mark.parametrize("raw,expected", [
    ("2001/7/4", dt.date(2001, 7, 4)), ("1969-12-31", dt.date(1969, 12, 31)),
    ("5/6/1981", dt.date(1981, 6, 5)), ("7/30/1981", dt.date(1981, 7, 30)), ("30.7.1981", None),
    ("1-2-1990", dt.date(1990, 2, 1)), ("29-02-2000", dt.date(2000, 2, 29)), ("29-02-1900", None), ("31/02/1990", None),
    ("1990-01/02", None), ("01-02-90", None), ("19900102", None), ("1990-01-02 x", None), (None, None),
    ("", None), (" 1988-12-09 ", dt.date(1988, 12, 9)), ("3-22-2001", dt.date(2001, 3, 22)),
])
def test_birth_dates(spark, raw, expected):
    assert evaluate(spark, [raw], C.parse_birth_date) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("8 1 2 0 4455", 81204455), ("01234567", 1234567), ("2147483647", 2147483647), ("2147483648", None),
    ("-1234567", -1234567), ("+91234567", 91234567), ("9123.0", None), ("1e7", None), (None, None),
    ("9123_4567", 91234567), ("+6591234567", None), ("x80000000", None), ("", None), ("   ", None),
    ("9209  0098", 92090098), ("91__23", None), ("91234567\n", None), ("_9123", None), ("\t91234567", None),
])
def test_mobile_normalization(spark, raw, expected):
    assert evaluate(spark, [raw], lambda c: C.normalize_mobile(C.strip_spaces(c))) == [expected]


@pytest.mark.parametrize("number,valid", [(81204455, True), (812044556, False), (1234567, False),
                                          (-1234567, True), (91234567, True), (None, False)])
def test_mobile_validity(spark, number, valid):
    assert evaluate(spark, [number], V.is_valid_mobile, "int") == [valid]


@pytest.mark.parametrize("birthday,adult", [
    (dt.date(2003, 1, 1), True), (dt.date(2003, 1, 2), False), (dt.date(2004, 1, 1), False),
    (None, False), (dt.date(1950, 6, 1), True), (dt.date(2002, 12, 31), True),
])
def test_adult_rule(spark, birthday, adult):
    assert evaluate(spark, [birthday], V.is_adult, "date") == [adult]


@pytest.mark.parametrize("name,first,last", [
    ("Miss Oda Renn van Tol DDS", "Oda", "Renn van Tol"), ("Ana de la Cruz", "Ana", "de la Cruz"),
    ("Ana Lim Jr. MD", "Ana", "Lim Jr."), ("mr. Bo Lim", "mr.", "Bo Lim"), ("Dr. Mrs. Oda", "Mrs.", "Oda"),
    ("Ms.", None, None), ("III", None, None), ("Dr. II", None, None), (None, None, None), ("   ", None, None),
    ("\tAna\t Lim ", "Ana", "Lim"), ("Prof. Ana Lim", "Prof.", "Ana Lim"), ("Ana", "Ana", None),
    ("Dr. Ana Lim I", "Ana", "Lim"), ("Ana phd", "Ana", "phd"),
])
def test_name_split(spark, name, first, last):
    df = one_column(spark, [name])
    f, l_ = C.split_name(F.col("v"))
    assert [tuple(r) for r in df.select(f, l_).collect()] == [(first, last)]


@pytest.mark.parametrize("last,dob,expected", [
    (None, "20000229", None), ("de la Cruz", None, None), ("Lim", "19900403", "Lim_4f45b"),
])
def test_membership_id(spark, last, dob, expected):
    df = spark.createDataFrame([(last, dob)], "l string, d string")
    assert df.select(C.membership_id("l", "d")).first()[0] == expected


def test_very_long_values_are_decided(spark):
    labels, underscored = "a." * 500_000, "1" + "_1" * 500_000
    df = spark.createDataFrame([
        ("R", "Ana Lim", f"x@{labels}com", "1990-04-03", "91234567"), ("R", "Ana Lim", f"x@{labels}.com", "1990-04-03", underscored),
        ("R", "Ana Lim", f"x@{'a.' * 500_000}", "1990-04-03", "9" * 1_000_000),
        ("R", "Lim " * 250_000, f"{'a.' * 500_000}@", "1" * 1_000_000, underscored + "_")],
        "run_label string, name string, email string, date_of_birth string, mobile_no string")
    # "a." repeats without one of the letters that the pattern looks for after a dot.
    rows = A.decide_applications(df).select("is_valid_email", "is_valid_mobile_number").collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False), (False, False), (False, False)]
    assert evaluate(spark, [f"x@{labels}com", f"x@{labels}"], lambda c: V.is_valid_email(c, strict=True)) == [True, False]


def test_email_patterns_equal_their_plain_forms(spark):
    """The possessive patterns accept the same short texts as a plainly repeated group."""
    label, name = r"[\p{L}\p{N}_-]+\.", r"^[\p{L}\p{N}_.]+@"
    rng = random.Random(3)
    texts = ["".join(rng.choices("ac.-|@mnet", [3, 3, 6, 1, 1, 1, 2, 2, 2, 2], k=rng.randrange(1, 12))) for _ in range(20_000)]
    texts = [f"x@{t}" for t in texts] + [f"x@{t}.com" for t in texts[:5000]]
    found = one_column(spark, texts).select(
        "v", V.is_valid_email("v").alias("a"), F.col("v").rlike(f"{name}({label})+[comnet|]").alias("b"),
        V.is_valid_email("v", strict=True).alias("c"), F.col("v").rlike(f"{name}({label})+(com|net)\\z").alias("d"))
    assert found.where("a <> b or c <> d").collect() == []
    assert found.where("a and c").count() > 100 and found.where("a and not c").count() > 100


def test_trim_keeps_tabs(spark):
    assert evaluate(spark, ["  a\t  ", "\t", "   "], C.strip_spaces) == ["a\t", "\t", ""]


def test_decision_and_stats(spark):
    # made-up applicants: two rows valid but for one NULL name
    rows = [("R1", "Ana Lim", "ana@b.com", "1990-04-03", "91234567"),
            ("R1", None, "ana@b.com", "1990-04-03", "91234567"),
            ("R2", "Ana", "ana@b.com", "1990-04-03", "91234567"),
            ("R2", "\t", "ana@b.com", "1990-04-03", "91234567")]
    df = spark.createDataFrame(rows, "run_label string, name string, email string, date_of_birth string, "
                                     "mobile_no string")
    decided = A.decide_applications(df)
    got = {(r["etl_time"], r["name"]): (r["is_succeed"], r["membership_id"]) for r in decided.collect()}
    assert got[("R1", "Ana Lim")] == (True, "Lim_4f45b")
    assert got[("R1", None)] == (False, None)
    assert got[("R2", "Ana")] == (True, None)
    assert got[("R2", "\t")] == (True, None)
    stats = {r["etl_time"]: r for r in A.run_quality_stats(decided, "in").collect()}
    assert stats["R1"]["nb_rows"] == 1 and stats["R1"]["percent_succeed_application"] == 0.5
    assert stats["R2"]["percent_succeed_application"] == 1.0


def test_rates_round_half_up(spark):
    # 1 of 8 passes: 0.125 exactly, so 4 places keep it; 1 of 3 rounds down, 2 of 3 rounds up
    rows = [("R", b) for b in [True] + [False] * 7] + [("S", True), ("S", False), ("S", False)] + \
           [("T", True), ("T", True), ("T", False)] + [("U", True)] + [("U", False)] * 19999
    df = spark.createDataFrame(rows, "etl_time string, f boolean").select(
        "etl_time", F.lit("x").alias("name"), *[F.col("f").alias(c) for c in
                                                ["is_valid_email", "is_valid_mobile_number", "over_18", "is_succeed"]])
    got = {r["etl_time"]: r["percent_valid_email"] for r in A.run_quality_stats(df).collect()}
    assert got == {"R": 0.125, "S": 0.3333, "T": 0.6667, "U": 0.0001}


def test_no_python_evaluation_in_plan(spark):
    df = spark.createDataFrame([("R", "Ana Lim", "a@b.com", "1990-01-01", "91234567")],
                               "run_label string, name string, email string, date_of_birth string, mobile_no string")
    plan = A.decide_applications(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
