"""Applicants grouped into people, against comparing all of them. Names and addresses are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shoreline.operators import people as P
from shoreline.plans import applications as Q


def close(a, b):
    """Equal, or one character missing, extra or wrong, or two neighbours swapped."""
    if a == b:
        return True
    if len(a) > len(b):
        a, b = b, a
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    if len(a) < len(b):
        return a[i:] == b[i + 1:]
    return len(a) == len(b) and (a[i + 1:] == b[i + 1:] or a[i + 2:] == b[i + 2:] and a[i:i + 2] == b[i:i + 2][::-1])


def plain_people(rows):
    """First applicant of each one's person, by comparing all that share a value."""
    rows = sorted(rows, key=lambda r: [(r[k] is None, r[k]) if r[k] is not None else (True,) for k in (2, 3, 1, 0)])
    person, shared = list(range(len(rows))), {}

    def root(k):
        while person[k] != k:
            k = person[k]
        return k

    for i, row in enumerate(rows):
        for k in (1, 2, 3):
            if row[k] is not None:
                shared.setdefault((k, row[k]), []).append(i)
    for group in shared.values():
        for n, i in enumerate(group):
            for j in group[:n]:
                if abs(len(rows[i][0]) - len(rows[j][0])) <= 1 and close(rows[i][0], rows[j][0]):
                    low, high = sorted((root(i), root(j)))
                    person[high] = low
    return {row: rows[root(i)] for i, row in enumerate(rows)}


def found_people(df):
    return {tuple(r)[:4]: tuple(r)[5:] for r in df.collect()}


@pytest.fixture()
def save(spark, scratch):
    from shoreline.plans.snapshots import write_snapshot
    return lambda df, name: write_snapshot(spark, df, name, scratch)


def test_errors_of_all_kinds(spark, save):
    rng = random.Random(5)
    names = {"ab", "a", "漢字 é", *["".join(rng.choices("abc d", k=rng.randrange(1, 7))) for _ in range(150)]}
    long = "".join(rng.choices("xyz", k=400))
    names |= {long, long[1:], long[:200] + "q" + long[200:], long[:-2] + long[:-3:-1], long[:254], long[:255], long[:256], long[:100] + "--" + long[102:]}
    rows = sorted({(n, rng.choice([None, "a@b.com", "c@d.com"]), rng.choice([None, dt.date(1990, 1, 1 + k % 9)]), rng.choice([None, k % 5]))
                   for k, n in enumerate(sorted(names) * 2)}, key=str)
    df = spark.createDataFrame([*rows, rows[0], (None, "a@b.com", None, None)], "name string, email string, date_of_birth date, mobile_no int")
    found = P.applications_by_person(df.repartition(5), save)
    assert found_people(found) == plain_people(rows)
    assert found.agg(F.sum("nb_applications")).first()[0] == len(rows) + 1


def test_many_applicants_with_one_birthday_are_not_paired(spark, save):
    df = spark.range(30_000).selectExpr("concat('n', sha2(cast(id % 20000 as string), 256)) as name", "concat(id, '@b.com') as email",
                                        "date'1990-01-01' as date_of_birth", "cast(null as int) as mobile_no")
    found = P.applications_by_person(df, save)
    assert found.select("person_email").distinct().count() == 20_000


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_equals_comparing_all(spark, request, which):
    found = found_people(Q.applications_by_person(spark, request.getfixturevalue(which)))
    assert found == plain_people(found) and found
