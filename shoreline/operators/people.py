"""Finding applications of one person despite a typing error in the name.

Two applications match when they share an email, a birthday or a mobile number and their names are one typing
error apart at most. Names are compared only where they share such a value and what is left of them
without one character: any two names one error apart do, and few others. Applications with the same name
and value are linked through one of them. So no step compares all members of a group, however many share a birthday.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON = ("name", "email", "date_of_birth", "mobile_no")
SHARED = ("email", "date_of_birth", "mobile_no")
# Names of this length and above are compared where the first or the last half of so many characters agree.
LONG_NAME = 255

Save = Callable[[DataFrame, str], DataFrame]


def name_remainders(name: Column) -> Column:
    """Hashes that two names one typing error apart have in common: of the name, and of the name without each character."""
    n, half = F.length(name), LONG_NAME // 2
    without = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))))
    short = F.when(n <= LONG_NAME, F.concat(F.array(F.xxhash64(name)), without)).otherwise(F.array().cast("array<bigint>"))
    halves = F.array(F.xxhash64(F.left(name, F.lit(half)), F.lit("first")), F.xxhash64(F.right(name, F.lit(half)), F.lit("last")))
    return F.array_distinct(F.when(n >= LONG_NAME, F.concat(short, halves)).otherwise(short))


def one_error_apart(a: Column, b: Column) -> Column:
    """Equal up to one character that is missing, extra or wrong, or two neighbours that are swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b)
    return (F.levenshtein(a, b, 1) >= 0) | ((F.length(a) == F.length(b)) & swapped)


def connected(nodes: DataFrame, links: DataFrame, save: Save) -> DataFrame:
    """The smallest id that each node reaches over links: (id, person). ``links`` has (a, b).

    In each round every group moves to the smallest group that it is linked with, and groups that moved take
    their goal's own move along, so that long chains shrink fast.
    """
    state, turn = nodes.select("id", F.col("id").alias("person")), 0
    while True:
        ends = links.join(state.toDF("a", "of_a"), "a").join(state.toDF("b", "of_b"), "b").where("of_a <> of_b")
        moves = save(ends.select(F.greatest("of_a", "of_b").alias("person"), F.least("of_a", "of_b").alias("goal"))
                     .groupBy("person").agg(F.min("goal").alias("goal")), f"moves-{turn}")
        if moves.isEmpty():
            return state
        further = moves.join(moves.toDF("goal", "next"), "goal", "left").select("person", F.coalesce("next", "goal").alias("goal"))
        state = save(state.join(further, "person", "left").select("id", F.coalesce("goal", "person").alias("person")), f"people-{turn}")
        turn += 1


def applications_by_person(applications: DataFrame, save: Save) -> DataFrame:
    """Distinct applicants (``PERSON``) with their number of applications and the first entry of the person they belong to.

    ``applications`` has the columns of ``PERSON``; rows without a name are left out. ``save(df, name)`` stores a DataFrame
    and returns the stored copy.
    """
    found = save(applications.where("name is not null").groupBy(*PERSON).agg(F.count("*").alias("nb_applications"))
                 .withColumn("id", F.monotonically_increasing_id()), "applicants")
    shared = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("value")) for c in SHARED]))
    values = found.select("id", "name", shared.alias("shared")).select("id", "name", "shared.*").where("value is not null")
    # One applicant stands for all with the same name and value.
    named = values.groupBy("kind", "value", "name").agg(F.min("id").alias("first"))
    same = values.join(named, ["kind", "value", "name"]).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    several = named.groupBy("kind", "value").count().where("count > 1").select("kind", "value")
    parts = save(named.join(several, ["kind", "value"], "left_semi").withColumn("part", F.explode(name_remainders(F.col("name")))), "name-parts")
    pairs = parts.alias("x").join(parts.alias("y"), ["kind", "value", "part"]).where("x.first < y.first") \
        .select(F.col("x.first").alias("a"), F.col("y.first").alias("b"), F.col("x.name").alias("left"), F.col("y.name").alias("right")).distinct()
    links = save(same.unionByName(pairs.where(one_error_apart(F.col("left"), F.col("right"))).select("a", "b")), "same-person")
    people = found.join(connected(found, links, save), "id")
    order = F.struct(*[x for c in ("date_of_birth", "mobile_no", "email", "name") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    first = people.groupBy("person").agg(F.min(order).alias("first")) \
        .select("person", *[F.col(f"first.{c}").alias(f"person_{c}") for c in PERSON])
    return people.join(first, "person").select(*PERSON, "nb_applications", *[f"person_{c}" for c in PERSON])
