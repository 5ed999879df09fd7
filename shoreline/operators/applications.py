"""The application job: clean, validate, decide, split, summarise.

Every rule is a native expression from ``shoreline.functions``, so the whole
transform is one projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreline.functions import cleaning as C
from shoreline.functions import validation as V

# The nine published columns of both the accepted and the rejected dataset.
PUBLISHED_COLUMNS = ("name", "first_name", "last_name", "email", "mobile_no", "date_of_birth",
                     "over_18", "membership_id", "etl_time")

FLAG_COLUMNS = ("is_valid_email", "is_valid_mobile_number", "over_18", "is_valid_name")


def trim_columns(df: DataFrame) -> DataFrame:
    """Every column as text with outer spaces removed, in one projection."""
    return df.select(*[C.strip_spaces(c).alias(c) for c in df.columns])


def decide_applications(df: DataFrame, etl_time: str | Column | None = None,
                        label_col: str = "run_label", keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean every field, compute the four checks and the decision.

    ``df`` holds the raw text fields ``name``, ``email``, ``date_of_birth``
    and ``mobile_no``. The run label (``etl_time``) is ``etl_time`` when
    given, else the ``label_col`` column. The result keeps the raw fields as
    ``*_raw`` next to the cleaned ones, the flags, ``is_succeed`` and the
    published columns; ``is_succeed`` is never NULL. Columns named in
    ``keep`` are carried through unchanged.
    """
    if etl_time is None:
        label = F.col(label_col).cast("string")
    elif isinstance(etl_time, str):
        label = F.lit(etl_time)
    else:
        label = etl_time
    name = C.strip_spaces("name")
    email = C.strip_spaces("email")
    mobile = C.normalize_mobile(C.strip_spaces("mobile_no"))
    birth = C.parse_birth_date("date_of_birth")
    first, last = C.split_name(name)
    staged = df.select(
        *keep, label.alias("etl_time"),
        F.col("name").alias("name_raw"), F.col("email").alias("email_raw"),
        F.col("date_of_birth").alias("dob_raw"), F.col("mobile_no").alias("mobile_raw"),
        name.alias("name"), email.alias("email"), mobile.alias("mobile_no"),
        birth.alias("birth_date"), first.alias("first_name"), last.alias("last_name"),
    )
    flagged = staged.select(
        "*",
        V.is_valid_email("email").alias("is_valid_email"),
        V.is_valid_mobile("mobile_no").alias("is_valid_mobile_number"),
        V.is_adult("birth_date").alias("over_18"),
        V.has_name("name").alias("is_valid_name"),
        C.format_compact_date("birth_date").alias("date_of_birth"),
    )
    succeed = (F.col("is_valid_email") & F.col("is_valid_mobile_number")
               & F.col("over_18") & F.col("is_valid_name"))
    return flagged.select(
        "*", succeed.alias("is_succeed"),
        F.when(succeed, C.membership_id("last_name", "date_of_birth")).alias("membership_id"),
    )


def published(decided: DataFrame, with_accepted: bool = True) -> DataFrame:
    """The nine published columns, plus ``accepted`` when asked."""
    cols = [F.col(c) for c in PUBLISHED_COLUMNS]
    if with_accepted:
        cols.append(F.col("is_succeed").alias("accepted"))
    return decided.select(*cols)


def accepted_applications(decided: DataFrame) -> DataFrame:
    return decided.where(F.col("is_succeed")).select(*PUBLISHED_COLUMNS)


def rejected_applications(decided: DataFrame) -> DataFrame:
    """Failing rows; ``membership_id`` is NULL there, and ``over_18`` is the only flag kept."""
    return decided.where(~F.col("is_succeed")).select(*PUBLISHED_COLUMNS)


def _rate(flag: str) -> Column:
    """Share of rows whose flag is true, rounded half up to 4 places, computed exactly.

    ``floor((20000 a + n) / 2n) / 10000`` is round-half-up of ``a / n``; the
    operands are exact integers, so no binary fraction is ever rounded twice.
    """
    hits = F.sum(F.col(flag).cast("long"))
    n = F.count(F.lit(1))
    return F.floor((F.lit(20000) * hits + n) / (F.lit(2) * n)) / F.lit(10000.0)


def run_quality_stats(decided: DataFrame, input_path: str | Column | None = None) -> DataFrame:
    """One row per run: names counted and the share of rows passing each check.

    ``nb_rows`` counts rows with a non-NULL name (empty names count) while the
    rates cover every row, repeats included. ``input_path`` is a constant, or
    a column giving each row's source (the run's first non-NULL one is kept).
    """
    aggs = [
        F.count("name").alias("nb_rows"),
        _rate("is_valid_email").alias("percent_valid_email"),
        _rate("is_valid_mobile_number").alias("percent_valid_mobile_number"),
        _rate("over_18").alias("percent_over_18"),
        _rate("is_succeed").alias("percent_succeed_application"),
    ]
    if isinstance(input_path, Column):
        aggs.append(F.first(input_path, ignorenulls=True).alias("input_path"))
    out = decided.groupBy("etl_time").agg(*aggs)
    if not isinstance(input_path, Column):
        out = out.withColumn("input_path", F.lit(input_path).cast("string"))
    return out


def membership_id_collisions(accepted: DataFrame) -> DataFrame:
    """Membership ids carried by two or more accepted rows, across runs."""
    return (accepted.where(F.col("membership_id").isNotNull())
            .groupBy("membership_id")
            .agg(F.count(F.lit(1)).alias("nb_rows"),
                 F.count_distinct(F.trim("email")).alias("nb_emails"),
                 F.count_distinct("etl_time").alias("nb_runs"))
            .where(F.col("nb_rows") >= 2))


def rejection_reasons(decided: DataFrame) -> DataFrame:
    """Per run and failed check: how many rejected rows failed it (a row may fail several)."""
    failed = F.array_compact(F.array(*[F.when(~F.col(f), F.lit(f)) for f in FLAG_COLUMNS]))
    return (decided.where(~F.col("is_succeed"))
            .select("etl_time", F.explode(failed).alias("failed_check"))
            .groupBy("etl_time", "failed_check").agg(F.count(F.lit(1)).alias("nb_rows")))


def membership_id_reissues(accepted: DataFrame) -> DataFrame:
    """A proposed distinct id for every person sharing a membership id with another person.

    People are told apart by trimmed email. Within an id, people are
    ordered by the first run they appear in, then email; the first keeps
    the id and the n-th (n > 1) gets ``<id>-<n>``. Ranks are computed within
    (id, first run) groups and offset by the counts of earlier runs, so an
    id shared by very many people is never ranked on a single task.
    """
    people = (accepted.where(F.col("membership_id").isNotNull())
              .select("membership_id", F.trim("email").alias("email"), "etl_time")
              .groupBy("membership_id", "email")
              .agg(F.min("etl_time").alias("first_run"), F.count(F.lit(1)).alias("nb_rows")))
    per_run = people.groupBy("membership_id", "first_run").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("membership_id").orderBy("first_run").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy("membership_id")
    offsets = per_run.select("membership_id", "first_run",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                             F.sum("_n").over(totals).alias("nb_people"))
    local = Window.partitionBy("membership_id", "first_run").orderBy("email")
    ranked = people.join(offsets.where(F.col("nb_people") > 1), ["membership_id", "first_run"]) \
        .withColumn("rank", (F.col("_off") + F.row_number().over(local)).cast("int"))
    new_id = F.when(F.col("rank") == 1, F.col("membership_id")) \
        .otherwise(F.concat(F.col("membership_id"), F.lit("-"), F.col("rank").cast("string")))
    return ranked.select("membership_id", "email", "first_run", "nb_rows", "rank", new_id.alias("new_membership_id"))
