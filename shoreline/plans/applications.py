"""Application queries over the ``applications`` table.

The table holds every hourly run's raw rows with their ``run_label``; the
label is the run's ``etl_time``. Each query reuses the one projection built
by ``decide_applications``, so all rules are evaluated in a single pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators import applications as A
from shoreline.operators import onboarding as O
from shoreline.operators import people
from shoreline.operators import profiling as P
from shoreline.plans.snapshots import write_snapshot
from shoreline.session import new_work_dir
from shoreline.sources.tables import read_table, table_path


def decided(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.decide_applications(read_table(spark, tables_dir, "applications"))


def normalize_mobile_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw mobile text and its integer (NULL when it is not a number)."""
    return decided(spark, tables_dir).select("mobile_raw", "mobile_no")


def flag_valid_mobile_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw mobile text, its integer, and whether the integer prints as eight characters."""
    return decided(spark, tables_dir).select("mobile_raw", "mobile_no", "is_valid_mobile_number")


def parse_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw birthday text and the date read from it, day before month."""
    return decided(spark, tables_dir).select("dob_raw", F.col("birth_date").alias("date_of_birth"))


def flag_adult_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw birthday, the parsed date, and whether the applicant was over 18 on 2022-01-01."""
    return decided(spark, tables_dir).select("dob_raw", F.col("birth_date").alias("date_of_birth"), "over_18")


def split_applicant_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw name with the first and last name left after dropping one title and one suffix."""
    return decided(spark, tables_dir).select("name_raw", "first_name", "last_name")


def flag_valid_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw email and whether its stripped text matches the shop's address pattern."""
    return decided(spark, tables_dir).select("email_raw", "is_valid_email")


def decide_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check and the final decision for each raw application."""
    return decided(spark, tables_dir).select(
        F.col("etl_time").alias("run_label"), F.col("name_raw").alias("name"), F.col("email_raw").alias("email"),
        F.col("dob_raw").alias("date_of_birth"), F.col("mobile_raw").alias("mobile_no"),
        *A.FLAG_COLUMNS, "is_succeed")


def accepted_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing rows of every run with the nine published columns."""
    return A.accepted_applications(decided(spark, tables_dir))


def rejected_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rows of every run with the nine published columns."""
    return A.rejected_applications(decided(spark, tables_dir))


def assign_membership_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership ids of accepted rows: last name and the birthday's hash prefix."""
    return decided(spark, tables_dir).where("is_succeed").select(
        F.col("etl_time").alias("run_label"), "last_name", "date_of_birth", "membership_id")


def application_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run quality report: names counted and the share of rows passing each check.

    ``input_path`` names the table the runs were read from, relative to the
    tables folder.
    """
    return A.run_quality_stats(decided(spark, tables_dir), os.path.basename(table_path(tables_dir, "applications")))


def membership_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership ids issued to more than one accepted application, across runs."""
    return A.membership_id_collisions(A.accepted_applications(decided(spark, tables_dir)))


def membership_id_reissues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposed distinct ids for people who were issued the same membership id."""
    return A.membership_id_reissues(A.accepted_applications(decided(spark, tables_dir)))


def application_rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected applications per run and failed check, to see why runs reject."""
    return A.rejection_reasons(decided(spark, tables_dir))


def applications_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants across all runs, grouped into people although a name may be mistyped."""
    name, email = F.lower(F.concat_ws(" ", "first_name", "last_name")), F.lower(F.trim("email"))
    cleaned = decided(spark, tables_dir).where("first_name is not null").select(
        name.alias("name"), F.when(email != "", email).alias("email"), F.col("birth_date").alias("date_of_birth"), "mobile_no")
    work = new_work_dir(spark, "people")
    return people.applications_by_person(cleaned, lambda df, part: write_snapshot(spark, df, part, work))


def onboard_accepted_applicants(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New members from accepted applications, with unique ids and emails.

    Writes the refused applications with their reasons and a new snapshot of the members
    table, old rows unchanged, to a fresh location; the table read is never overwritten.
    """
    out_dir = out_dir or new_work_dir(spark, "onboarding")
    members = read_table(spark, tables_dir, "members")
    accepted = A.decide_applications(read_table(spark, tables_dir, "applications"), keep=("run_label", "landed_at")) \
        .where("is_succeed").select(*O.ORDER, "name", "birth_date")
    winners, refused = O.onboard(accepted, members, lambda df, name: write_snapshot(spark, df, f"steps/{name}", out_dir))
    new = write_snapshot(spark, O.as_members(winners), "new_members", out_dir)
    write_snapshot(spark, refused.drop("row"), "refused_applications", out_dir)
    write_snapshot(spark, O.with_new_members(members, new), "members", out_dir)
    return new.select(*O.MEMBER_COLUMNS)


def profile_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, and type and non-NULL count per column, of the raw table."""
    return P.profile_table(read_table(spark, tables_dir, "applications"))


# ------------------------------------------------------------ check SQL
# DuckDB statements over the table registered as a view named
# ``applications``; the tests compare each query with its statement.

_TITLES_SQL = "['Mr.', 'Dr.', 'Mrs.', 'Ms.', 'Miss']"
_SUFFIXES_SQL = "['MD', 'DDS', 'DVM', 'PhD', 'Jr.', 'III', 'II', 'I']"


def _date_case(shape: str, sep: str, y: int, m: int, d: int) -> str:
    parts = "h" if sep == "-" else "s"
    return (f"CASE WHEN regexp_full_match(dt, '{shape}') THEN "
            f"try_cast({parts}[{y}] || '-' || {parts}[{m}] || '-' || {parts}[{d}] AS DATE) END")


_BIRTH_DATE_SQL = "coalesce(" + ", ".join([
    _date_case("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "-", 1, 2, 3),
    _date_case("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "-", 3, 2, 1),
    _date_case("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "-", 3, 1, 2),
    _date_case("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "/", 1, 2, 3),
    _date_case("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "/", 3, 2, 1),
    _date_case("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "/", 3, 1, 2),
]) + ")"

# Cleaned and decided applications, one row per input row.
DECIDED_APPLICATIONS_CTE = f"""
raw AS (
  SELECT run_label, name AS name_raw, email AS email_raw, date_of_birth AS dob_raw, mobile_no AS mobile_raw,
         trim(name, ' ') AS name, trim(email, ' ') AS email, trim(date_of_birth, ' ') AS dt,
         replace(trim(mobile_no, ' '), ' ', '') AS mob,
         regexp_extract_all(coalesce(trim(name, ' '), ''), '[^\\s]+') AS tok0
  FROM applications
),
step1 AS (
  SELECT *, string_split(dt, '-') AS h, string_split(dt, '/') AS s,
         CASE WHEN regexp_full_match(mob, '[+-]?[0-9]+(_[0-9]+)*')
              THEN try_cast(replace(mob, '_', '') AS INTEGER) END AS mobile_no,
         CASE WHEN len(tok0) > 0 AND list_contains({_TITLES_SQL}, tok0[1]) THEN tok0[2:] ELSE tok0 END AS tok1
  FROM raw
),
step2 AS (
  SELECT *, {_BIRTH_DATE_SQL} AS birth_date,
         CASE WHEN len(tok1) > 0 AND list_contains({_SUFFIXES_SQL}, tok1[len(tok1)])
              THEN tok1[1:len(tok1) - 1] ELSE tok1 END AS tok2
  FROM step1
),
decided AS (
  SELECT run_label AS etl_time, name_raw, email_raw, dob_raw, mobile_raw, name, email, mobile_no, birth_date,
         tok2[1] AS first_name,
         CASE WHEN len(tok2) > 1 THEN array_to_string(tok2[2:], ' ') END AS last_name,
         coalesce(regexp_matches(email, '^[\\p{{L}}\\p{{N}}_.]+@([\\p{{L}}\\p{{N}}_-]+\\.)+[comnet|]'), false)
           AS is_valid_email,
         coalesce(length(CAST(mobile_no AS VARCHAR)) = 8, false) AS is_valid_mobile_number,
         coalesce(birth_date <= DATE '2003-01-01', false) AS over_18,
         coalesce(name IS NOT NULL AND name <> '', false) AS is_valid_name,
         strftime(birth_date, '%Y%m%d') AS date_of_birth
  FROM step2
),
final AS (
  SELECT *, (is_valid_email AND is_valid_mobile_number AND over_18 AND is_valid_name) AS is_succeed,
         CASE WHEN (is_valid_email AND is_valid_mobile_number AND over_18 AND is_valid_name)
              THEN last_name || '_' || left(sha256(date_of_birth), 5) END AS membership_id
  FROM decided
)"""

_PUBLISHED = "name, first_name, last_name, email, mobile_no, date_of_birth, over_18, membership_id, etl_time"

NORMALIZED_MOBILES_SQL = f"WITH {DECIDED_APPLICATIONS_CTE} SELECT mobile_raw, mobile_no FROM final"
VALID_MOBILE_FLAGS_SQL = (f"WITH {DECIDED_APPLICATIONS_CTE} "
                          "SELECT mobile_raw, mobile_no, is_valid_mobile_number FROM final")
PARSED_BIRTH_DATES_SQL = f"WITH {DECIDED_APPLICATIONS_CTE} SELECT dob_raw, birth_date AS date_of_birth FROM final"
ADULT_FLAGS_SQL = (f"WITH {DECIDED_APPLICATIONS_CTE} "
                   "SELECT dob_raw, birth_date AS date_of_birth, over_18 FROM final")
SPLIT_NAMES_SQL = f"WITH {DECIDED_APPLICATIONS_CTE} SELECT name_raw, first_name, last_name FROM final"
VALID_EMAIL_FLAGS_SQL = f"WITH {DECIDED_APPLICATIONS_CTE} SELECT email_raw, is_valid_email FROM final"
DECIDED_APPLICATIONS_SQL = (
    f"WITH {DECIDED_APPLICATIONS_CTE} SELECT etl_time AS run_label, name_raw AS name, email_raw AS email, "
    "dob_raw AS date_of_birth, mobile_raw AS mobile_no, is_valid_email, is_valid_mobile_number, over_18, "
    "is_valid_name, is_succeed FROM final")
ACCEPTED_APPLICATIONS_SQL = f"WITH {DECIDED_APPLICATIONS_CTE} SELECT {_PUBLISHED} FROM final WHERE is_succeed"
REJECTED_APPLICATIONS_SQL = f"WITH {DECIDED_APPLICATIONS_CTE} SELECT {_PUBLISHED} FROM final WHERE NOT is_succeed"
MEMBERSHIP_IDS_SQL = (f"WITH {DECIDED_APPLICATIONS_CTE} SELECT etl_time AS run_label, last_name, date_of_birth, "
                      "membership_id FROM final WHERE is_succeed")
# Statistics per run, without the source path (its form is the job's choice).
RUN_STATS_WITHOUT_PATH_SQL = f"""WITH {DECIDED_APPLICATIONS_CTE}
SELECT etl_time, count(name) AS nb_rows,
  floor((20000 * sum(is_valid_email::INT) + count(*)) / (2 * count(*))) / 10000.0 AS percent_valid_email,
  floor((20000 * sum(is_valid_mobile_number::INT) + count(*)) / (2 * count(*))) / 10000.0
    AS percent_valid_mobile_number,
  floor((20000 * sum(over_18::INT) + count(*)) / (2 * count(*))) / 10000.0 AS percent_over_18,
  floor((20000 * sum(is_succeed::INT) + count(*)) / (2 * count(*))) / 10000.0 AS percent_succeed_application
FROM final GROUP BY etl_time"""
RUN_STATS_SQL = f"""SELECT *, 'applications.parquet' AS input_path FROM ({RUN_STATS_WITHOUT_PATH_SQL})"""
MEMBERSHIP_ID_COLLISIONS_SQL = f"""WITH {DECIDED_APPLICATIONS_CTE}
SELECT membership_id, count(*) AS nb_rows, count(DISTINCT trim(email, ' ')) AS nb_emails,
       count(DISTINCT etl_time) AS nb_runs
FROM final WHERE is_succeed AND membership_id IS NOT NULL
GROUP BY membership_id HAVING count(*) >= 2"""

# Both sides of the batch job over every run, with the side as ``accepted``.
PROCESSED_APPLICATIONS_SQL = (f"WITH {DECIDED_APPLICATIONS_CTE} "
                              f"SELECT {_PUBLISHED}, is_succeed AS accepted FROM final")
# The backfill of one day's 24 hourly runs.
BACKFILLED_RUNS_SQL = (f"WITH {DECIDED_APPLICATIONS_CTE} SELECT {_PUBLISHED}, is_succeed AS accepted FROM final "
                       "WHERE etl_time BETWEEN '20230215T000000' AND '20230215T230000' "
                       "AND regexp_full_match(etl_time, '20230215T[0-9]{2}0000')")


def profile_sql(table: str, columns: list[str]) -> str:
    """Profile of ``table``: type (Spark's SQL names), non-NULL count and row count per column."""
    type_name = ("CASE typeof({c}) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' "
                 "WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' "
                 "WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BLOB' THEN 'binary' "
                 "ELSE lower(typeof({c})) END")
    parts = [f"SELECT '{c}' AS column_name, (SELECT {type_name.format(c=c)} FROM {table} LIMIT 1) AS data_type, "
             f"count({c}) AS non_null, count(*) AS nb_rows FROM {table}" for c in columns]
    return "\nUNION ALL\n".join(parts)


APPLICATION_COLUMNS = ["run_label", "file_name", "landed_at", "name", "email", "date_of_birth", "mobile_no"]
APPLICATIONS_PROFILE_SQL = profile_sql("applications", APPLICATION_COLUMNS)

REJECTION_REASONS_SQL = f"""WITH {DECIDED_APPLICATIONS_CTE},
failed AS (
  SELECT etl_time, 'is_valid_email' AS failed_check FROM final WHERE NOT is_succeed AND NOT is_valid_email
  UNION ALL SELECT etl_time, 'is_valid_mobile_number' FROM final WHERE NOT is_succeed AND NOT is_valid_mobile_number
  UNION ALL SELECT etl_time, 'over_18' FROM final WHERE NOT is_succeed AND NOT over_18
  UNION ALL SELECT etl_time, 'is_valid_name' FROM final WHERE NOT is_succeed AND NOT is_valid_name)
SELECT etl_time, failed_check, count(*) AS nb_rows FROM failed GROUP BY etl_time, failed_check"""

MEMBERSHIP_ID_REISSUES_SQL = f"""WITH {DECIDED_APPLICATIONS_CTE},
people AS (
  SELECT membership_id, trim(email, ' ') AS email, min(etl_time) AS first_run, count(*) AS nb_rows
  FROM final WHERE is_succeed AND membership_id IS NOT NULL GROUP BY membership_id, trim(email, ' ')),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY membership_id ORDER BY first_run, email) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY membership_id) AS nb_people
  FROM people)
SELECT membership_id, email, first_run, nb_rows, rank,
       CASE WHEN rank = 1 THEN membership_id ELSE membership_id || '-' || CAST(rank AS VARCHAR) END
         AS new_membership_id
FROM ranked WHERE nb_people > 1"""
