import pytest

from shoreline.plans import applications as Q
from tests.helpers import assert_same_rows

CASES = [
    (Q.normalize_mobile_numbers, Q.NORMALIZED_MOBILES_SQL),
    (Q.flag_valid_mobile_numbers, Q.VALID_MOBILE_FLAGS_SQL),
    (Q.parse_birth_dates, Q.PARSED_BIRTH_DATES_SQL),
    (Q.flag_adult_applicants, Q.ADULT_FLAGS_SQL),
    (Q.split_applicant_names, Q.SPLIT_NAMES_SQL),
    (Q.flag_valid_emails, Q.VALID_EMAIL_FLAGS_SQL),
    (Q.decide_applications, Q.DECIDED_APPLICATIONS_SQL),
    (Q.accepted_applications, Q.ACCEPTED_APPLICATIONS_SQL),
    (Q.rejected_applications, Q.REJECTED_APPLICATIONS_SQL),
    (Q.assign_membership_ids, Q.MEMBERSHIP_IDS_SQL),
    (Q.membership_id_collisions, Q.MEMBERSHIP_ID_COLLISIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    n = assert_same_rows(query(spark, tables), sql, tables)
    assert n > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_run_stats_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    cols = ["etl_time", "nb_rows", "percent_valid_email", "percent_valid_mobile_number", "percent_over_18",
            "percent_succeed_application"]
    assert_same_rows(Q.application_run_stats(spark, tables), Q.RUN_STATS_WITHOUT_PATH_SQL, tables, cols)
    assert_same_rows(Q.application_run_stats(spark, tables), Q.RUN_STATS_SQL, tables)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rejection_reasons_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(Q.application_rejection_reasons(spark, tables), Q.REJECTION_REASONS_SQL, tables) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_membership_id_reissues_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(Q.membership_id_reissues(spark, tables), Q.MEMBERSHIP_ID_REISSUES_SQL, tables)


def test_membership_id_reissues_rank_across_runs(spark):
    from shoreline.operators import applications as A
    # made-up accepted rows: Lim_4f45b is shared by three people over two runs, Tan_x by one person
    rows = [("Lim_4f45b", " c@x.com", "R2"), ("Lim_4f45b", "b@x.com", "R1"), ("Lim_4f45b", "a@x.com", "R2"),
            ("Lim_4f45b", "b@x.com", "R3"), ("Tan_x", "t@x.com", "R1"), ("Tan_x", "t@x.com", "R2"),
            (None, "n@x.com", "R1")]
    accepted = spark.createDataFrame(rows, "membership_id string, email string, etl_time string")
    got = {r["email"]: (r["first_run"], r["nb_rows"], r["new_membership_id"])
           for r in A.membership_id_reissues(accepted).collect()}
    assert got == {"b@x.com": ("R1", 2, "Lim_4f45b"), "a@x.com": ("R2", 1, "Lim_4f45b-2"),
                   "c@x.com": ("R2", 1, "Lim_4f45b-3")}
