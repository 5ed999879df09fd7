import pytest

from shoreline.plans import uploads as Q
from tests.helpers import assert_same_rows

CASES = [
    (Q.purge_expired_uploads, Q.RETENTION_ACTIONS_SQL),
    (Q.upload_daily_volume, Q.UPLOAD_DAILY_VOLUME_SQL),
    (Q.upload_objects, Q.UPLOAD_OBJECTS_SQL),
    (Q.duplicate_image_content, Q.DUPLICATE_IMAGE_CONTENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_kept_uploads_are_stored_once_with_their_content(spark, request, scratch, which):
    tables = request.getfixturevalue(which)
    decisions = Q.purge_expired_uploads(spark, tables, out_dir=f"{scratch}/out")
    kept = spark.read.parquet(f"{scratch}/out/kept").drop("upload_date")
    uploads = spark.read.parquet(f"{tables}/image_uploads.parquet").dropDuplicates(["upload_id"])
    expected = uploads.join(decisions.where("action = 'keep'").select("upload_id"), "upload_id", "left_semi").select(kept.columns)
    assert kept.exceptAll(expected).count() == 0 and kept.count() == expected.count() > 0
