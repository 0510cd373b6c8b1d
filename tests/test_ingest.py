"""Ingest queries against their reference SQL, on the regular and the odd tables."""

import pytest
from comparing import assert_same_rows, duck_for

from marketlake.plans import ingest as I
from marketlake.plans import ingest_sql as S
from marketlake.sources import payloads as P

CASES = [
    ("latest_attempts", I.latest_attempts, S.LATEST_ATTEMPTS_SQL),
    ("plan_pages", I.plan_pages, S.PLAN_PAGES_SQL),
    ("listing_product_ids", I.listing_product_ids, S.LISTING_PRODUCT_IDS_SQL),
    ("product_details", I.product_details, S.PRODUCT_DETAILS_SQL),
    ("review_records", I.review_records, S.REVIEW_RECORDS_SQL),
    ("complete_reviews", I.complete_reviews, S.COMPLETE_REVIEWS_SQL),
    ("ingest_rejects", I.ingest_rejects, S.INGEST_REJECTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)


def test_a_body_is_one_object_or_bad_json(spark):
    """Bodies made up for the test: junk behind an object, blanks around one."""
    bodies = {
        '{"id": 1}{"id": 2}': False, '{"id": 1} xx }': False, '{"id": 1}, {"id": 2}': False, '[{"id": 1}]': False,
        '{"id": 1}, "#end#"': False, '{"id": ': False, "": False, " " * 5000 + '{"id": 1}' + " " * 5000: True, '{"id": 1}': True,
    }
    rows = spark.createDataFrame([(b, 200) for b in bodies], "body string, status int")
    got = rows.select("body", P.is_ok_object(rows["status"]).alias("ok")).collect()
    assert {r.body: r.ok for r in got} == bodies
