"""Crawl health, checks, calendar probes and request planning against reference SQL."""

import pytest
from comparing import assert_same_rows, duck_for

from marketlake.plans import crawl as Q
from marketlake.plans import crawl_sql as S

CASES = [
    ("response_status_summary", Q.response_status_summary, S.RESPONSE_STATUS_SUMMARY_SQL),
    ("late_landings", Q.late_landings, S.LATE_LANDINGS_SQL),
    ("payload_field_drift", Q.payload_field_drift, S.PAYLOAD_FIELD_DRIFT_SQL),
    ("dimension_conflicts", Q.dimension_conflicts, S.DIMENSION_CONFLICTS_SQL),
    ("key_violations", Q.key_violations, S.KEY_VIOLATIONS_SQL),
    ("calendar_missing_dates", Q.calendar_missing_dates, S.CALENDAR_MISSING_DATES_SQL),
    ("calendar_probe", Q.calendar_probe, S.CALENDAR_PROBE_SQL),
    ("lookup_by_ids", Q.lookup_by_ids, S.LOOKUP_BY_IDS_SQL),
    ("sample_ids", Q.sample_ids, S.SAMPLE_IDS_SQL),
    ("pending_requests", Q.pending_requests, S.PENDING_REQUESTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)


def test_sample_is_exact_size_and_stable(spark, sf_dir):
    a = [r[0] for r in Q.sample_ids(spark, sf_dir, seed="s", n=7).collect()]
    b = [r[0] for r in Q.sample_ids(spark, sf_dir, seed="s", n=7).repartition(3).collect()]
    assert len(a) == 7 and len(set(a)) == 7 and sorted(a) == sorted(b)
    assert Q.sample_ids(spark, sf_dir, seed="s", n=0).count() == 0


def test_json_scan_infers_nested_schema(spark, small_dir):
    df = Q.json_scan(spark, small_dir)
    body = dict((f.name, f.dataType.typeName()) for f in df.schema["body"].dataType.fields)
    assert body["current_seller"] == "struct" and body["id"] == "long"
    assert df.count() > 0
