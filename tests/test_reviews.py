"""Review analytics against their reference SQL, and complaints made up for the test."""

import re
import unicodedata
from collections import Counter

import pytest
from comparing import assert_same_rows, duck_for
from landing import D1, response, review_page, write_tables

from marketlake.plans import reviews as Q
from marketlake.plans import reviews_sql as S

CASES = [
    ("product_rating_summary", Q.product_rating_summary, S.PRODUCT_RATING_SUMMARY_SQL),
    ("rating_trend_monthly", Q.rating_trend_monthly, S.RATING_TREND_MONTHLY_SQL),
    ("seller_review_scorecard", Q.seller_review_scorecard, S.SELLER_REVIEW_SCORECARD_SQL),
    ("customer_review_activity", Q.customer_review_activity, S.CUSTOMER_REVIEW_ACTIVITY_SQL),
    ("top_reviewed_products", Q.top_reviewed_products, S.TOP_REVIEWED_PRODUCTS_SQL),
    ("most_helpful_reviews", Q.most_helpful_reviews, S.MOST_HELPFUL_REVIEWS_SQL),
    ("review_bursts", Q.review_bursts, S.REVIEW_BURSTS_SQL),
    ("region_review_summary", Q.region_review_summary, S.REGION_REVIEW_SUMMARY_SQL),
    ("late_reviews", Q.late_reviews, S.LATE_REVIEWS_SQL),
    ("review_price_asof", Q.review_price_asof, S.REVIEW_PRICE_ASOF_SQL),
    ("customer_cohorts", Q.customer_cohorts, S.CUSTOMER_COHORTS_SQL),
    ("orphan_facts", Q.orphan_facts, S.ORPHAN_FACTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)


def test_complaint_terms(spark, tmp_path):
    """Two spellings of one accented word are one term, and pairs cross punctuation."""
    texts = {  # review: product, rating, text
        1: (7, 1, "Pin h\u1ecfng, pin h\u1ecfng"), 2: (7, 2, unicodedata.normalize("NFD", "PIN H\u1ece\u004eG 2")), 3: (7, 5, "pin t\u1ed1t"),
        4: (7, 4, "..."), 5: (7, 3, None), 6: (7, None, "pin"), 7: (9, 1, "ch\u1eadm"), 8: (7, 9, "pin"), 9: (7, 4, ""),
    }
    pages = [
        review_page(p, D1, p, 1, 1, [{"id": i, "product_id": p, "rating": r, "content": t} for i, (q, r, t) in texts.items() if q == p])
        for p in (7, 9)
    ]
    products = [response(1, D1, 7, 1, {"id": 7, "categories": {"id": 70}})]
    got = Q.complaint_terms(spark, write_tables(spark, tmp_path, review_pages=pages, product_pages=products)).collect()

    counts, totals = Counter(), Counter()
    for product, rating, text in texts.values():
        words = re.findall(r"\w+", unicodedata.normalize("NFC", text or "").lower())
        if words and rating in range(1, 6):
            group = (70 if product == 7 else None, rating <= 2)
            totals[group] += 1
            counts.update((*group, t) for t in {*words, *map(" ".join, zip(words, words[1:]))})
    want = {}
    for (category, low, term), n in counts.items():
        if low:
            other = counts[category, False, term]
            want[category, term] = (n, other, (n + 1) / (totals[category, True] + 2) / ((other + 1) / (totals[category, False] + 2)))
    assert {(r.category_id, r.term): (r.low_reviews, r.other_reviews, pytest.approx(r.lift)) for r in got} == want
    assert len(got) == len(want) and (70, "h\u1ecfng pin") in want
