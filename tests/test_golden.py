"""End to end on a small hand-made example: raw lines to gold ratings and reports."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from cinelake.plans import gold, refine, reports
from tests.conftest import line_table, review_table, rows_of
from tests.golden import EXPECTED_RATINGS, RATING_FILES, REVIEWS, TITLE_FILES


@pytest.fixture(scope="module")
def ratings(spark):
    return gold.build_ratings(
        line_table(spark, RATING_FILES), line_table(spark, TITLE_FILES), review_table(spark, REVIEWS)
    ).cache()


def test_silver_counts(spark):
    assert refine.parse_block_ratings(line_table(spark, RATING_FILES)).count() == 6
    assert refine.type_title_catalog(line_table(spark, TITLE_FILES)).count() == 5
    assert refine.normalize_reviews(review_table(spark, REVIEWS)).count() == 6


def test_ratings(ratings):
    assert Counter(tuple(r) for r in ratings.collect()) == Counter(EXPECTED_RATINGS)


def test_dimensions(ratings):
    assert gold.customer_dimension(ratings).count() == 5
    assert gold.movie_dimension(ratings).count() == 9


def test_reports(ratings):
    assert rows_of(reports.catalog_size(ratings)) == [("amazon", 4), ("netflix", 4)]
    assert rows_of(reports.catalog_overlap(ratings)) == [(25.0,)]
    assert round(reports.rating_gap(ratings).first()[0], 6) == round(11 / 3 - 7 / 2, 6)
    assert rows_of(reports.top_release_year(ratings)) == [(2001, 2)]
    assert rows_of(reports.missing_from_amazon(ratings)) == [("Beta",), ("Gamma",)]
    assert rows_of(reports.missing_from_netflix(ratings)) == [("Omega",)]
    top = [tuple(r) for r in reports.most_reviewed(ratings).collect()]
    assert top[0] == ("Alpha", 6)
    assert sorted(top[1:]) == sorted(
        (t, 1) for t in ["Beta", "Delta", "Gamma", "Omega", "Omega (DVD)", "gamma"]
    )
    assert [tuple(r) for r in reports.top_customers(ratings).collect()] == [
        ("Amazon", "20", 2), ("Amazon", "21", 2), ("Amazon", "10", 1),
        ("Netflix", "10", 3), ("Netflix", "11", 2), ("Netflix", "12", 1),
    ]
    assert reports.latest_day_title_count(ratings, "amazon").first()[0] == 3
    assert [tuple(r) for r in reports.latest_day_best_titles(ratings, "amazon").collect()] == [
        ("Alpha", 9, 2, Decimal("4.50")), ("Omega", 5, 1, Decimal("5.00"))
    ]
    assert reports.latest_day_title_count(ratings, "netflix").first()[0] == 3
    assert [tuple(r) for r in reports.latest_day_best_titles(ratings, "netflix").collect()] == [
        ("Alpha", 9, 2, Decimal("4.50"))
    ]


def test_rerun_is_stable(spark, ratings):
    again = gold.build_ratings(
        line_table(spark, RATING_FILES), line_table(spark, TITLE_FILES), review_table(spark, REVIEWS)
    )
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in ratings.collect())
