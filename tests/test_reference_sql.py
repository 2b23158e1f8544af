"""Every query with reference SQL returns the same rows as DuckDB on the raw tables."""

from __future__ import annotations

import pytest

from cinelake import runs
from cinelake.plans import analysis, audience, events, gold, publish, refine, reports
from tests.reference import assert_matches

CASES = {
    "ratings": (runs.ratings, gold.UNIFY_RATINGS_SQL),
    "enrich": (runs.enriched_block_ratings, gold.ENRICH_RATINGS_SQL),
    "customers": (runs.customer_dimension, gold.CUSTOMER_DIMENSION_SQL),
    "movies": (runs.movie_dimension, gold.MOVIE_DIMENSION_SQL),
    "fill": (runs.movie_id_fill, refine.MOVIE_ID_FILL_SQL),
    "block_ratings": (runs.block_ratings, refine.PARSE_BLOCK_RATINGS_SQL),
    "catalog": (runs.catalog, refine.TYPE_TITLE_CATALOG_SQL),
    "full_titles": (runs.catalog_full_titles, refine.CATALOG_FULL_TITLES_SQL),
    "amazon": (runs.amazon_reviews, refine.NORMALIZE_REVIEWS_SQL),
    "rejected_lines": (runs.rejected_block_lines, refine.VALIDATE_BLOCK_LINES_SQL),
    "flagged_reviews": (runs.flagged_reviews, refine.VALIDATE_REVIEWS_SQL),
    "file_summary": (runs.block_file_summary, refine.BLOCK_FILE_SUMMARY_SQL),
    "duplicate_ids": (runs.catalog_duplicate_ids, refine.CATALOG_DUPLICATE_IDS_SQL),
    "unrated": (runs.catalog_unrated_titles, refine.CATALOG_UNRATED_TITLES_SQL),
    "unmatched": (runs.unmatched_ratings, refine.UNMATCHED_RATINGS_SQL),
    "catalog_size": (runs.catalog_size, reports.CATALOG_SIZE_SQL),
    "rating_gap": (runs.rating_gap, reports.RATING_GAP_SQL),
    "top_release_year": (runs.top_release_year, reports.TOP_RELEASE_YEAR_SQL),
    "release_year_counts": (runs.release_year_counts, reports.RELEASE_YEAR_COUNTS_SQL),
    "most_reviewed": (runs.most_reviewed, reports.MOST_REVIEWED_SQL),
    "top_customers": (runs.top_customers, reports.TOP_CUSTOMERS_SQL),
    "latest_count_amazon": (runs.latest_count_amazon, reports.LATEST_COUNT_AMAZON_SQL),
    "latest_count_netflix": (runs.latest_count_netflix, reports.LATEST_COUNT_NETFLIX_SQL),
    "title_summary": (runs.title_rating_summary, analysis.TITLE_RATING_SUMMARY_SQL),
    "daily_counts": (runs.daily_rating_counts, analysis.DAILY_RATING_COUNTS_SQL),
    "monthly_trend": (runs.monthly_rating_trend, analysis.MONTHLY_RATING_TREND_SQL),
    "histogram": (runs.rating_histogram, analysis.RATING_HISTOGRAM_SQL),
    "shared_titles": (runs.shared_titles, analysis.SHARED_TITLES_SQL),
    "cross_platform": (runs.cross_platform_customers, analysis.CROSS_PLATFORM_CUSTOMERS_SQL),
    "top_per_year": (runs.top_titles_per_year, analysis.TOP_TITLES_PER_YEAR_SQL),
    "best_min_votes": (runs.best_titles_min_votes, analysis.BEST_TITLES_MIN_VOTES_SQL),
    "weekly_trend": (runs.weekly_title_trend, analysis.WEEKLY_TITLE_TREND_SQL),
    "daily_best": (runs.daily_best_titles, analysis.DAILY_BEST_TITLES_SQL),
    "missing_known_amazon": (runs.missing_from_amazon_known_titles, analysis.MISSING_FROM_AMAZON_KNOWN_SQL),
    "missing_known_netflix": (runs.missing_from_netflix_known_titles, analysis.MISSING_FROM_NETFLIX_KNOWN_SQL),
    "customers_by_source": (runs.customer_dimension_by_source, analysis.CUSTOMER_DIMENSION_BY_SOURCE_SQL),
    "movies_keyed": (runs.movie_dimension_keyed, analysis.MOVIE_DIMENSION_KEYED_SQL),
    "normalized_overlap": (runs.normalized_catalog_overlap, analysis.NORMALIZED_CATALOG_OVERLAP_SQL),
    "latest_day": (runs.latest_day_per_source, analysis.LATEST_DAY_PER_SOURCE_SQL),
    "title_variants": (runs.product_title_variants, analysis.PRODUCT_TITLE_VARIANTS_SQL),
    "dedupe_reviews": (runs.dedupe_review_rows, analysis.DEDUPE_REVIEW_ROWS_SQL),
    "publish_silver": (runs.publish_silver, publish.PUBLISH_SILVER_SQL),
    "publish_gold": (runs.publish_gold, publish.PUBLISH_GOLD_SQL),
    "partitioned_ratings": (runs.write_partitioned_ratings, gold.UNIFY_RATINGS_SQL),
    "registered_ratings": (runs.register_gold_tables, gold.UNIFY_RATINGS_SQL),
    "zone_table": (runs.write_zone_table, refine.NORMALIZE_REVIEWS_SQL),
    "quarantine_summary": (runs.quarantine_summary, refine.QUARANTINE_SUMMARY_SQL),
    "shared_titles_folded": (runs.shared_titles_folded, analysis.SHARED_TITLES_FOLDED_SQL),
    "retention": (runs.customer_retention, audience.CUSTOMER_RETENTION_SQL),
    "outside_span": (runs.ratings_outside_span, analysis.RATINGS_OUTSIDE_SPAN_SQL),
    "last_purchases": (runs.last_purchases, events.LAST_PURCHASES_SQL),
}

# The rows with nulls, repeated rows and repeated keys exercise the parsing rules.
ODD_CASES = [
    "ratings", "fill", "block_ratings", "catalog", "amazon", "rejected_lines", "flagged_reviews",
    "file_summary", "duplicate_ids", "unrated", "unmatched", "top_customers", "movies_keyed", "normalized_overlap", "dedupe_reviews",
    "quarantine_summary", "shared_titles_folded", "retention", "outside_span", "last_purchases",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, data_root, name):
    fn, sql = CASES[name]
    assert_matches(fn(spark, f"{data_root}/sf0.001"), sql, f"{data_root}/sf0.001")


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_matches(fn(spark, odd_dir), sql, odd_dir)
