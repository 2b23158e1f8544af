"""Ready-to-run jobs: each takes a session and the folder of raw landing tables.

Every function reads ``rating_lines``, ``title_lines`` and ``reviews`` (Parquet)
from ``data_dir`` and returns the answer as a DataFrame. Reports that need ratings only
also take a lake's root and read the published ratings. Functions that publish
tables write them under a fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans import (
    analysis,
    audience,
    cleaning,
    estimates,
    events,
    forecast,
    gold,
    history,
    identity,
    market,
    model,
    publish,
    refine,
    reports,
    scores,
)
from cinelake.session import scratch_path
from cinelake.sources import tables, zones


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold ratings: the published ones if ``data_dir`` is a lake, else built from its raw tables."""
    stored = publish.stored_ratings(spark, data_dir)
    return _built_ratings(spark, data_dir) if stored is None else stored


def _built_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.build_ratings(
        tables.rating_lines(spark, data_dir),
        tables.title_lines(spark, data_dir),
        tables.reviews(spark, data_dir),
    )


def _latest_ratings(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Ratings that include those of the source's latest day.

    Of published ratings it returns that day alone: finding the date reads two columns,
    and the scan then skips files and row groups of other days.
    """
    stored = publish.stored_ratings(spark, data_dir)
    if stored is None:
        return _built_ratings(spark, data_dir)
    of_source = stored.where(F.col("source") == source)
    latest = of_source.agg(F.max("date")).first()[0]
    return of_source.where(F.col("date") == F.lit(latest).cast("date"))


def _missing_from(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    stored = publish.stored_ratings(spark, data_dir)
    if stored is None:
        return reports.missing_from(_built_ratings(spark, data_dir), source)
    return reports.missing_from_stored(stored, source)


# -- reports -------------------------------------------------------------------------


def catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null titles each source offers."""
    return reports.catalog_size(ratings(spark, data_dir))


def catalog_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of the retailer's distinct titles that the subscription service also has."""
    return reports.catalog_overlap(ratings(spark, data_dir))


def rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute gap between the sources' averages of per-title mean ratings."""
    return reports.rating_gap(ratings(spark, data_dir))


def top_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year with the most distinct subscription titles."""
    return reports.top_release_year(ratings(spark, data_dir))


def missing_from_amazon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-rated titles the retailer does not carry (SQL NOT IN rules)."""
    return _missing_from(spark, data_dir, reports.AMAZON)


def missing_from_netflix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-rated titles the subscription service does not carry (SQL NOT IN rules)."""
    return _missing_from(spark, data_dir, reports.NETFLIX)


def most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten titles with the most ratings across both sources."""
    return reports.most_reviewed(ratings(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five customers per source who rated the most distinct titles."""
    return reports.top_customers(ratings(spark, data_dir))


def latest_count_amazon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles rated on the retailer's latest rating day."""
    return reports.latest_day_title_count(_latest_ratings(spark, data_dir, reports.AMAZON), reports.AMAZON)


def latest_best_amazon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best retailer titles by rating sum on its latest day (mean at least 4.50)."""
    return reports.latest_day_best_titles(_latest_ratings(spark, data_dir, reports.AMAZON), reports.AMAZON)


def latest_count_netflix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct titles rated on the subscription service's latest rating day."""
    return reports.latest_day_title_count(_latest_ratings(spark, data_dir, reports.NETFLIX), reports.NETFLIX)


def latest_best_netflix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best subscription titles by rating sum on its latest day (mean at least 4.50)."""
    return reports.latest_day_best_titles(_latest_ratings(spark, data_dir, reports.NETFLIX), reports.NETFLIX)


#: The twelve reports by the names they have in the market report.
MARKET_REPORTS = {
    "q01_catalog_size": catalog_size,
    "q02_catalog_overlap": catalog_overlap,
    "q03_rating_gap": rating_gap,
    "q04_top_release_year": top_release_year,
    "q05_missing_from_amazon": missing_from_amazon,
    "q06_missing_from_netflix": missing_from_netflix,
    "q07_most_reviewed": most_reviewed,
    "q08_top_customers": top_customers,
    "q09_latest_count_amazon": latest_count_amazon,
    "q10_latest_best_amazon": latest_best_amazon,
    "q11_latest_count_netflix": latest_count_netflix,
    "q12_latest_best_netflix": latest_best_netflix,
}


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the twelve reports, all read from one published state of gold.

    Given raw tables, it publishes gold first; given a lake, it reads what is there.
    """
    lake = data_dir
    if publish.stored_ratings(spark, data_dir) is None:
        lake = scratch_path(spark, "lake")
        publish.publish_gold_tables(ratings(spark, data_dir), lake)
    return market.market_report({name: report(spark, lake) for name, report in MARKET_REPORTS.items()})


def release_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscription titles and ratings per release year."""
    return reports.release_year_counts(ratings(spark, data_dir))


# -- silver ----------------------------------------------------------------------------


def block_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings parsed from the block-structured rating lines."""
    return refine.parse_block_ratings(tables.rating_lines(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed title catalogue (movie id, release year, title)."""
    return refine.type_title_catalog(tables.title_lines(spark, data_dir))


def movie_id_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating line with the nearest block header above it in its file."""
    return refine.fill_block_headers(tables.rating_lines(spark, data_dir)).select("file", "line_no", "header")


def catalog_full_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed catalogue with titles kept whole across commas."""
    return refine.catalog_full_titles(tables.title_lines(spark, data_dir))


def amazon_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """US retailer reviews in the common rating shape."""
    return refine.normalize_reviews(tables.reviews(spark, data_dir))


def enriched_block_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block ratings with catalogue title and release year, tagged netflix."""
    return gold.enrich_ratings(block_ratings(spark, data_dir), catalog(spark, data_dir))


def block_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load audit per rating file: lines, headers, movies, ratings, rejects."""
    return refine.block_file_summary(tables.rating_lines(spark, data_dir))


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movie ids listed on more than one line."""
    return refine.catalog_duplicate_ids(catalog(spark, data_dir))


def catalog_unrated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies without any parsed rating."""
    return refine.catalog_unrated_titles(block_ratings(spark, data_dir), catalog(spark, data_dir))


def unmatched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block movie ids without a catalogue entry, with their rating counts."""
    return refine.unmatched_ratings(block_ratings(spark, data_dir), catalog(spark, data_dir))


# -- analyses ----------------------------------------------------------------------------


def title_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and title: volume, rated rows, mean, raters, first and last day."""
    return analysis.title_rating_summary(ratings(spark, data_dir))


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per source and day."""
    return analysis.daily_rating_counts(ratings(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, mean and active customers per source, with the previous month's volume."""
    return analysis.monthly_rating_trend(ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value and source, with their share of the source."""
    return analysis.rating_histogram(ratings(spark, data_dir))


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles on both platforms with each side's volume and mean."""
    return analysis.shared_titles(ratings(spark, data_dir))


def shared_titles_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles on both platforms after folding case, spacing, Unicode form and editions."""
    return analysis.shared_titles_folded(ratings(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first rating who still rate in each later month."""
    return audience.customer_retention(ratings(spark, data_dir))


def launch_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty titles that together please the most customers of both platforms."""
    return audience.launch_catalog(ratings(spark, data_dir))


def recommend_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen titles for every subscription customer."""
    return audience.recommend_titles(ratings(spark, data_dir))


def market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue sizes, overlap and rating gap as they stood at the end of every month."""
    return history.market_history(ratings(spark, data_dir))


def fair_title_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title scores freed from how generous their raters and platforms are."""
    return scores.fair_title_scores(ratings(spark, data_dir))


def forecast_title_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each subscription title will be rated in the coming three months."""
    return forecast.forecast_title_demand(ratings(spark, data_dir))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected ratings; rows that can't be corrected are set aside in a fresh lake."""
    return cleaning.clean_ratings(
        tables.rating_lines(spark, data_dir), tables.title_lines(spark, data_dir), tables.reviews(spark, data_dir),
        scratch_path(spark, "clean"),
    )


def ratings_outside_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings dated outside the span that their source is documented to cover."""
    return analysis.ratings_outside_span(ratings(spark, data_dir))


def last_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of the log with the last purchase value up to it."""
    return events.last_purchases(tables.load_table(spark, data_dir, "event_log"))


def cross_platform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids active on both platforms, with their activity on each."""
    return analysis.cross_platform_customers(ratings(spark, data_dir))


def top_titles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most-rated titles per source and rating year."""
    return analysis.top_titles_per_year(ratings(spark, data_dir))


def best_titles_min_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best mean-rated titles per source among titles with at least 50 ratings."""
    return analysis.best_titles_min_votes(ratings(spark, data_dir))


def weekly_title_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly subscription ratings per title with a trailing four-week total."""
    return analysis.weekly_title_trend(ratings(spark, data_dir))


def daily_best_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every source and day, the ten best titles by rating sum."""
    return analysis.daily_best_titles(ratings(spark, data_dir))


def missing_from_amazon_known_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-rated titles the retailer lacks, null titles ignored."""
    return analysis.missing_known_titles(ratings(spark, data_dir), reports.AMAZON)


def missing_from_netflix_known_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-rated titles the subscription service lacks, null titles ignored."""
    return analysis.missing_known_titles(ratings(spark, data_dir), reports.NETFLIX)


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ids across both sources."""
    return gold.customer_dimension(ratings(spark, data_dir))


def movie_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (movie id, title) pairs of the ratings."""
    return gold.movie_dimension(ratings(spark, data_dir))


def customer_dimension_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per source with their volume and first and last day."""
    return analysis.customer_dimension_by_source(ratings(spark, data_dir))


def movie_dimension_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source and movie id with its most used title."""
    return analysis.movie_dimension_keyed(ratings(spark, data_dir))


def normalized_catalog_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue overlap after folding case, white space and Unicode form."""
    return analysis.normalized_catalog_overlap(ratings(spark, data_dir))


def latest_day_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's latest rating day with its volume and distinct titles."""
    return analysis.latest_day_per_source(ratings(spark, data_dir))


def product_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailer products under several titles and titles under several products."""
    return analysis.product_title_variants(tables.reviews(spark, data_dir))


def dedupe_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct review rows with their number of copies."""
    return analysis.dedupe_review_rows(tables.reviews(spark, data_dir))


def rejected_block_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that neither open a block nor yield a rating, with a reason."""
    return refine.rejected_block_lines(tables.rating_lines(spark, data_dir))


def flagged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows dropped or left with null fields by normalising, with a reason."""
    return refine.flag_reviews(tables.reviews(spark, data_dir))


# -- published tables ---------------------------------------------------------------------


def _lake(spark: SparkSession) -> str:
    return scratch_path(spark, "lake")


def _published(df: DataFrame, zone: str, name: str) -> DataFrame:
    return zones.write_and_read(df, _lake(df.sparkSession), zone, name)


def published_block_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver processed_netflix, written and read back."""
    return _published(block_ratings(spark, data_dir), publish.SILVER, "processed_netflix")


def published_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver netflix_movie_title, written and read back."""
    return _published(catalog(spark, data_dir), publish.SILVER, "netflix_movie_title")


def published_amazon_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver amazon_final, written and read back."""
    return _published(amazon_reviews(spark, data_dir), publish.SILVER, "amazon_final")


def published_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold ratings, written and read back."""
    return _published(ratings(spark, data_dir), publish.GOLD, "ratings")


def published_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold customer dimension, written and read back."""
    return _published(customer_dimension(spark, data_dir), publish.GOLD, "customer")


def published_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold movie dimension, written and read back."""
    return _published(movie_dimension(spark, data_dir), publish.GOLD, "movies")


def quarantined_block_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of rejected rating lines, written and read back."""
    return _published(rejected_block_lines(spark, data_dir), "quarantine", "block_lines")


def quarantined_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of flagged reviews, written and read back."""
    return _published(flagged_reviews(spark, data_dir), "quarantine", "reviews")


def publish_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three silver tables; one row per table with its row count."""
    return publish.publish_silver(
        tables.rating_lines(spark, data_dir), tables.title_lines(spark, data_dir),
        tables.reviews(spark, data_dir), _lake(spark),
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold ratings, customer and movies; one row per table with its row count."""
    return publish.publish_gold_tables(ratings(spark, data_dir), _lake(spark))


def write_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised reviews written twice to one zone table (one copy remains), read back."""
    root = _lake(spark)
    rows = amazon_reviews(spark, data_dir)
    zones.save_table(rows, root, publish.SILVER, "amazon_final")
    return zones.write_and_read(rows, root, publish.SILVER, "amazon_final")


def write_partitioned_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold ratings stored partitioned by source and read back."""
    return publish.write_partitioned_ratings(ratings(spark, data_dir), _lake(spark))


def register_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, register it by name (twice, to show it is idempotent), query by name."""
    root = _lake(spark)
    publish.publish_gold_tables(ratings(spark, data_dir), root)
    database = "ratings_lake_" + root.rstrip("/").rsplit("-", 1)[-1][:12]
    location = f"{root}/_databases/{database}"
    publish.register_gold_tables(spark, database, root, location)
    return publish.register_gold_tables(spark, database, root, location)


# -- estimates, identity and model -------------------------------------------------------


def approx_distinct_customers_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per source and title."""
    return estimates.approx_distinct_customers_per_title(ratings(spark, data_dir))


def approx_distinct_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct customers and titles per source."""
    return estimates.approx_distinct_per_source(ratings(spark, data_dir))


def approx_title_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of ratings per title, per source."""
    return estimates.approx_title_count_quantiles(ratings(spark, data_dir))


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles holding at least one percent of all ratings, found in one pass."""
    return estimates.approx_top_titles(ratings(spark, data_dir))


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one percent Bernoulli sample of ratings, stratified by source."""
    return estimates.sample_ratings(ratings(spark, data_dir))


def title_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of movie ids of both sources that share a folded title."""
    return identity.title_identity_clusters(ratings(spark, data_dir))


def rating_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-model and per-title-mean errors on each source's last 90 days."""
    return model.rating_model_rmse(ratings(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rating lines and flagged reviews per input and reason."""
    return refine.quarantine_summary(tables.rating_lines(spark, data_dir), tables.reviews(spark, data_dir))
