"""Silver to gold: enrich block ratings, unify both sources, derive dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.parsing import whole_number
from cinelake.plans.refine import (
    SILVER_CTE_SQL,
    normalize_reviews,
    parse_block_ratings,
    type_title_catalog,
)
from cinelake.schemas import RATINGS_COLUMNS


def enrich_ratings(block_ratings: DataFrame, catalog: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Attach catalogue title and release year to block ratings; tag 'netflix'.

    The join matches the block movie id read as an integer ('003' matches 3) and
    keeps the original id text. A catalogue id listed twice doubles its ratings; a
    rating without a catalogue entry keeps null title and year. Adaptive execution
    chooses the join from measured sizes: it broadcasts a small catalogue, or shuffles
    and splits the hot movie's partition. The columns ``keep`` of the ratings come last.
    """
    titles = catalog.where(F.col("movie_id").isNotNull()).select(
        F.col("movie_id").alias("_catalog_id"), "title", "year"
    )
    keyed = block_ratings.withColumn("_movie_int", whole_number("movie_id"))
    joined = keyed.join(titles, F.col("_movie_int") == F.col("_catalog_id"), "left")
    return joined.select(
        "customer_id", "movie_id", "ranking", "date", "title", "year", F.lit("netflix").alias("source"), *keep
    )


def unify_ratings(netflix: DataFrame, amazon: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Gold ``ratings``: the bag union of both sources, nothing deduplicated."""
    return netflix.select(*RATINGS_COLUMNS, *keep).unionByName(amazon.select(*RATINGS_COLUMNS, *keep))


def laid_out_by_date(ratings: DataFrame) -> DataFrame:
    """Ratings dealt out and sorted for storing, so that a reader of one source's recent days
    skips most files, row groups and pages.

    Rows of one source and month come together; adaptive execution splits crowded months
    over several tasks and merges small ones.
    """
    months = ratings.withColumn("_month", F.trunc("date", "month")).hint("rebalance", "source", "_month")
    return months.drop("_month").sortWithinPartitions("source", "date")


def build_ratings(rating_lines: DataFrame, title_lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Gold ``ratings`` straight from the three raw inputs."""
    netflix = enrich_ratings(parse_block_ratings(rating_lines), type_title_catalog(title_lines))
    return unify_ratings(netflix, normalize_reviews(reviews))


def customer_dimension(ratings: DataFrame) -> DataFrame:
    """Gold ``customer``: distinct customer ids over both sources (equal ids merge)."""
    return ratings.select(F.col("customer_id").alias("id")).distinct()


def movie_dimension(ratings: DataFrame) -> DataFrame:
    """Gold ``movies``: distinct (movie id, title) pairs; an id may repeat."""
    return ratings.select(F.col("movie_id").alias("id"), "title").distinct()


# Reference SQL (DuckDB dialect) deriving gold ratings from the raw tables; other
# reference queries append to it.
RATINGS_CTE_SQL = SILVER_CTE_SQL + r"""
, netflix AS (
  SELECT b.customer_id, b.movie_id, b.ranking, b.date, c.title, c.year, 'netflix' AS source
  FROM block_ratings b
  LEFT JOIN catalog c
    ON TRY_CAST(NULLIF(regexp_extract(b.movie_id, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1), '') AS INTEGER) = c.movie_id
),
ratings AS (
  SELECT customer_id, movie_id, ranking, date, title, year, source FROM netflix
  UNION ALL
  SELECT customer_id, movie_id, ranking, date, title, CAST(year(date) AS INTEGER) AS year, source
  FROM amazon
)
"""

# Reference SQL: the gold ratings table itself.
UNIFY_RATINGS_SQL = RATINGS_CTE_SQL + "SELECT * FROM ratings"

# Reference SQL: the customer dimension.
CUSTOMER_DIMENSION_SQL = RATINGS_CTE_SQL + "SELECT DISTINCT customer_id AS id FROM ratings"

# Reference SQL: the movie dimension.
MOVIE_DIMENSION_SQL = RATINGS_CTE_SQL + "SELECT DISTINCT movie_id AS id, title FROM ratings"

# Reference SQL: block ratings joined to the catalogue.
ENRICH_RATINGS_SQL = RATINGS_CTE_SQL + "SELECT * FROM netflix"
