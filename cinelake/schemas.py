"""Schemas of the raw, silver and gold tables."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINE_SCHEMA = StructType([
    StructField("file", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])

REVIEW_COLUMNS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes", "total_votes",
    "vine", "verified_purchase", "review_headline", "review_body", "review_date",
]

REVIEW_SCHEMA = StructType([StructField(c, StringType()) for c in REVIEW_COLUMNS])

# silver processed_netflix
BLOCK_RATING_SCHEMA = StructType([
    StructField("movie_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("ranking", IntegerType()),
    StructField("date", DateType()),
])

# silver netflix_movie_title
CATALOG_SCHEMA = StructType([
    StructField("movie_id", IntegerType()),
    StructField("year", IntegerType()),
    StructField("title", StringType()),
])

# gold ratings, silver amazon_final
RATINGS_COLUMNS = ["customer_id", "movie_id", "ranking", "date", "title", "year", "source"]
RATINGS_SCHEMA = StructType([
    StructField("customer_id", StringType()),
    StructField("movie_id", StringType()),
    StructField("ranking", IntegerType()),
    StructField("date", DateType()),
    StructField("title", StringType()),
    StructField("year", IntegerType()),
    StructField("source", StringType()),
])

#: A number for the raw file that a stored row comes from.
FILE_KEY = "file_key"

#: The files that a lake has taken in, with what tells whether their content has changed.
LOADED_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("kind", StringType()),
    StructField("length", LongType()),
    StructField("modified", TimestampType()),
    StructField("digest", StringType()),
])


def _with_file(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(FILE_KEY, LongType())])


#: Zone and columns of every table that refresh jobs keep.
STORED_TABLES = {
    "processed_netflix": ("silver", _with_file(BLOCK_RATING_SCHEMA)),
    "amazon_final": ("silver", _with_file(RATINGS_SCHEMA)),
    "netflix_movie_title": ("silver", CATALOG_SCHEMA),
    "ratings": ("gold", _with_file(RATINGS_SCHEMA)),
    "customer": ("gold", StructType([StructField("id", StringType())])),
    "movies": ("gold", StructType([StructField("id", StringType()), StructField("title", StringType())])),
    "loaded_files": ("_meta", LOADED_FILE_SCHEMA),
}
