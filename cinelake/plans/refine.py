"""Bronze to silver: parse rating blocks, type the catalogue, normalise reviews.

Each function maps raw DataFrames to typed ones and keeps the exact, documented
rules for dirty values, so that every raw line or row is either used or reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.parsing import (
    is_header,
    movie_id_of_header,
    rating_value,
    strict_date,
    whole_number,
)
from cinelake.operators.fill import DEFAULT_CHUNK_ROWS, fill_down

# -- rating blocks -----------------------------------------------------------------


def fill_block_headers(lines: DataFrame, chunk: str | None = None,
                       chunk_rows: int = DEFAULT_CHUNK_ROWS, by: str = "file",
                       order: str = "line_no") -> DataFrame:
    """Add ``header``: the nearest header line at or above each line of its file.

    ``lines`` has ``file``, ``line_no`` and ``value``. A header is a value ending
    with a colon; header lines get their own value, lines before a file's first
    header get null, and no file inherits another file's header. ``by`` names the
    column that identifies a file; ``chunk`` optionally names a column that splits a
    file into contiguous runs of lines (see :func:`cinelake.operators.fill_down`) and
    ``order`` a column that orders lines at least within each chunk.
    """
    own = lines.withColumn("_own_header", F.when(is_header("value"), F.col("value")))
    filled = fill_down(own, "_own_header", by=[by], order=order, output="header",
                       chunk=chunk, chunk_rows=chunk_rows)
    return filled.drop("_own_header")


def _rating_fields(value: str) -> list[Column]:
    """``customer_id``, ``ranking`` and ``date`` of a rating line, null where they don't parse."""
    fields = F.split(value, ",")
    return [
        F.get(fields, 0).alias("customer_id"),
        rating_value(F.get(fields, 1)).alias("ranking"),
        strict_date(F.get(fields, 2)).alias("date"),
    ]


def classify_block_lines(lines: DataFrame, chunk: str | None = None,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS, by: str = "file",
                         order: str = "line_no", keep: Sequence[str] = ()) -> DataFrame:
    """Every rating line with its parsed fields, its fate and the columns ``keep``.

    ``kind`` is 'header', 'rating' (all four rating fields parse) or 'rejected';
    rejected lines carry the first ``reason`` that applies: 'no_header', 'blank',
    'missing_field', 'bad_rating' or 'bad_date'.
    """
    filled = fill_block_headers(lines, chunk=chunk, chunk_rows=chunk_rows, by=by, order=order)
    parsed = filled.select(
        "file",
        "line_no",
        "value",
        "header",
        movie_id_of_header("header").alias("movie_id"),
        *_rating_fields("value"),
        F.size(F.split("value", ",")).alias("field_count"),
        *keep,
    )
    complete = (
        F.col("movie_id").isNotNull() & F.col("customer_id").isNotNull()
        & F.col("ranking").isNotNull() & F.col("date").isNotNull()
    )
    # A line whose four fields all parse is a rating even if it also ends with a
    # colon; every other colon-terminated line opens a block.
    kind = F.when(complete, "rating").when(is_header("value"), "header").otherwise("rejected")
    reason = (
        F.when(F.col("header").isNull(), "no_header")
        .when(F.col("value") == "", "blank")
        .when(F.col("field_count") < 3, "missing_field")
        .when(F.col("ranking").isNull(), "bad_rating")
        .when(F.col("date").isNull(), "bad_date")
    )
    return parsed.withColumn("kind", kind).withColumn(
        "reason", F.when(F.col("kind") == "rejected", reason)
    )


def parse_block_ratings(lines: DataFrame, chunk: str | None = None, by: str = "file",
                        order: str = "line_no", keep: Sequence[str] = ()) -> DataFrame:
    """Typed ratings, one per valid rating line, with the movie id of its block.

    Output (silver ``processed_netflix``): movie_id string, customer_id string,
    ranking int, date date. Repeated lines stay; ratings are not range-checked. The
    columns ``keep`` of ``lines`` come last.

    These are the lines of kind 'rating' in :func:`classify_block_lines`. Fields are parsed
    before the fill, as conditions on them would otherwise parse every line again.
    """
    places = dict.fromkeys([by, order, *([chunk] if chunk else []), *keep])
    parsed = lines.select(
        *places, F.when(is_header("value"), movie_id_of_header("value")).alias("_own_header"), *_rating_fields("value")
    )
    filled = fill_down(parsed, "_own_header", by=[by], order=order, output="movie_id", chunk=chunk)
    columns = ["movie_id", "customer_id", "ranking", "date"]
    return filled.dropna(subset=columns).select(*columns, *keep)


def rejected_block_lines(lines: DataFrame, chunk: str | None = None) -> DataFrame:
    """Quarantine: lines that neither open a block nor yield a rating, with a reason."""
    return (
        classify_block_lines(lines, chunk=chunk)
        .where(F.col("kind") == "rejected")
        .select("file", "line_no", "value", "reason")
    )


def block_file_summary(lines: DataFrame) -> DataFrame:
    """Load audit per file: lines, headers, distinct block movie ids, ratings, rejects.

    ``line_count = header_count + rating_count + rejected_count`` holds per file.
    """
    classified = classify_block_lines(lines)
    header = is_header("value")
    # One row per (file, header movie id or null) first, so the distinct movie count
    # is a plain count of the second level.
    per_movie = classified.groupBy(
        "file", F.when(header, movie_id_of_header("value")).alias("header_movie")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(header).alias("headers"),
        F.count_if(F.col("kind") == "rating").alias("ratings"),
        F.count_if(F.col("kind") == "rejected").alias("rejected"),
    )
    return per_movie.groupBy("file").agg(
        F.sum("lines").alias("line_count"),
        F.sum("headers").alias("header_count"),
        F.count("header_movie").alias("movie_count"),
        F.sum("ratings").alias("rating_count"),
        F.sum("rejected").alias("rejected_count"),
    )


def quarantine_summary(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows set aside by the load, per input and reason: rejected rating lines per file
    and flagged review rows, so a load can be checked at a glance."""
    rejected = (
        rejected_block_lines(lines)
        .groupBy(F.lit("rating_lines").alias("input"), F.col("file").alias("part"), "reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    flagged = (
        flag_reviews(reviews)
        .groupBy(F.lit("reviews").alias("input"), F.lit(None).cast("string").alias("part"), "reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return rejected.unionByName(flagged)


# -- title catalogue -----------------------------------------------------------------


def type_title_columns(df: DataFrame, id_col: str, year_col: str, title_col: str) -> DataFrame:
    """Type three positional catalogue fields into movie_id int, year int, title."""
    return df.select(
        whole_number(id_col).alias("movie_id"),
        whole_number(year_col).alias("year"),
        F.nullif(F.col(title_col), F.lit("")).alias("title"),
    )


def type_title_catalog(title_lines: DataFrame) -> DataFrame:
    """Silver ``netflix_movie_title`` from catalogue lines, no line filtered.

    The title is the third comma-separated field, so an unquoted comma truncates
    it, as a positional CSV read does. Empty lines are skipped; repeated ids stay.
    """
    fields = F.split(F.col("value"), ",")
    split = title_lines.where(F.col("value") != "").select(
        F.get(fields, 0).alias("c0"), F.get(fields, 1).alias("c1"), F.get(fields, 2).alias("c2")
    )
    return type_title_columns(split, "c0", "c1", "c2")


def catalog_full_titles(title_lines: DataFrame) -> DataFrame:
    """As :func:`type_title_catalog`, but the title keeps everything after the second comma."""
    fields = F.split(F.col("value"), ",", 3)
    split = title_lines.where(F.col("value") != "").select(
        F.get(fields, 0).alias("c0"), F.get(fields, 1).alias("c1"), F.get(fields, 2).alias("c2")
    )
    return type_title_columns(split, "c0", "c1", "c2")


def catalog_duplicate_ids(catalog: DataFrame) -> DataFrame:
    """Catalogue movie ids listed on two or more lines, with their distinct titles."""
    return (
        catalog.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("title").alias("title_count"))
        .where(F.col("line_count") >= 2)
    )


def catalog_unrated_titles(block_ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue movies without any parsed rating ('003' in a block counts as 3).

    title is the smallest non-null title in binary order, year the largest year.
    """
    rated = (
        block_ratings.select(whole_number("movie_id").alias("movie_id"))
        .where(F.col("movie_id").isNotNull())
        .distinct()
    )
    return (
        catalog.where(F.col("movie_id").isNotNull())
        .join(rated, "movie_id", "left_anti")
        .groupBy("movie_id")
        .agg(F.min("title").alias("title"), F.max("year").alias("year"))
    )


def unmatched_ratings(block_ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Block movie ids whose ratings find no catalogue entry, with their rating count."""
    per_movie = block_ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    ids = catalog.where(F.col("movie_id").isNotNull()).select(F.col("movie_id").alias("_catalog_id")).distinct()
    return per_movie.join(
        ids, whole_number(per_movie["movie_id"]) == F.col("_catalog_id"), "left_anti"
    )


# -- reviews -----------------------------------------------------------------------------


def normalize_reviews(reviews: DataFrame, marketplace: str = "US", keep: Sequence[str] = ()) -> DataFrame:
    """Silver ``amazon_final``: reviews of one marketplace in the common rating shape.

    customer_id is read as a 32-bit integer and written back as text, ranking and
    date follow the lenient rules, year is the review year and source 'amazon'.
    Nulls and repeated rows stay. The columns ``keep`` of ``reviews`` come last.
    """
    date = strict_date("review_date")
    return reviews.where(F.col("marketplace") == marketplace).select(
        whole_number("customer_id").cast("string").alias("customer_id"),
        F.col("product_id").alias("movie_id"),
        rating_value("star_rating").alias("ranking"),
        date.alias("date"),
        F.col("product_title").alias("title"),
        F.year(date).alias("year"),
        F.lit("amazon").alias("source"),
        *keep,
    )


def flag_reviews(reviews: DataFrame, marketplace: str = "US") -> DataFrame:
    """Quarantine: review rows that normalisation drops or leaves with null fields."""
    reason = (
        F.when(F.col("marketplace").isNull() | (F.col("marketplace") != marketplace), "not_us")
        .when(whole_number("customer_id").isNull(), "bad_customer")
        .when(rating_value("star_rating").isNull(), "bad_rating")
        .when(strict_date("review_date").isNull(), "bad_date")
        .when(F.col("product_title").isNull(), "no_title")
    )
    return (
        reviews.select("review_id", "product_id", "marketplace", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Reference SQL (DuckDB dialect) typing the raw tables rating_lines, title_lines and
# reviews into the relations block_fields (every line with its header and fields),
# block_ratings (silver processed_netflix), catalog (silver netflix_movie_title) and
# amazon (silver amazon_final without year); other reference queries append to it.
SILVER_CTE_SQL = r"""
WITH block_lines AS (
  SELECT file, line_no, value,
         last_value(CASE WHEN suffix(value, ':') THEN value END IGNORE NULLS)
           OVER (PARTITION BY file ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header,
         string_split(value, ',') AS f
  FROM rating_lines
),
block_fields AS (
  SELECT file, line_no, value, header,
         replace(header, ':', '') AS movie_id,
         f[1] AS customer_id,
         TRY_CAST(NULLIF(regexp_extract(f[2], '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*$', 1), '') AS INTEGER) AS ranking,
         CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(TRY_STRPTIME(f[3], '%Y-%m-%d') AS DATE) END AS date,
         len(f) AS field_count
  FROM block_lines
),
block_ratings AS (
  SELECT movie_id, customer_id, ranking, date
  FROM block_fields
  WHERE movie_id IS NOT NULL AND customer_id IS NOT NULL AND ranking IS NOT NULL AND date IS NOT NULL
),
catalog AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(f[1], '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1), '') AS INTEGER) AS movie_id,
         TRY_CAST(NULLIF(regexp_extract(f[2], '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1), '') AS INTEGER) AS year,
         NULLIF(f[3], '') AS title
  FROM (SELECT string_split(value, ',') AS f FROM title_lines WHERE value <> '')
),
amazon AS (
  SELECT CAST(TRY_CAST(NULLIF(regexp_extract(customer_id, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1), '') AS INTEGER) AS VARCHAR) AS customer_id,
         product_id AS movie_id,
         TRY_CAST(NULLIF(regexp_extract(star_rating, '^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*$', 1), '') AS INTEGER) AS ranking,
         CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(TRY_STRPTIME(review_date, '%Y-%m-%d') AS DATE) END AS date,
         product_title AS title,
         'amazon' AS source
  FROM reviews
  WHERE marketplace = 'US'
)
"""

_WN = r"'^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$'"
_RT = r"'^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*$'"

# Reference SQL: the block header of every rating line.
MOVIE_ID_FILL_SQL = SILVER_CTE_SQL + "SELECT file, line_no, header FROM block_lines"

# Reference SQL: typed block ratings (silver processed_netflix).
PARSE_BLOCK_RATINGS_SQL = SILVER_CTE_SQL + "SELECT * FROM block_ratings"

# Reference SQL: the typed catalogue (silver netflix_movie_title).
TYPE_TITLE_CATALOG_SQL = SILVER_CTE_SQL + "SELECT * FROM catalog"

# Reference SQL: the catalogue with titles kept whole after the second comma.
CATALOG_FULL_TITLES_SQL = """
SELECT TRY_CAST(NULLIF(regexp_extract(f[1], WN, 1), '') AS INTEGER) AS movie_id,
       TRY_CAST(NULLIF(regexp_extract(f[2], WN, 1), '') AS INTEGER) AS year,
       NULLIF(regexp_extract(value, '^[^,]*,[^,]*,(.*)$', 1), '') AS title
FROM (SELECT value, string_split(value, ',') AS f FROM title_lines WHERE value <> '')
""".replace("WN", _WN)

# Reference SQL: normalised US reviews (silver amazon_final).
NORMALIZE_REVIEWS_SQL = SILVER_CTE_SQL + """
SELECT customer_id, movie_id, ranking, date, title, CAST(year(date) AS INTEGER) AS year, source
FROM amazon
"""

# Reference SQL: rejected rating lines with the first reason that applies.
VALIDATE_BLOCK_LINES_SQL = SILVER_CTE_SQL + """
SELECT file, line_no, value,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN value = '' THEN 'blank'
            WHEN field_count < 3 THEN 'missing_field'
            WHEN ranking IS NULL THEN 'bad_rating'
            WHEN date IS NULL THEN 'bad_date' END AS reason
FROM block_fields
WHERE NOT suffix(value, ':')
  AND NOT (movie_id IS NOT NULL AND customer_id IS NOT NULL AND ranking IS NOT NULL AND date IS NOT NULL)
"""

# Reference SQL: load audit per rating file.
BLOCK_FILE_SUMMARY_SQL = SILVER_CTE_SQL + """
, k AS (SELECT file, value,
               movie_id IS NOT NULL AND customer_id IS NOT NULL AND ranking IS NOT NULL
                 AND date IS NOT NULL AS complete,
               suffix(value, ':') AS is_header
        FROM block_fields)
SELECT file, COUNT(*) AS line_count,
       COUNT(*) FILTER (WHERE is_header) AS header_count,
       COUNT(DISTINCT replace(value, ':', '')) FILTER (WHERE is_header) AS movie_count,
       COUNT(*) FILTER (WHERE complete) AS rating_count,
       COUNT(*) FILTER (WHERE NOT complete AND NOT is_header) AS rejected_count
FROM k GROUP BY file
"""

# Reference SQL: review rows flagged with the first problem that applies.
VALIDATE_REVIEWS_SQL = """
SELECT review_id, product_id, marketplace, reason FROM (
  SELECT review_id, product_id, marketplace,
         CASE WHEN marketplace IS NULL OR marketplace <> 'US' THEN 'not_us'
              WHEN TRY_CAST(NULLIF(regexp_extract(customer_id, WN, 1), '') AS INTEGER) IS NULL THEN 'bad_customer'
              WHEN TRY_CAST(NULLIF(regexp_extract(star_rating, RT, 1), '') AS INTEGER) IS NULL THEN 'bad_rating'
              WHEN NOT coalesce(regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                   OR TRY_STRPTIME(review_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
              WHEN product_title IS NULL THEN 'no_title' END AS reason
  FROM reviews) WHERE reason IS NOT NULL
""".replace("WN", _WN).replace("RT", _RT)

# Reference SQL: catalogue ids listed on several lines.
CATALOG_DUPLICATE_IDS_SQL = SILVER_CTE_SQL + """
SELECT movie_id, COUNT(*) AS line_count, COUNT(DISTINCT title) AS title_count
FROM catalog WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING COUNT(*) >= 2
"""

# Reference SQL: catalogue movies without parsed ratings.
CATALOG_UNRATED_TITLES_SQL = SILVER_CTE_SQL + """
, rated AS (SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(movie_id, WN, 1), '') AS INTEGER) AS id
            FROM block_ratings)
SELECT movie_id, MIN(title) AS title, MAX(year) AS year FROM catalog
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM rated WHERE id IS NOT NULL)
GROUP BY movie_id
""".replace("WN", _WN)

# Reference SQL: block movie ids without a catalogue entry.
UNMATCHED_RATINGS_SQL = SILVER_CTE_SQL + """
SELECT movie_id, COUNT(*) AS rating_count FROM block_ratings b
WHERE NOT EXISTS (SELECT 1 FROM catalog c
                  WHERE c.movie_id = TRY_CAST(NULLIF(regexp_extract(b.movie_id, WN, 1), '') AS INTEGER))
GROUP BY movie_id
""".replace("WN", _WN)

# Reference SQL: rejected rating lines per file and reason, flagged reviews per reason.
QUARANTINE_SUMMARY_SQL = "WITH rejected AS (" + VALIDATE_BLOCK_LINES_SQL + "), flagged AS (" + \
    VALIDATE_REVIEWS_SQL + """)
SELECT 'rating_lines' AS input, file AS part, reason, COUNT(*) AS row_count FROM rejected GROUP BY file, reason
UNION ALL
SELECT 'reviews', CAST(NULL AS VARCHAR), reason, COUNT(*) FROM flagged GROUP BY reason
"""
