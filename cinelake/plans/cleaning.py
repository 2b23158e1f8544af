"""Ratings with the raw data's nulls and inconsistencies corrected instead of passed on.

The plain refinement keeps dirty values as delivered: blocks end with their file, titles are cut
at commas, copies stay. Here they are put right where the data tells how, and a row that can't
be put right is set aside with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.parsing import is_header, movie_id_of_header, rating_value, strict_date, whole_number
from cinelake.functions.text import composed
from cinelake.plans.refine import fill_block_headers
from cinelake.schemas import RATINGS_COLUMNS
from cinelake.sources import zones

QUARANTINE = "rating_quarantine"


def stripped(c: Column | str) -> Column:
    """The text without surrounding spaces, tabs and carriage returns."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\r"))


def without_leading_zeros(c: Column) -> Column:
    """'007' -> '7' and '000' -> '0'."""
    return F.regexp_replace(c, "^0+(?=[0-9])", "")


def any_date(c: Column) -> Column:
    """A valid calendar date written yyyy-MM-dd or MM/dd/yyyy, else null."""
    return strict_date(F.regexp_replace(c, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2"))


def _problem(customer_id: Column, ranking: Column, date: Column) -> Column:
    """The first reason to set a row aside, or null."""
    return (
        F.when(~F.coalesce(customer_id.rlike(r"^[0-9]+\z"), F.lit(False)), "bad_customer")
        .when(~F.coalesce(ranking.between(1, 5), F.lit(False)), "bad_rating")
        .when(date.isNull(), "bad_date")
    )


def continued_blocks(lines: DataFrame) -> DataFrame:
    """Stripped ``lines`` with their block's ``header``; a block runs on into the next file.

    Files follow each other by the number in their name. Each file is filled by itself, and a
    table of one row per file carries the last header on.
    """
    lines = lines.select("file", "line_no", stripped("value").alias("value"))
    number = F.nullif(F.regexp_extract("file", "([0-9]+)", 1), F.lit("")).cast("decimal(38,0)")
    ends = lines.groupBy("file").agg(
        F.max_by("value", F.when(is_header("value"), F.col("line_no"))).alias("end")
    )
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("file", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    return fill_block_headers(lines).join(carried, "file", "left").select(
        "file", "line_no", "value", F.coalesce("header", "carried").alias("header")
    )


def clean_block_ratings(lines: DataFrame) -> DataFrame:
    """Every line that isn't a header, typed, with the ``reason`` it is set aside for or null."""
    fields = F.split("value", ",")
    field = lambda i: stripped(F.get(fields, F.lit(i)))
    typed = continued_blocks(lines).select(
        "file", "line_no", "value", "header",
        without_leading_zeros(stripped(movie_id_of_header("header"))).alias("movie_id"),
        field(0).alias("customer_id"), rating_value(field(1)).alias("ranking"), any_date(field(2)).alias("date"),
    )
    problem = _problem(F.col("customer_id"), F.col("ranking"), F.col("date"))
    reason = F.when(F.col("header").isNull(), "no_block").otherwise(problem)
    # A line whose fields are all valid is a rating even if it ends with a colon.
    return typed.withColumn("reason", reason).where(~is_header("value") | F.col("reason").isNull())


def clean_catalog(title_lines: DataFrame) -> DataFrame:
    """One row per movie, from its first line, with the whole title."""
    lines = title_lines.select("file", "line_no", stripped("value").alias("value"))
    fields = F.split("value", ",", 3)
    field = lambda i: stripped(F.get(fields, F.lit(i)))
    typed = lines.select(
        whole_number(field(0)).alias("number"),
        F.struct("file", "line_no").alias("place"),
        F.struct(whole_number(field(1)).alias("year"), F.nullif(field(2), F.lit("")).alias("title")).alias("movie"),
    )
    first = typed.where(F.col("number").isNotNull()).groupBy("number").agg(F.min_by("movie", "place").alias("movie"))
    return first.select("number", composed("movie.title").alias("title"), F.col("movie.year").alias("year"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Every US review, typed, with the ``reason`` it is set aside for or null.

    A missing title becomes the one that most reviews of the product give, the smallest of
    several; null if none has a title.
    """
    typed = reviews.where(stripped("marketplace").rlike(r"^[Uu][Ss]\z")).select(
        "review_id", composed(stripped("product_id")).alias("movie_id"), stripped("customer_id").alias("customer_id"),
        rating_value(stripped("star_rating")).alias("ranking"), any_date(stripped("review_date")).alias("date"),
        F.nullif(composed(stripped("product_title")), F.lit("")).alias("own_title"),
    )
    counts = typed.where(F.col("own_title").isNotNull()).groupBy("movie_id", "own_title").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("movie_id").agg(F.min(F.struct(-F.col("n"), "own_title"))["own_title"].alias("usual_title"))
    return typed.join(usual, "movie_id", "left").withColumn(
        "reason", _problem(F.col("customer_id"), F.col("ranking"), F.col("date"))
    ).withColumn("title", F.coalesce("own_title", "usual_title")).drop("own_title", "usual_title")


def clean_ratings(rating_lines: DataFrame, title_lines: DataFrame, reviews: DataFrame, root: str) -> DataFrame:
    """Corrected ratings of both platforms, each once; what can't be corrected is set aside.

    Rows without a block, an all-digit customer id, a ranking from 1 to 5 or a valid date go to
    the silver table ``rating_quarantine`` of the lake at ``root``, with ``input``, the ``place``
    they came from and the first ``reason``.
    """
    spark = rating_lines.sparkSession
    lines = zones.write_and_read(clean_block_ratings(rating_lines), root, "silver", "clean_block_lines")
    typed_reviews = zones.write_and_read(clean_reviews(reviews), root, "silver", "clean_reviews")
    aside = lines.select(
        F.lit("rating_lines").alias("input"), F.concat_ws(":", "file", "line_no").alias("place"), "reason"
    ).unionByName(typed_reviews.select(F.lit("reviews").alias("input"), F.col("review_id").alias("place"), "reason"))
    zones.save_table(aside.where(F.col("reason").isNotNull()), root, "silver", QUARANTINE)
    customer = without_leading_zeros(F.col("customer_id")).alias("customer_id")
    # Copies go before the join, which would only multiply the work on them.
    block_ratings = lines.where(F.col("reason").isNull()).select("movie_id", customer, "ranking", "date").distinct()
    netflix = block_ratings.join(
        clean_catalog(title_lines), whole_number("movie_id") == F.col("number"), "left"
    ).withColumn("source", F.lit("netflix"))
    amazon = typed_reviews.where(F.col("reason").isNull()).select(
        customer, "movie_id", "ranking", "date", "title", F.year("date").alias("year"), F.lit("amazon").alias("source")
    ).distinct()
    return netflix.select(*RATINGS_COLUMNS).unionByName(amazon.select(*RATINGS_COLUMNS))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rows that :func:`clean_ratings` set aside in the lake at ``root``."""
    return zones.load_table(spark, root, "silver", QUARANTINE)


# Reference SQL: corrected ratings of both platforms.
CLEAN_RATINGS_SQL = r"""
WITH stripped AS (
  SELECT file, line_no, trim(nfc_normalize(value), E' \t\r') AS value,
         CAST(NULLIF(regexp_extract(file, '([0-9]+)', 1), '') AS BIGINT) AS file_no
  FROM rating_lines
),
lines AS (
  SELECT value, string_split(value, ',') AS f,
         last_value(CASE WHEN suffix(value, ':') THEN value END IGNORE NULLS)
           OVER (ORDER BY file_no NULLS FIRST, file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header
  FROM stripped
),
typed AS (
  SELECT regexp_replace(trim(replace(header, ':', ''), E' \t\r'), '^0+([0-9])', '\1') AS movie_id,
         trim(f[1], E' \t\r') AS customer, trim(f[2], E' \t\r') AS stars, trim(f[3], E' \t\r') AS day,
         'netflix' AS source, CAST(NULL AS VARCHAR) AS title
  FROM lines WHERE header IS NOT NULL
),
us AS (
  SELECT trim(nfc_normalize(product_id), E' \t\r') AS movie_id, trim(customer_id, E' \t\r') AS customer,
         trim(star_rating, E' \t\r') AS stars, trim(review_date, E' \t\r') AS day, 'amazon' AS source,
         NULLIF(trim(nfc_normalize(product_title), E' \t\r'), '') AS title
  FROM reviews WHERE upper(trim(marketplace, E' \t\r')) = 'US'
),
usual AS (
  SELECT movie_id, title FROM (SELECT movie_id, title, COUNT(*) AS n FROM us WHERE title IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, title) = 1
),
every AS (
  SELECT * FROM typed UNION ALL
  SELECT us.movie_id, customer, stars, day, source, coalesce(us.title, usual.title) FROM us LEFT JOIN usual USING (movie_id)
),
dated AS (
  SELECT movie_id, regexp_replace(customer, '^0+([0-9])', '\1') AS customer_id, source, title,
         TRY_CAST(NULLIF(regexp_extract(stars, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS ranking,
         CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(day, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(day, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(day, '%m/%d/%Y') AS DATE)
         END AS date
  FROM every WHERE regexp_full_match(customer, '[0-9]+')
),
catalog AS (
  SELECT TRY_CAST(trim(f[1], E' \t\r') AS INTEGER) AS number, TRY_CAST(trim(f[2], E' \t\r') AS INTEGER) AS year,
         NULLIF(trim(regexp_extract(value, '^[^,]*,[^,]*,(.*)$', 1), E' \t\r'), '') AS title
  FROM (SELECT file, line_no, nfc_normalize(value) AS value, string_split(value, ',') AS f FROM title_lines)
  QUALIFY number IS NOT NULL AND row_number() OVER (PARTITION BY number ORDER BY file, line_no) = 1
)
SELECT DISTINCT customer_id, movie_id, ranking, date,
       CASE WHEN source = 'netflix' THEN c.title ELSE d.title END AS title,
       CASE WHEN source = 'netflix' THEN c.year ELSE CAST(year(date) AS INTEGER) END AS year, source
FROM dated d LEFT JOIN catalog c ON source = 'netflix' AND TRY_CAST(movie_id AS INTEGER) = c.number
WHERE ranking BETWEEN 1 AND 5 AND date IS NOT NULL
"""
