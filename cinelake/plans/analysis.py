"""Analyses over gold ``ratings`` beyond the twelve reports.

All are grouped aggregations, so Spark combines partial results map-side before a
shuffle; distinct counts shuffle on (group, value) first, which spreads a hot title
or customer over many tasks. Windows run only over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.text import fold_title, identity_name
from cinelake.operators.topk import top_k_per_group
from cinelake.plans.gold import RATINGS_CTE_SQL
from cinelake.plans.reports import (
    AMAZON,
    NETFLIX,
    WELL_RATED,
    best_titles_by_sum,
    percent_half_up,
    title_sums,
)


def title_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per (source, title): volume, rated rows, mean, distinct raters, first/last day.

    Rows are first combined per (source, title, customer), which spreads a hot title
    over its customers; the distinct-rater count is then the number of those
    groups, so no row is duplicated to mix distinct and plain aggregates.
    """
    per_customer = (
        ratings.where(F.col("title").isNotNull())
        .groupBy("source", "title", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("ranking").alias("rated"),
            F.sum("ranking").alias("total"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return per_customer.groupBy("source", "title").agg(
        F.sum("n").alias("rating_count"),
        F.sum("rated").alias("rated_count"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_ranking"),
        F.count("customer_id").alias("customer_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """Ratings and mean rating per source and day."""
    return ratings.where(F.col("date").isNotNull()).groupBy("source", "date").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("ranking").alias("mean_ranking")
    )


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per source and calendar month: volume, mean, active customers, previous volume."""
    per_customer = (
        ratings.where(F.col("date").isNotNull())
        .groupBy("source", F.trunc("date", "month").alias("month"), "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count("ranking").alias("rated"), F.sum("ranking").alias("total"))
    )
    monthly = per_customer.groupBy("source", "month").agg(
        F.sum("n").alias("rating_count"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_ranking"),
        F.count("customer_id").alias("customer_count"),
    )
    w = Window.partitionBy("source").orderBy("month")
    return monthly.withColumn("prev_count", F.lag("rating_count").over(w))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per (source, rating value) and their share of the source's rows."""
    counts = ratings.groupBy("source", "ranking").agg(F.count(F.lit(1)).alias("rating_count"))
    total = F.sum("rating_count").over(Window.partitionBy("source"))
    return counts.withColumn("share", F.col("rating_count") / total)


def shared_titles(ratings: DataFrame) -> DataFrame:
    """Titles on both platforms with each side's volume, mean and the mean gap."""
    per_title = ratings.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count_if(F.col("source") == AMAZON).alias("amazon_count"),
        F.count_if(F.col("source") == NETFLIX).alias("netflix_count"),
        F.avg(F.when(F.col("source") == AMAZON, F.col("ranking"))).alias("amazon_mean"),
        F.avg(F.when(F.col("source") == NETFLIX, F.col("ranking"))).alias("netflix_mean"),
    )
    return per_title.where((F.col("amazon_count") > 0) & (F.col("netflix_count") > 0)).withColumn(
        "gap", F.col("amazon_mean") - F.col("netflix_mean")
    )


def shared_titles_folded(ratings: DataFrame) -> DataFrame:
    """Titles on both platforms after folding case, spacing, Unicode form and one
    trailing edition group, with each side's volume, mean, distinct raw titles and
    the mean gap. Exact-text matching misses such pairs ('Alpha' and 'alpha (DVD)')."""
    # Titles are folded after grouping, so the Python step sees each title once.
    per_title = ratings.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count_if(F.col("source") == AMAZON).alias("a"),
        F.count_if(F.col("source") == NETFLIX).alias("n"),
        F.sum(F.when(F.col("source") == AMAZON, F.col("ranking"))).alias("a_total"),
        F.count(F.when(F.col("source") == AMAZON, F.col("ranking"))).alias("a_rated"),
        F.sum(F.when(F.col("source") == NETFLIX, F.col("ranking"))).alias("n_total"),
        F.count(F.when(F.col("source") == NETFLIX, F.col("ranking"))).alias("n_rated"),
    )
    per_name = per_title.groupBy(identity_name(F.col("title")).alias("name")).agg(
        F.sum("a").alias("amazon_count"),
        F.sum("n").alias("netflix_count"),
        F.try_divide(F.sum("a_total"), F.sum("a_rated")).alias("amazon_mean"),
        F.try_divide(F.sum("n_total"), F.sum("n_rated")).alias("netflix_mean"),
        F.count_if(F.col("a") > 0).alias("amazon_titles"),
        F.count_if(F.col("n") > 0).alias("netflix_titles"),
    )
    return per_name.where((F.col("amazon_count") > 0) & (F.col("netflix_count") > 0)).withColumn(
        "gap", F.col("amazon_mean") - F.col("netflix_mean")
    )


def cross_platform_customers(ratings: DataFrame) -> DataFrame:
    """Customer ids (exact text) with rows on both platforms and their activity.

    Rows are combined per (customer, title) first, so each distinct title is one
    row and the per-platform title counts need no duplicated rows.
    """
    per_title = (
        ratings.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "title")
        .agg(
            F.count_if(F.col("source") == AMAZON).alias("a"),
            F.count_if(F.col("source") == NETFLIX).alias("n"),
        )
    )
    per_customer = per_title.groupBy("customer_id").agg(
        F.sum("a").alias("amazon_count"),
        F.sum("n").alias("netflix_count"),
        F.count_if((F.col("a") > 0) & F.col("title").isNotNull()).alias("amazon_titles"),
        F.count_if((F.col("n") > 0) & F.col("title").isNotNull()).alias("netflix_titles"),
    )
    return per_customer.where((F.col("amazon_count") > 0) & (F.col("netflix_count") > 0))


def top_titles_per_year(ratings: DataFrame, k: int = 3) -> DataFrame:
    """The k most rated titles per source and rating year."""
    counts = (
        ratings.where(F.col("date").isNotNull() & F.col("title").isNotNull())
        .groupBy("source", F.year("date").alias("rating_year"), "title")
        .agg(F.count(F.lit(1)).alias("rating_count"))
    )
    ranked = top_k_per_group(counts, ["source", "rating_year"], [F.desc("rating_count"), F.asc("title")], k)
    return ranked.select("source", "rating_year", "rank", "title", "rating_count")


def best_titles_min_votes(ratings: DataFrame, min_votes: int = 50, k: int = 10) -> DataFrame:
    """Per source, the k best mean-rated titles among titles with enough ratings."""
    per_title = (
        ratings.where(F.col("title").isNotNull() & F.col("ranking").isNotNull())
        .groupBy("source", "title")
        .agg(F.count(F.lit(1)).alias("rated_count"), F.avg("ranking").alias("mean_ranking"))
        .where(F.col("rated_count") >= min_votes)
    )
    ranked = top_k_per_group(
        per_title, ["source"], [F.desc("mean_ranking"), F.desc("rated_count"), F.asc("title")], k
    )
    return ranked.select("source", "rank", "title", "rated_count", "mean_ranking")


def monday_of(date_col) -> F.Column:
    """The Monday on or before a date."""
    return F.date_sub(date_col, (F.dayofweek(date_col) + 5) % 7)


def weekly_title_trend(ratings: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly subscription ratings per title with a trailing total over ``weeks`` weeks."""
    weekly = (
        ratings.where((F.col("source") == NETFLIX) & F.col("title").isNotNull() & F.col("date").isNotNull())
        .groupBy("title", monday_of(F.col("date")).alias("week"))
        .agg(F.count(F.lit(1)).alias("week_count"))
    )
    trailing = (
        Window.partitionBy("title").orderBy(F.unix_date("week")).rangeBetween(-7 * (weeks - 1), 0)
    )
    return weekly.withColumn("trailing_4w", F.sum("week_count").over(trailing))


def daily_best_titles(ratings: DataFrame, k: int = 10) -> DataFrame:
    """For every source and day, the k best titles by rating sum (mean >= 4.50)."""
    sums = title_sums(ratings.where(F.col("date").isNotNull()), ["source", "date"])
    best = best_titles_by_sum(sums, ["source", "date"], k)
    return best.select(
        "source", "date", "rank", "title", "total_weighted_ranking", "total_count", "weighted_average"
    )


def missing_known_titles(ratings: DataFrame, source: str) -> DataFrame:
    """Well-rated non-null titles that ``source`` lacks; null titles ignored throughout."""
    per_title = ratings.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.bool_or(F.col("ranking").isin(*WELL_RATED)).alias("well_rated"),
        F.bool_or(F.col("source") == source).alias("in_source"),
    )
    return per_title.where(F.col("well_rated") & ~F.col("in_source")).select("title")


def customer_dimension_by_source(ratings: DataFrame) -> DataFrame:
    """Customers per source, so equal ids on the two platforms stay apart."""
    return ratings.where(F.col("customer_id").isNotNull()).groupBy("source", "customer_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def movie_dimension_keyed(ratings: DataFrame) -> DataFrame:
    """One row per (source, movie id) with its most used title (ties: smallest)."""
    per_title = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("source", "movie_id", "title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    preference = F.when(F.col("title").isNotNull(), F.struct((-F.col("n")).alias("m"), F.col("title")))
    return per_title.groupBy("source", "movie_id").agg(
        F.min_by("title", preference).alias("title"),
        F.count("title").alias("title_count"),
        F.sum("n").alias("rating_count"),
    )


def normalized_catalog_overlap(ratings: DataFrame) -> DataFrame:
    """As the catalogue overlap report, on titles folded for case, spacing and Unicode form."""
    # Titles are folded after grouping, so the Python step sees each title once.
    per_title = ratings.groupBy("title").agg(
        F.bool_or(F.col("source") == AMAZON).alias("in_amazon"),
        F.bool_or(F.col("source") == NETFLIX).alias("in_netflix"),
    )
    per_name = per_title.groupBy(fold_title(F.col("title")).alias("name")).agg(
        F.bool_or("in_amazon").alias("in_amazon"),
        F.bool_or("in_netflix").alias("in_netflix"),
    )
    counts = per_name.agg(
        F.count_if(F.col("in_amazon")).alias("a"),
        F.count_if(F.col("in_amazon") & F.col("in_netflix") & F.col("name").isNotNull()).alias("s"),
    )
    return counts.select(percent_half_up(F.col("s"), F.col("a")).alias("percent_available_on_netflix"))


def latest_day_per_source(ratings: DataFrame) -> DataFrame:
    """Each source's latest rating day, its rows and distinct titles, in one pass."""
    per_title = (
        ratings.where(F.col("date").isNotNull())
        .groupBy("source", "date", "title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_day = per_title.groupBy("source", "date").agg(
        F.sum("n").alias("rating_count"), F.count("title").alias("title_count")
    )
    latest = per_day.groupBy("source").agg(
        F.max_by(F.struct("date", "rating_count", "title_count"), "date").alias("d")
    )
    return latest.select(
        "source",
        F.col("d.date").alias("latest_date"),
        F.col("d.rating_count").alias("rating_count"),
        F.col("d.title_count").alias("title_count"),
    )


def product_title_variants(reviews: DataFrame) -> DataFrame:
    """(product, title) pairs where the product has several titles or the title several products."""
    pairs = (
        reviews.where(F.col("product_id").isNotNull() & F.col("product_title").isNotNull())
        .groupBy("product_id", "product_title")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    # Counted by grouping and joined back: a window would put a common title into one task.
    titles = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_titles"))
    products = pairs.groupBy("product_title").agg(F.count(F.lit(1)).alias("title_products"))
    with_counts = pairs.join(titles, "product_id").join(products, "product_title")
    return with_counts.where((F.col("product_titles") >= 2) | (F.col("title_products") >= 2)).select(
        "product_id", "product_title", "product_titles", "title_products", "row_count"
    )


def dedupe_review_rows(reviews: DataFrame) -> DataFrame:
    """Distinct review rows (nulls equal) with the number of copies of each."""
    return reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("copies"))


#: First and last day on which each source is documented to hold ratings.
DOCUMENTED_SPANS = {NETFLIX: ("1999-11-11", "2005-12-31"), AMAZON: ("1995-06-24", "2015-08-31")}


def ratings_outside_span(ratings: DataFrame, spans: dict[str, tuple[str, str]] = DOCUMENTED_SPANS) -> DataFrame:
    """Ratings dated before or after their source's span, per source, calendar year and side."""
    sides = [
        F.when((F.col("source") == source) & beyond, side)
        for source, (first, last) in spans.items()
        for side, beyond in (
            ("before", F.col("date") < F.lit(first).cast("date")), ("after", F.col("date") > F.lit(last).cast("date")),
        )
    ]
    return (
        ratings.withColumn("side", F.coalesce(*sides)).where(F.col("side").isNotNull())
        .groupBy("source", F.year("date").alias("rating_year"), "side")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )


# -- reference SQL (DuckDB dialect) ------------------------------------------------------

# Reference SQL: per source and title volume, mean and distinct raters.
TITLE_RATING_SUMMARY_SQL = RATINGS_CTE_SQL + """
SELECT source, title, COUNT(*) AS rating_count, COUNT(ranking) AS rated_count,
       AVG(ranking) AS mean_ranking, COUNT(DISTINCT customer_id) AS customer_count,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM ratings WHERE title IS NOT NULL GROUP BY source, title
"""

# Reference SQL: ratings per source and day.
DAILY_RATING_COUNTS_SQL = RATINGS_CTE_SQL + """
SELECT source, date, COUNT(*) AS rating_count, AVG(ranking) AS mean_ranking
FROM ratings WHERE date IS NOT NULL GROUP BY source, date
"""

# Reference SQL: monthly volume, mean, customers and previous month's volume.
MONTHLY_RATING_TREND_SQL = RATINGS_CTE_SQL + """
, m AS (SELECT source, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS rating_count,
               AVG(ranking) AS mean_ranking, COUNT(DISTINCT customer_id) AS customer_count
        FROM ratings WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT *, lag(rating_count) OVER (PARTITION BY source ORDER BY month) AS prev_count FROM m
"""

# Reference SQL: rows per rating value and share of the source.
RATING_HISTOGRAM_SQL = RATINGS_CTE_SQL + """
, h AS (SELECT source, ranking, COUNT(*) AS rating_count FROM ratings GROUP BY source, ranking)
SELECT *, rating_count / SUM(rating_count) OVER (PARTITION BY source) AS share FROM h
"""

# Reference SQL: titles on both platforms.
SHARED_TITLES_SQL = RATINGS_CTE_SQL + """
, t AS (SELECT title,
               COUNT(*) FILTER (WHERE source = 'amazon') AS amazon_count,
               COUNT(*) FILTER (WHERE source = 'netflix') AS netflix_count,
               AVG(ranking) FILTER (WHERE source = 'amazon') AS amazon_mean,
               AVG(ranking) FILTER (WHERE source = 'netflix') AS netflix_mean
        FROM ratings WHERE title IS NOT NULL GROUP BY title)
SELECT *, amazon_mean - netflix_mean AS gap FROM t WHERE amazon_count > 0 AND netflix_count > 0
"""

# Reference SQL: customers active on both platforms.
CROSS_PLATFORM_CUSTOMERS_SQL = RATINGS_CTE_SQL + """
, c AS (SELECT customer_id,
               COUNT(*) FILTER (WHERE source = 'amazon') AS amazon_count,
               COUNT(*) FILTER (WHERE source = 'netflix') AS netflix_count,
               COUNT(DISTINCT title) FILTER (WHERE source = 'amazon') AS amazon_titles,
               COUNT(DISTINCT title) FILTER (WHERE source = 'netflix') AS netflix_titles
        FROM ratings WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT * FROM c WHERE amazon_count > 0 AND netflix_count > 0
"""

# Reference SQL: three most rated titles per source and rating year.
TOP_TITLES_PER_YEAR_SQL = RATINGS_CTE_SQL + """
, c AS (SELECT source, CAST(year(date) AS INTEGER) AS rating_year, title, COUNT(*) AS rating_count
        FROM ratings WHERE date IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source, rating_year
                                        ORDER BY rating_count DESC, title) AS INTEGER) AS rank FROM c)
SELECT source, rating_year, rank, title, rating_count FROM r WHERE rank <= 3
"""

# Reference SQL: ten best mean-rated titles per source with at least 50 ratings.
BEST_TITLES_MIN_VOTES_SQL = RATINGS_CTE_SQL + """
, t AS (SELECT source, title, COUNT(*) AS rated_count, AVG(ranking) AS mean_ranking
        FROM ratings WHERE title IS NOT NULL AND ranking IS NOT NULL
        GROUP BY source, title HAVING COUNT(*) >= 50),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source
                     ORDER BY mean_ranking DESC, rated_count DESC, title) AS INTEGER) AS rank FROM t)
SELECT source, rank, title, rated_count, mean_ranking FROM r WHERE rank <= 10
"""

# Reference SQL: weekly subscription counts per title with a trailing four-week total.
WEEKLY_TITLE_TREND_SQL = RATINGS_CTE_SQL + """
, w AS (SELECT title, CAST(date_trunc('week', date) AS DATE) AS week, COUNT(*) AS week_count
        FROM ratings WHERE source = 'netflix' AND title IS NOT NULL AND date IS NOT NULL
        GROUP BY 1, 2)
SELECT title, week, week_count,
       SUM(week_count) OVER (PARTITION BY title ORDER BY week
                             RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW) AS trailing_4w
FROM w
"""

# Reference SQL: per source and day, the ten best titles by rating sum.
DAILY_BEST_TITLES_SQL = RATINGS_CTE_SQL + """
, s AS (SELECT source, date, title, CAST(SUM(ranking) AS BIGINT) AS total_weighted_ranking,
               COUNT(*) AS total_count
        FROM ratings WHERE date IS NOT NULL GROUP BY source, date, title),
w AS (SELECT *, CAST(CAST((200 * total_weighted_ranking + total_count) // (2 * total_count)
                      AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS weighted_average FROM s),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source, date
                     ORDER BY total_weighted_ranking DESC, weighted_average DESC, title ASC NULLS LAST)
                     AS INTEGER) AS rank
      FROM w WHERE weighted_average >= 4.50)
SELECT source, date, rank, title, total_weighted_ranking, total_count, weighted_average
FROM r WHERE rank <= 10
"""

_MISSING_KNOWN_SQL = RATINGS_CTE_SQL + """
SELECT title FROM ratings WHERE title IS NOT NULL GROUP BY title
HAVING bool_or(ranking IN (4, 5)) AND NOT bool_or(source = '{source}')
"""

# Reference SQL: well-rated titles the retailer lacks, null titles ignored.
MISSING_FROM_AMAZON_KNOWN_SQL = _MISSING_KNOWN_SQL.replace("{source}", "amazon")

# Reference SQL: well-rated titles the subscription service lacks, null titles ignored.
MISSING_FROM_NETFLIX_KNOWN_SQL = _MISSING_KNOWN_SQL.replace("{source}", "netflix")

# Reference SQL: customers per source.
CUSTOMER_DIMENSION_BY_SOURCE_SQL = RATINGS_CTE_SQL + """
SELECT source, customer_id, COUNT(*) AS rating_count, MIN(date) AS first_date, MAX(date) AS last_date
FROM ratings WHERE customer_id IS NOT NULL GROUP BY source, customer_id
"""

# Reference SQL: one row per source and movie id with its most used title.
MOVIE_DIMENSION_KEYED_SQL = RATINGS_CTE_SQL + """
, t AS (SELECT source, movie_id, title, COUNT(*) AS n FROM ratings
        WHERE movie_id IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT source, movie_id, title,
             row_number() OVER (PARTITION BY source, movie_id ORDER BY n DESC, title) AS rn
      FROM t WHERE title IS NOT NULL)
SELECT t.source, t.movie_id, MAX(b.title) FILTER (WHERE b.rn = 1) AS title,
       COUNT(DISTINCT t.title) AS title_count,
       (SELECT SUM(n) FROM t t2 WHERE t2.source = t.source AND t2.movie_id = t.movie_id) AS rating_count
FROM t LEFT JOIN b ON t.source = b.source AND t.movie_id = b.movie_id AND b.rn = 1
GROUP BY t.source, t.movie_id
"""

# Reference SQL: catalogue overlap on folded titles.
NORMALIZED_CATALOG_OVERLAP_SQL = RATINGS_CTE_SQL + """
, f AS (SELECT source, lower(trim(regexp_replace(nfc_normalize(title), '\\s+', ' ', 'g'))) AS name
        FROM ratings),
a AS (SELECT DISTINCT name FROM f WHERE source = 'amazon'),
n AS (SELECT DISTINCT name FROM f WHERE source = 'netflix'),
c AS (SELECT (SELECT COUNT(*) FROM a) AS a_cnt,
             (SELECT COUNT(*) FROM a JOIN n ON a.name = n.name) AS s_cnt)
SELECT CASE WHEN a_cnt = 0 THEN NULL
            ELSE CAST((20000 * s_cnt + a_cnt) // (2 * a_cnt) AS DOUBLE) / 100.0 END
       AS percent_available_on_netflix
FROM c
"""

# Reference SQL: latest day per source with its volume.
LATEST_DAY_PER_SOURCE_SQL = RATINGS_CTE_SQL + """
, l AS (SELECT source, MAX(date) AS latest_date FROM ratings WHERE date IS NOT NULL GROUP BY source)
SELECT l.source, l.latest_date, COUNT(*) AS rating_count, COUNT(DISTINCT r.title) AS title_count
FROM l JOIN ratings r ON r.source = l.source AND r.date = l.latest_date
GROUP BY l.source, l.latest_date
"""

# Reference SQL: products with several titles and titles with several products.
PRODUCT_TITLE_VARIANTS_SQL = """
WITH p AS (SELECT product_id, product_title, COUNT(*) AS row_count FROM reviews
           WHERE product_id IS NOT NULL AND product_title IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY product_id) AS product_titles,
                COUNT(*) OVER (PARTITION BY product_title) AS title_products FROM p)
SELECT product_id, product_title, product_titles, title_products, row_count
FROM c WHERE product_titles >= 2 OR title_products >= 2
"""

# Reference SQL: distinct review rows with their copy counts.
DEDUPE_REVIEW_ROWS_SQL = """
SELECT marketplace, customer_id, review_id, product_id, product_parent, product_title,
       product_category, star_rating, helpful_votes, total_votes, vine, verified_purchase,
       review_headline, review_body, review_date, COUNT(*) AS copies
FROM reviews GROUP BY ALL
"""

# Reference SQL: titles on both platforms after folding, with each side's figures.
SHARED_TITLES_FOLDED_SQL = RATINGS_CTE_SQL + """
, f AS (SELECT source, ranking, title,
               regexp_replace(lower(trim(regexp_replace(nfc_normalize(title), '\\s+', ' ', 'g'))),
                              ' (\\([^()]*\\)|\\[[^\\[\\]]*\\])$', '') AS name
        FROM ratings WHERE title IS NOT NULL),
t AS (SELECT name,
             COUNT(*) FILTER (WHERE source = 'amazon') AS amazon_count,
             COUNT(*) FILTER (WHERE source = 'netflix') AS netflix_count,
             AVG(ranking) FILTER (WHERE source = 'amazon') AS amazon_mean,
             AVG(ranking) FILTER (WHERE source = 'netflix') AS netflix_mean,
             COUNT(DISTINCT title) FILTER (WHERE source = 'amazon') AS amazon_titles,
             COUNT(DISTINCT title) FILTER (WHERE source = 'netflix') AS netflix_titles
      FROM f GROUP BY name)
SELECT *, amazon_mean - netflix_mean AS gap FROM t WHERE amazon_count > 0 AND netflix_count > 0
"""

# Reference SQL: ratings outside the documented spans.
RATINGS_OUTSIDE_SPAN_SQL = RATINGS_CTE_SQL + """
, spans(source, first, last) AS (
  VALUES ('netflix', DATE '1999-11-11', DATE '2005-12-31'), ('amazon', DATE '1995-06-24', DATE '2015-08-31')
)
SELECT source, CAST(year(date) AS INTEGER) AS rating_year, CASE WHEN date < first THEN 'before' ELSE 'after' END AS side,
       COUNT(*) AS rating_count, MIN(date) AS first_date, MAX(date) AS last_date
FROM ratings JOIN spans USING (source) WHERE date NOT BETWEEN first AND last GROUP BY ALL
"""
