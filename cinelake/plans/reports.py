"""The twelve catalogue and rating reports over gold ``ratings``.

Movies are identified by their exact title text, as the reports compare two
catalogues that share no ids. Ties in every top-k are broken by the group key
ascending (binary string order, nulls last) so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.materialize import checkpointed
from cinelake.operators.topk import top_k_per_group
from cinelake.plans.gold import RATINGS_CTE_SQL

AMAZON = "amazon"
NETFLIX = "netflix"
PLATFORM_LABELS = {AMAZON: "Amazon", NETFLIX: "Netflix"}
WELL_RATED = (4, 5)


def hundredths_half_up(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up (away from zero) to two decimals,
    as decimal(20,2); null when either side is null or the denominator is 0.

    The whole number of hundredths is computed in exact long arithmetic,
    ``(200 * |n| + d) div (2 * d)``, so 899 / 200 = 4.495 becomes 4.50 exactly;
    dividing that integer by 100 and casting to two decimals is exact for any
    count that fits a double's integer range.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    scaled = F.lit(200).cast("long") * F.abs(n) + d
    divisor = F.lit(2).cast("long") * d
    magnitude = ((scaled - F.pmod(scaled, divisor)) / divisor).cast("long")
    hundredths = F.when(d > 0, F.signum(n).cast("long") * magnitude)
    return (hundredths.cast("double") / F.lit(100.0)).cast("decimal(20,2)")


def percent_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to two decimals, as a double; null if whole is 0.

    Whole hundredths are computed in exact integer arithmetic before one division.
    """
    scaled = F.lit(20000).cast("long") * part.cast("long") + whole.cast("long")
    divisor = F.lit(2).cast("long") * whole.cast("long")
    hundredths = F.when(whole != 0, ((scaled - F.pmod(scaled, divisor)) / divisor).cast("long"))
    return hundredths.cast("double") / F.lit(100.0)


def catalog_size(ratings: DataFrame) -> DataFrame:
    """Distinct non-null titles per source."""
    return ratings.groupBy("source").agg(F.count_distinct("title").alias("movie_count"))


def catalog_overlap(ratings: DataFrame) -> DataFrame:
    """Percentage of the retailer's distinct titles (null counted once) also on the
    subscription service, rounded half up to two decimals; null without retailer rows."""
    per_title = ratings.groupBy("title").agg(
        F.bool_or(F.col("source") == AMAZON).alias("in_amazon"),
        F.bool_or(F.col("source") == NETFLIX).alias("in_netflix"),
    )
    counts = per_title.agg(
        F.count_if(F.col("in_amazon")).alias("a"),
        F.count_if(F.col("in_amazon") & F.col("in_netflix") & F.col("title").isNotNull()).alias("s"),
    )
    return counts.select(percent_half_up(F.col("s"), F.col("a")).alias("percent_available_on_netflix"))


# Per-title means are summed in whole units of 1e-12, exactly and in any order.
MEAN_UNITS = 10**12


def rating_gap(ratings: DataFrame) -> DataFrame:
    """|mean of per-title means (amazon) - mean of per-title means (netflix)|.

    Titles (null one group) without a rating are skipped. Each title's mean is
    rounded half up to whole units of 1e-12 in exact decimal arithmetic and the
    units are summed as decimals, so the result does not depend on how rows are
    partitioned (a plain average of doubles can differ in the last bits between
    runs).
    """
    return gap_of_title_sums(
        ratings.groupBy("source", "title").agg(F.sum("ranking").alias("s"), F.count("ranking").alias("n"))
    )


def mean_units(total: Column, count: Column) -> Column:
    """``total / count`` in whole units of 1e-12, rounded half up in exact decimal arithmetic."""
    scaled = F.lit(2 * MEAN_UNITS).cast("decimal(38,0)") * total.cast("decimal(38,0)") + count.cast("decimal(38,0)")
    divisor = (F.lit(2) * count).cast("decimal(38,0)")
    return ((scaled - F.pmod(scaled, divisor)) / divisor).cast("decimal(38,0)")


def gap_of_title_sums(per_title: DataFrame) -> DataFrame:
    """:func:`rating_gap` from the sum ``s`` and number ``n`` of each source's and title's rankings."""
    per_title = per_title.where(F.col("n") > 0)
    units = mean_units(F.col("s"), F.col("n"))
    per_source = per_title.groupBy("source").agg(
        F.sum(units).alias("units"), F.count(F.lit(1)).alias("titles")
    )
    mean = F.col("units").cast("double") / F.lit(float(MEAN_UNITS)) / F.col("titles")
    return per_source.agg(
        F.abs(
            F.max(F.when(F.col("source") == AMAZON, mean)) - F.max(F.when(F.col("source") == NETFLIX, mean))
        ).alias("difference")
    )


def release_year_counts(ratings: DataFrame) -> DataFrame:
    """Distinct subscription titles and ratings per release year (null a group)."""
    per_title = (
        ratings.where(F.col("source") == NETFLIX)
        .groupBy("year", "title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_title.groupBy("year").agg(
        F.count("title").alias("film_count"), F.sum("n").alias("rating_count")
    )


def top_release_year(ratings: DataFrame) -> DataFrame:
    """The release year with the most distinct subscription titles."""
    return (
        release_year_counts(ratings)
        .orderBy(F.desc("film_count"), F.asc_nulls_last("year"))
        .limit(1)
        .select("year", "film_count")
    )


def _missing(per_title: DataFrame, has_rows: Column, has_null_title: Column) -> DataFrame:
    keep = ~has_rows | (~has_null_title & F.col("title").isNotNull() & ~F.col("in_source"))
    return per_title.where(F.col("well_rated") & keep).select("title")


def _well_rated_titles(ratings: DataFrame, source: str) -> DataFrame:
    return ratings.groupBy("title").agg(
        F.bool_or(F.col("ranking").isin(*WELL_RATED)).alias("well_rated"),
        F.bool_or(F.col("source") == source).alias("in_source"),
    )


def missing_from(ratings: DataFrame, source: str) -> DataFrame:
    """Titles rated 4 or 5 anywhere that ``source`` lacks, with SQL ``NOT IN`` rules.

    If ``source`` has a row with a null title the answer is empty; if it has no
    rows at all, every well-rated title is returned, a null title included. The
    plan is one aggregation by title, stored once; the two ``NOT IN`` conditions are
    scalar aggregates over that stored per-title table, never a broadcast of the
    excluded titles.
    """
    per_title = checkpointed(_well_rated_titles(ratings, source))
    has_rows = per_title.agg(F.coalesce(F.bool_or("in_source"), F.lit(False))).scalar()
    has_null_title = per_title.agg(
        F.coalesce(F.bool_or(F.col("in_source") & F.col("title").isNull()), F.lit(False))
    ).scalar()
    return _missing(per_title, has_rows, has_null_title)


def missing_from_stored(ratings: DataFrame, source: str) -> DataFrame:
    """:func:`missing_from` for ratings that are cheap to read again, such as published ones.

    Two searches that stop at the first row settle the ``NOT IN`` conditions, and nothing is
    written.
    """
    of_source = ratings.where(F.col("source") == source)
    has_rows, has_null_title = (not df.isEmpty() for df in (of_source, of_source.where(F.col("title").isNull())))
    return _missing(_well_rated_titles(ratings, source), F.lit(has_rows), F.lit(has_null_title))


def missing_from_amazon(ratings: DataFrame) -> DataFrame:
    return missing_from(ratings, AMAZON)


def missing_from_netflix(ratings: DataFrame) -> DataFrame:
    return missing_from(ratings, NETFLIX)


def most_reviewed(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k titles with the most rows across sources (null titles one group)."""
    return (
        ratings.groupBy("title")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy(F.desc("review_count"), F.asc_nulls_last("title"))
        .limit(k)
    )


def top_customers(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Per source, the k customers who rated the most distinct titles."""
    labels = F.create_map(*[x for kv in PLATFORM_LABELS.items() for x in map(F.lit, kv)])
    per_customer = (
        ratings.where(F.col("source").isin(*PLATFORM_LABELS))
        .groupBy("source", "customer_id")
        .agg(F.count_distinct("title").alias("product_count"))
    )
    ranked = top_k_per_group(
        per_customer, ["source"], [F.desc("product_count"), F.asc_nulls_last("customer_id")], k
    )
    return ranked.select(
        labels[F.col("source")].alias("platform"), "customer_id", "product_count"
    )


def latest_day_title_count(ratings: DataFrame, source: str) -> DataFrame:
    """Distinct titles rated on ``source``'s latest day (0 without rows).

    One pass: distinct titles per day, then the count of the latest day.
    """
    per_day = (
        ratings.where((F.col("source") == source) & F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count_distinct("title").alias("n"))
    )
    return per_day.agg(F.coalesce(F.max_by("n", "date"), F.lit(0)).alias("recent_film_count"))


def title_sums(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group and title: rating sum (null if no rating) and rows."""
    return rows.groupBy(*by, "title").agg(
        F.sum("ranking").cast("long").alias("total_weighted_ranking"),
        F.count(F.lit(1)).alias("total_count"),
    )


def best_titles_by_sum(sums: DataFrame, by: list[str], k: int = 10,
                       min_average: float = 4.50) -> DataFrame:
    """Per ``by`` group, the k titles with the largest rating sum among titles whose
    mean, sum / rows rounded half up to two decimals, reaches ``min_average``.

    ``sums`` holds ``total_weighted_ranking`` and ``total_count`` per group and title.
    """
    scored = sums.withColumn(
        "weighted_average", hundredths_half_up(F.col("total_weighted_ranking"), F.col("total_count"))
    ).where(F.col("weighted_average") >= F.lit(min_average).cast("decimal(20,2)"))
    order = [F.desc("total_weighted_ranking"), F.desc("weighted_average"), F.asc_nulls_last("title")]
    if not by:
        return scored.orderBy(*order).limit(k)
    return top_k_per_group(scored, by, order, k)


def latest_day_best_titles(ratings: DataFrame, source: str, k: int = 10,
                           min_average: float = 4.50) -> DataFrame:
    """The k best titles by rating sum on ``source``'s latest day, in one pass.

    Every title rated on the source's latest day D has D as its own latest day, so
    it is enough to keep, per title, the sums of its own latest day. A bounded
    top-k ordered by that day (latest first), then qualifying mean first, then sum,
    mean and title puts the qualifying titles of D at the front; only rows dated
    like the first row and reaching ``min_average`` are kept.
    """
    per_day = title_sums(ratings.where(F.col("source") == source), ["date"])
    per_title = per_day.groupBy("title").agg(
        F.max_by(F.struct("date", "total_weighted_ranking", "total_count"), "date").alias("d")
    ).select(
        "title",
        F.col("d.date").alias("date"),
        F.col("d.total_weighted_ranking").alias("total_weighted_ranking"),
        F.col("d.total_count").alias("total_count"),
    )
    scored = per_title.withColumn(
        "weighted_average", hundredths_half_up(F.col("total_weighted_ranking"), F.col("total_count"))
    ).withColumn(
        "qualifies",
        F.coalesce(F.col("weighted_average") >= F.lit(min_average).cast("decimal(20,2)"), F.lit(False)),
    )
    order = [
        F.desc_nulls_last("date"), F.desc("qualifies"), F.desc("total_weighted_ranking"),
        F.desc("weighted_average"), F.asc_nulls_last("title"),
    ]
    head = scored.orderBy(*order).limit(k)
    # At most k rows remain, so a global window over them is cheap.
    head = head.withColumn("_latest", F.max("date").over(Window.partitionBy()))
    return (
        head.where((F.col("date") == F.col("_latest")) & F.col("qualifies"))
        .orderBy(*order[2:])
        .select("title", "total_weighted_ranking", "total_count", "weighted_average")
    )


# -- reference SQL (DuckDB dialect) for each report -----------------------------------

# Reference SQL: distinct titles per source.
CATALOG_SIZE_SQL = RATINGS_CTE_SQL + """
SELECT source, COUNT(DISTINCT title) AS movie_count FROM ratings GROUP BY source
"""

# Reference SQL: gap between the sources' mean per-title ratings (means summed in
# exact units of 1e-12, as the report does).
RATING_GAP_SQL = RATINGS_CTE_SQL + """
, t AS (SELECT source, title, CAST(SUM(ranking) AS HUGEINT) AS s, CAST(COUNT(ranking) AS HUGEINT) AS n
        FROM ratings GROUP BY source, title HAVING COUNT(ranking) > 0),
u AS (SELECT source, 2000000000000 * s + n AS a, 2 * n AS d FROM t),
m AS (SELECT source, CAST(SUM((a - ((a % d) + d) % d) // d) AS DOUBLE) / 1e12 / COUNT(*) AS mean
      FROM u GROUP BY source)
SELECT ABS(MAX(mean) FILTER (WHERE source = 'amazon') - MAX(mean) FILTER (WHERE source = 'netflix'))
       AS difference
FROM m
"""

# Reference SQL: the release year with the most subscription titles.
TOP_RELEASE_YEAR_SQL = RATINGS_CTE_SQL + """
SELECT year, COUNT(DISTINCT title) AS film_count
FROM ratings WHERE source = 'netflix'
GROUP BY year ORDER BY film_count DESC, year ASC NULLS LAST LIMIT 1
"""

# Reference SQL: distinct subscription titles and rows per release year.
RELEASE_YEAR_COUNTS_SQL = RATINGS_CTE_SQL + """
SELECT year, COUNT(DISTINCT title) AS film_count, COUNT(*) AS rating_count
FROM ratings WHERE source = 'netflix' GROUP BY year
"""

# Reference SQL: the ten most rated titles.
MOST_REVIEWED_SQL = RATINGS_CTE_SQL + """
SELECT title, COUNT(*) AS review_count FROM ratings
GROUP BY title ORDER BY review_count DESC, title ASC NULLS LAST LIMIT 10
"""

# Reference SQL: five customers per source with the most distinct titles.
TOP_CUSTOMERS_SQL = RATINGS_CTE_SQL + """
, c AS (SELECT source, customer_id, COUNT(DISTINCT title) AS product_count
        FROM ratings WHERE source IN ('amazon', 'netflix') GROUP BY source, customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY source
                                   ORDER BY product_count DESC, customer_id ASC NULLS LAST) AS rn
      FROM c)
SELECT CASE source WHEN 'amazon' THEN 'Amazon' ELSE 'Netflix' END AS platform,
       customer_id, product_count
FROM r WHERE rn <= 5
"""

_LATEST_COUNT_SQL = RATINGS_CTE_SQL + """
SELECT COUNT(DISTINCT title) AS recent_film_count FROM ratings
WHERE source = '{source}'
  AND date = (SELECT MAX(date) FROM ratings WHERE source = '{source}')
"""

# Reference SQL: distinct retailer titles on its latest day.
LATEST_COUNT_AMAZON_SQL = _LATEST_COUNT_SQL.replace("{source}", "amazon")

# Reference SQL: distinct subscription titles on its latest day.
LATEST_COUNT_NETFLIX_SQL = _LATEST_COUNT_SQL.replace("{source}", "netflix")
