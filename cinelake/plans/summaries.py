"""Rating summaries per title that each load brings up to date without reading earlier loads.

A load leaves partial sums and, for every title, bitmaps of the customers who rated it. Sums
add up and bitmaps merge, so counts of distinct raters stay exact although a customer rates a
title in several loads. Reading merges what the loads have left.

Customers get their bits when they first appear: ``bucket`` names a bitmap of 32,768 bits and
``bit`` the place in it. A load's sums are written last and mark it as complete.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans import reports
from cinelake.plans.gold import RATINGS_CTE_SQL
from cinelake.plans.publish import GOLD
from cinelake.sources import states, zones

CUSTOMERS, RATERS, SUMS = "summary_customers", "summary_raters", "summary_sums"
LOAD = "load"
TITLE = ["source", "title"]
BITS = 15

SUMMARY = f"{LOAD} string, source string, title string, rating_count bigint, rated_count bigint, ranking_sum bigint"


def _stored(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(zones.table_path(root, GOLD, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def complete_loads(spark: SparkSession, root: str) -> list[str]:
    """The loads that the summaries under ``root`` hold."""
    return [row[LOAD] for row in _stored(spark, root, SUMS, SUMMARY).select(LOAD).distinct().collect()]


def rater_bitmaps(raters: DataFrame) -> DataFrame:
    """Bitmaps of the raters of each title, from their ``bucket`` and ``bit``.

    Bitmaps are built from sorted rows. These are dealt out first, as a task would otherwise
    sort all that it reads.
    """
    keys = [*TITLE, "first_load", "bucket"]
    return raters.repartition(*keys).groupBy(*keys).agg(F.bitmap_construct_agg("bit").alias("raters"))


def update_title_summaries(ratings: DataFrame, root: str, load: str) -> None:
    """Adds the ``ratings`` of one load to the summaries under ``root``.

    ``load`` names the load. One that is complete is not counted again; one that was stopped
    is written anew.
    """
    spark = ratings.sparkSession
    complete = complete_loads(spark, root)
    if load in complete:
        return
    schema = f"customer_id string, bucket bigint, bit bigint, {LOAD} string"
    known = _stored(spark, root, CUSTOMERS, schema).where(F.col(LOAD).isin(complete))
    raters = ratings.where(F.col("customer_id").isNotNull()).select("customer_id", *TITLE)
    place = F.monotonically_increasing_id()
    new = raters.select("customer_id").distinct().join(known, "customer_id", "left_anti").select(
        "customer_id", F.shiftright(place, BITS).alias("bucket"), place.bitwiseAND(F.lit((1 << BITS) - 1)).alias("bit")
    )
    zones.save_table(new, root, GOLD, f"{CUSTOMERS}/{LOAD}={load}")
    known = _stored(spark, root, CUSTOMERS, schema).where(F.col(LOAD).isin([*complete, load]))
    found = raters.join(known.withColumnRenamed(LOAD, "first_load"), "customer_id")
    zones.save_table(rater_bitmaps(found), root, GOLD, f"{RATERS}/{LOAD}={load}")
    sums = ratings.groupBy(*TITLE).agg(
        F.count(F.lit(1)).alias("rating_count"), F.count("ranking").alias("rated_count"),
        F.coalesce(F.sum("ranking"), F.lit(0)).cast("long").alias("ranking_sum"),
    )
    zones.save_table(sums, root, GOLD, f"{SUMS}/{LOAD}={load}")


def title_summaries(spark: SparkSession, root: str, loads: list[str] | None = None) -> DataFrame:
    """Count, mean and exact number of raters of each source's titles over all loads, or some.

    ``rating_count`` counts all ratings and ``rated_count`` those with a ranking, whose mean is
    ``mean_ranking``. Null titles are one group per source; null customers aren't counted.
    """
    loads = complete_loads(spark, root) if loads is None else loads
    raters = _stored(spark, root, RATERS, f"source string, title string, first_load string, bucket bigint, raters binary, {LOAD} string")
    merged = (
        raters.where(F.col(LOAD).isin(loads)).groupBy(*TITLE, "first_load", "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("raters")).alias("customer_count"))
    )
    sums = _stored(spark, root, SUMS, SUMMARY).where(F.col(LOAD).isin(loads)).drop(LOAD)
    # Merged by grouping, as a join would lose null titles.
    merged = merged.select(*TITLE, "customer_count")
    totals = sums.unionByName(merged, allowMissingColumns=True).groupBy(*TITLE).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rating_count", "rated_count", "ranking_sum", "customer_count"))
    )
    mean = F.when(F.col("rated_count") > 0, F.col("ranking_sum") / F.col("rated_count"))
    return totals.select(*TITLE, "rating_count", "rated_count", mean.alias("mean_ranking"), "customer_count")


def catalog_size(summaries: DataFrame) -> DataFrame:
    """:func:`cinelake.plans.reports.catalog_size` from summaries alone."""
    return summaries.groupBy("source").agg(F.count("title").alias("movie_count"))


def rating_gap(summaries: DataFrame) -> DataFrame:
    """:func:`cinelake.plans.reports.rating_gap` from summaries alone."""
    total = F.round(F.col("mean_ranking") * F.col("rated_count")).cast("long")
    return reports.gap_of_title_sums(summaries.select("source", total.alias("s"), F.col("rated_count").alias("n")))


def most_reviewed(summaries: DataFrame, k: int = 10) -> DataFrame:
    """:func:`cinelake.plans.reports.most_reviewed` from summaries alone."""
    counts = summaries.groupBy("title").agg(F.sum("rating_count").alias("review_count"))
    return counts.orderBy(F.desc("review_count"), F.asc_nulls_last("title")).limit(k)


def lake_title_summaries(spark: SparkSession, lake: str) -> DataFrame:
    """Summaries of a lake's gold ratings; only parts that are new since the last call are read."""
    parts = states.current(spark, lake).get("ratings", [])
    for part in parts:
        update_title_summaries(states.read_parts(spark, lake, "ratings", [part]), lake, part)
    return title_summaries(spark, lake, parts)


# Reference SQL: the summaries of all gold ratings.
TITLE_SUMMARIES_SQL = RATINGS_CTE_SQL + """
SELECT source, title, COUNT(*) AS rating_count, COUNT(ranking) AS rated_count,
       AVG(ranking) AS mean_ranking, COUNT(DISTINCT customer_id) AS customer_count
FROM ratings GROUP BY source, title
"""
