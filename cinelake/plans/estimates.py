"""Approximate answers that stay cheap at any scale: sketches and samples.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, whose sketch is one
compact binary buffer per group, cheap even with millions of groups), quantiles the
Greenwald-Khanna summary of ``percentile_approx``, heavy hitters the mergeable
frequent-items sketch of ``approx_top_k``. All are aggregate functions, so each
task builds a small sketch and only sketches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.plans.reports import AMAZON, NETFLIX


def approx_distinct(col: str, lg_k: int) -> F.Column:
    """Estimated distinct non-null values; relative standard error about 1.04 / 2^(lg_k/2)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("long")


def approx_distinct_customers_per_title(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct raters per (source, title); groups themselves are exact.

    With ``lg_k`` 14 the standard error is under 1%, so estimates stay well within
    5% of the exact count.
    """
    return ratings.where(F.col("title").isNotNull()).groupBy("source", "title").agg(
        approx_distinct("customer_id", lg_k).alias("approx_customers")
    )


def approx_distinct_per_source(ratings: DataFrame, lg_k: int = 16) -> DataFrame:
    """Exact rows and estimated distinct customers and titles per source (error ~0.4%)."""
    return ratings.groupBy("source").agg(
        F.count(F.lit(1)).alias("rating_count"),
        approx_distinct("customer_id", lg_k).alias("approx_customers"),
        approx_distinct("title", lg_k).alias("approx_titles"),
    )


def approx_title_count_quantiles(
    ratings: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ratings per title, per source (rank error 1/accuracy)."""
    per_title = (
        ratings.where(F.col("title").isNotNull())
        .groupBy("source", "title")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    qs = [float(q) for q in quantiles]
    summary = per_title.groupBy("source").agg(
        F.percentile_approx("c", qs, accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))
    return summary.select("source", F.inline(pairs)).select(
        "source", F.col("q").cast("double").alias("q"), F.col("value").cast("long").alias("value")
    )


#: Sketches merged by the last step of the heavy-hitter search.
MERGE_GROUPS = 64
#: The most items that a frequent-items sketch of Spark tracks.
MOST_TRACKED = 1_000_000


def approx_top_titles(ratings: DataFrame, min_share: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """Titles holding at least ``min_share`` of all rows, found in one pass.

    Tasks build frequent-items sketches whose counts are off by less than ``slack`` of
    the rows; these merge in groups first, then into one. All titles whose estimate
    reaches ``min_share - slack`` are reported; null titles are one item.
    """
    if not 0 < slack < min_share:
        raise ValueError("slack must lie between 0 and min_share")
    # A sketch of m items errs by at most 3.5 / m of the rows, and no more than
    # 1 / share titles can hold a share each.
    tracked = math.ceil(8 / slack)
    reported = math.ceil(1 / (min_share - slack)) + math.ceil(1 / slack)
    if tracked > MOST_TRACKED:
        raise ValueError(f"slack must be at least {8 / MOST_TRACKED}")
    groups = ratings.select("title", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("part"))
    merged = groups.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(title, {tracked})").alias("sketch")
    ).agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    items = merged.select("n", F.inline(F.expr(f"approx_top_k_estimate(sketch, {min(reported, tracked)})")))
    return items.where(F.col("count") >= F.lit(min_share - slack) * F.col("n")).select(
        F.col("item").alias("title"), F.col("count").cast("long").alias("approx_count")
    )


def sample_ratings(
    ratings: DataFrame, fractions: dict[str, float] | None = None, seed: int = 17
) -> DataFrame:
    """Bernoulli sample stratified by source: each row kept independently with its
    source's probability (default one percent for both platforms)."""
    fractions = fractions or {AMAZON: 0.01, NETFLIX: 0.01}
    return ratings.sampleBy("source", fractions, seed)
