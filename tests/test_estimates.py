"""Sketch estimates stay within their error bounds; the sample is a fair sub-bag."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinelake import runs
from cinelake.plans import estimates


@pytest.fixture(scope="module")
def ratings(spark, data_root):
    return runs.ratings(spark, f"{data_root}/sf0.01").cache()


def test_distinct_per_title(ratings):
    exact = {(r[0], r[1]): r[2] for r in ratings.where(F.col("title").isNotNull())
             .groupBy("source", "title").agg(F.count_distinct("customer_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_customers_per_title(ratings).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / max(v, 1) for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_per_source(ratings):
    exact = {r[0]: r[1:] for r in ratings.groupBy("source").agg(
        F.count(F.lit(1)), F.count_distinct("customer_id"), F.count_distinct("title")).collect()}
    for r in estimates.approx_distinct_per_source(ratings).collect():
        n, customers, titles = exact[r["source"]]
        assert r["rating_count"] == n
        assert abs(r["approx_customers"] - customers) <= 0.02 * customers
        assert abs(r["approx_titles"] - titles) <= 0.02 * titles


def test_quantile_rank_error(ratings):
    counts = {}
    for r in ratings.where(F.col("title").isNotNull()).groupBy("source", "title").count().collect():
        counts.setdefault(r["source"], []).append(r["count"])
    for r in estimates.approx_title_count_quantiles(ratings).collect():
        values = sorted(counts[r["source"]])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters(ratings):
    n = ratings.count()
    exact = Counter(r["title"] for r in ratings.select("title").collect())
    got = {r["title"]: r["approx_count"] for r in estimates.approx_top_titles(ratings).collect()}
    for title, c in exact.items():
        if c >= 0.01 * n:
            assert title in got
    for title, c in got.items():
        assert exact[title] >= 0.009 * n
        assert abs(c - exact[title]) <= 0.001 * n


def test_every_heavy_hitter_is_reported(spark):
    rows = spark.range(0, 80_000, numPartitions=8).select((F.col("id") % 800).cast("string").alias("title"))
    got = estimates.approx_top_titles(rows, min_share=0.001).collect()
    assert {r["title"]: r["approx_count"] for r in got} == {str(i): 100 for i in range(800)}


def test_sample_is_sub_bag_within_band(ratings):
    sample = estimates.sample_ratings(ratings)
    full = Counter(tuple(r) for r in ratings.collect())
    drawn = Counter(tuple(r) for r in sample.collect())
    assert not drawn - full
    per_source = Counter(r[-1] for r in ratings.collect())
    drawn_source = Counter(r[-1] for r in drawn.elements())
    for source, n in per_source.items():
        assert abs(drawn_source[source] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
