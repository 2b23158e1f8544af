"""Streaming jobs end equal to their batch counterparts and survive restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from cinelake import streaming
from cinelake.plans import analysis, gold, refine
from tests.conftest import line_table, review_table
from tests.golden import RATING_FILES, REVIEWS, TITLE_FILES


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"{prefix}-")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_block_stream_resumes(spark):
    source, out, ck = _fresh("src"), _fresh("out"), _fresh("ck")
    names = sorted(RATING_FILES)
    for i, name in enumerate(names):
        with open(os.path.join(source, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in RATING_FILES[name]))
        result = streaming.stream_block_ratings(spark, source, out, ck, files_per_batch=1)
    expected = refine.parse_block_ratings(line_table(spark, RATING_FILES))
    assert bag(result) == bag(expected)
    assert bag(streaming.stream_block_ratings(spark, source, out, ck)) == bag(expected)


def _ratings(spark):
    return gold.build_ratings(line_table(spark, RATING_FILES), line_table(spark, TITLE_FILES),
                              review_table(spark, REVIEWS))


def test_running_counts(spark):
    source = _fresh("ratings")
    rows = _ratings(spark).collect()
    schema = _ratings(spark).schema
    daily_out, daily_ck, title_out, title_ck = _fresh("d"), _fresh("dc"), _fresh("t"), _fresh("tc")
    for part in (rows[:5], rows[5:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        daily = streaming.stream_daily_counts(spark, source, daily_out, daily_ck)
        titles = streaming.stream_title_counts(spark, source, title_out, title_ck)
    expected_daily = analysis.daily_rating_counts(_ratings(spark)).drop("mean_ranking")
    assert bag(daily) == bag(expected_daily)
    expected_titles = _ratings(spark).groupBy("title").count()
    assert bag(titles) == bag(expected_titles)


def test_review_streams(spark):
    reviews = review_table(spark, REVIEWS + REVIEWS[:2])
    source = _fresh("reviews")
    reviews.coalesce(1).write.mode("append").parquet(source)
    normalized = streaming.stream_normalize_reviews(spark, source, _fresh("af"), _fresh("afc"))
    assert bag(normalized) == bag(refine.normalize_reviews(reviews))
    counts = streaming.stream_product_review_counts(spark, source, _fresh("pc"), _fresh("pcc"))
    got = {r["product_id"]: (r["review_count"], r["row_count"], r["us_count"]) for r in counts.collect()}
    assert got["B01"] == (2, 4, 2)
    assert got["B05"] == (1, 1, 0)


def test_changelog_compaction_keeps_latest_rows(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from cinelake.streaming import changelog

    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    path = _fresh("log")
    write = changelog.batch_writer(path)
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 2)], schema), 1)
    changelog.compact(spark, path, ["k"], schema, min_batches=2)
    write(spark.createDataFrame([("b", 5)], schema), 2)
    write(spark.createDataFrame([("c", 1)], schema), 3)
    got = sorted(tuple(r) for r in changelog.latest_rows(spark, path, ["k"], schema).collect())
    assert got == [("a", 2), ("b", 5), ("c", 1)]
    changelog.compact(spark, path, ["k"], schema, min_batches=2)
    got = sorted(tuple(r) for r in changelog.latest_rows(spark, path, ["k"], schema).collect())
    assert got == [("a", 2), ("b", 5), ("c", 1)]


def test_half_written_snapshot_is_ignored(spark):
    from cinelake.streaming import changelog

    schema = "k string, n bigint"
    path = _fresh("log")
    rows = spark.createDataFrame([("a", 1), ("b", 1)], schema)
    changelog.batch_writer(path)(rows, 0)
    # What a stop in the middle of a snapshot may leave: one of two keys.
    rows.where("k = 'a'").write.parquet(f"{path}/{changelog.SNAPSHOTS}/upto=0")
    assert bag(changelog.latest_rows(spark, path, ["k"], rows.schema)) == bag(rows)
    changelog.compact(spark, path, ["k"], rows.schema, min_batches=1)
    assert bag(changelog.latest_rows(spark, path, ["k"], rows.schema)) == bag(rows)
