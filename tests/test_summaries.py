"""Title summaries that loads bring up to date, and last purchases over a growing log."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cinelake.plans import publish, reports, summaries
from cinelake.schemas import RATINGS_SCHEMA
from cinelake.streaming import changelog, stream_last_purchases
from tests.test_io import bag


@pytest.fixture(scope="module")
def ratings(spark):
    """Customers who rate titles repeatedly, with nulls in every column."""
    chance = random.Random(8)
    rows = [
        (chance.choice([None, *map(str, range(40))]), "1", chance.choice([None, 1, 4, 5]), dt.date(2005, 1, 1),
         chance.choice([None, "A", "B", "C", "é"]), 2000, chance.choice(["amazon", "netflix"]))
        for _ in range(600)
    ]
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def expected(ratings):
    ratings.createOrReplaceTempView("all_ratings")
    return ratings.sparkSession.sql(
        "SELECT source, title, count(*), count(ranking), avg(ranking), count(DISTINCT customer_id) "
        "FROM all_ratings GROUP BY source, title"
    )


def test_summaries_after_every_load(spark, ratings, monkeypatch):
    root, rows = tempfile.mkdtemp(prefix="summaries-"), ratings.collect()
    for name, end in (("a", 50), ("b", 51), ("c", 600)):
        start = {"a": 0, "b": 50, "c": 51}[name]
        load = spark.createDataFrame(rows[start:end], RATINGS_SCHEMA)
        with monkeypatch.context() as patch:  # stopped before its sums are there
            save = summaries.zones.save_table
            patch.setattr(summaries.zones, "save_table", lambda df, r, z, n: 1 / 0 if summaries.SUMS in n else save(df, r, z, n))
            with pytest.raises(ZeroDivisionError):
                summaries.update_title_summaries(load, root, name)
        for _ in range(2):
            summaries.update_title_summaries(load, root, name)
        assert bag(summaries.title_summaries(spark, root)) == bag(expected(spark.createDataFrame(rows[:end], RATINGS_SCHEMA)))
    held = summaries.title_summaries(spark, root)
    for report in ("catalog_size", "rating_gap", "most_reviewed"):
        assert bag(getattr(summaries, report)(held)) == bag(getattr(reports, report)(ratings))


def test_summaries_follow_a_lake(spark, ratings):
    lake = tempfile.mkdtemp(prefix="lake-")
    assert summaries.lake_title_summaries(spark, lake).count() == 0
    for rows in (ratings, ratings.where("title = 'A'")):
        publish.publish_gold_tables(rows, lake)
        assert bag(summaries.lake_title_summaries(spark, lake)) == bag(expected(rows))


def test_last_purchases_across_restarts(spark, monkeypatch):
    chance, now = random.Random(3), dt.datetime(2005, 1, 1)
    log = [
        (i * 2, chance.choice([None, 7, 7, 8, 9]), now, chance.choice(["purchase", "view", None]), chance.choice([None, 0.0, float(i)]))
        for i in range(200)
    ]
    last, whole = {}, set()
    for entry, customer, _, kind, amount in log:
        if kind == "purchase" and amount is not None:
            last[customer] = amount
        whole.add((entry, customer, last.get(customer)))
    folder = tempfile.mkdtemp(prefix="events-")
    source, out, checkpoint = (f"{folder}/{name}" for name in ("in", "out", "ck"))
    schema = "entry_id long, customer_id long, event_time timestamp, event_type string, amount double"
    for start, end in ((0, 3), (3, 90), (90, 91), (91, 200)):
        rows = log[start:end]
        spark.createDataFrame(chance.sample(rows, len(rows)), schema).repartition(2).write.mode("append").parquet(source)
        if start == 3:  # stopped after both outputs, before the stream has noted the batch
            write = changelog.batch_writer
            with monkeypatch.context() as patch:
                patch.setattr(changelog, "batch_writer", lambda path: lambda df, i: (write(path)(df, i), 1 / 0))
                with pytest.raises(Exception, match="ZeroDivisionError|division by zero"):
                    stream_last_purchases(spark, source, out, checkpoint)
        found = stream_last_purchases(spark, source, out, checkpoint).collect()
        assert len(found) == end and {tuple(row) for row in found} == {row for row in whole if row[0] < 2 * end}


def test_raters_are_dealt_out_before_they_are_sorted(spark):
    rows = [("netflix", "A", "l0", 0, bit) for bit in (0, 3, 3)] + [("netflix", None, "l0", 1, 5)]
    raters = spark.createDataFrame(rows, "source string, title string, first_load string, bucket long, bit long")
    bitmaps = summaries.rater_bitmaps(raters)
    counts = bitmaps.select("title", "bucket", F.bitmap_count("raters").alias("n")).collect()
    assert {tuple(row) for row in counts} == {("A", 0, 2), (None, 1, 1)}
    steps = bitmaps._jdf.queryExecution().executedPlan().toString()
    assert steps.index("partial_bitmap_construct_agg") < steps.index("Exchange")
