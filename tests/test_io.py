"""Raw folder readers, zone tables, refresh jobs and catalog registration."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from cinelake import runs
from cinelake.plans import gold, publish, refresh
from cinelake.schemas import REVIEW_COLUMNS
from cinelake.sources import zones
from tests.conftest import explain_text, line_table, review_table
from tests.golden import EXPECTED_RATINGS, RATING_FILES, REVIEWS, TITLE_FILES


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        for line in lines:
            out.write(line + "\n")


def _write_reviews(path, rows):
    lines = ["\t".join(REVIEW_COLUMNS)] + [
        "\t".join(row.get(c) or "" for c in REVIEW_COLUMNS) for row in rows
    ]
    _write_lines(path, lines)


@pytest.fixture()
def raw_root():
    root = tempfile.mkdtemp(prefix="raw-")
    for name, lines in RATING_FILES.items():
        _write_lines(f"{root}/netflix/{name}", lines)
    for name, lines in TITLE_FILES.items():
        _write_lines(f"{root}/netflix/{name}", lines)
    _write_reviews(f"{root}/amazon/part1.tsv", REVIEWS[:4])
    _write_reviews(f"{root}/amazon/part2.tsv", REVIEWS[4:])
    return root


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_full_refresh_twice(spark, raw_root):
    lake = tempfile.mkdtemp(prefix="lake-")
    first = bag(refresh.full_refresh(spark, raw_root, lake))
    assert first == Counter(EXPECTED_RATINGS)
    second = bag(refresh.full_refresh(spark, raw_root, lake))
    assert second == first
    assert zones.load_table(spark, lake, "gold", "customer").count() == 5
    assert zones.load_table(spark, lake, "gold", "movies").count() == 9
    assert zones.load_table(spark, lake, "silver", "processed_netflix").count() == 6


def test_incremental_refresh_resumes_without_repeats(spark, raw_root):
    staged = tempfile.mkdtemp(prefix="raw-inc-")
    lake = tempfile.mkdtemp(prefix="lake-")
    for name, lines in TITLE_FILES.items():
        _write_lines(f"{staged}/netflix/{name}", lines)
    _write_lines(f"{staged}/netflix/combined_data_1.txt", RATING_FILES["combined_data_1.txt"])
    _write_reviews(f"{staged}/amazon/part1.tsv", REVIEWS[:4])
    refresh.incremental_refresh(spark, staged, lake)
    _write_lines(f"{staged}/netflix/combined_data_2.txt", RATING_FILES["combined_data_2.txt"])
    _write_reviews(f"{staged}/amazon/part2.tsv", REVIEWS[4:])
    # A stop after the data of the second load but before its manifest entry:
    # simulate by writing that load's gold rows without committing it.
    stray = gold.build_ratings(line_table(spark, RATING_FILES), line_table(spark, TITLE_FILES),
                               review_table(spark, REVIEWS))
    zones.save_table(stray, lake, "gold", "ratings/load_id=Lstray")
    result = refresh.incremental_refresh(spark, staged, lake)
    assert bag(result) == Counter(EXPECTED_RATINGS)
    again = refresh.incremental_refresh(spark, staged, lake)
    assert bag(again) == Counter(EXPECTED_RATINGS)


def test_full_and_incremental_refresh_share_their_tables(spark):
    """Loads, a full refresh and further loads end as one clean full refresh would."""
    staged, lake = tempfile.mkdtemp(prefix="raw-mixed-"), tempfile.mkdtemp(prefix="it's a lake-")
    _write_lines(f"{staged}/netflix/movie_titles.csv", ["1,2001,Alpha", " "])
    for i, job in enumerate((refresh.incremental_refresh, refresh.full_refresh, refresh.incremental_refresh)):
        _write_lines(f"{staged}/netflix/combined_data_{i}.txt", ["1:", f"{i},5,2005-12-31"])
        rows = job(spark, staged, lake, "mixed_refresh")
    clean = refresh.full_refresh(spark, staged, tempfile.mkdtemp(prefix="lake-"))
    assert clean.count() == 3
    named = spark.table("mixed_refresh.ratings")
    assert bag(rows) == bag(named) == bag(clean)
    assert [tuple(r) for r in runs.most_reviewed(spark, lake).collect()] == [("Alpha", 3)]
    assert named.columns == clean.columns


def test_stopped_load_followed_by_a_new_file(spark, monkeypatch):
    staged, lake = tempfile.mkdtemp(prefix="raw-stop-"), tempfile.mkdtemp(prefix="lake-")
    _write_lines(f"{staged}/netflix/movie_titles.csv", ["1,2001,Alpha"])
    _write_lines(f"{staged}/netflix/combined_data_0.txt", ["1:", "10,5,2005-12-31"])
    refresh.incremental_refresh(spark, staged, lake)
    _write_lines(f"{staged}/netflix/combined_data_1.txt", ["1:", "11,5,2005-12-31"])
    with monkeypatch.context() as patch:
        patch.setattr(refresh.states, "switch", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.incremental_refresh(spark, staged, lake)
    _write_lines(f"{staged}/netflix/combined_data_2.txt", ["1:", "12,5,2005-12-31"])
    rows = refresh.incremental_refresh(spark, staged, lake, "stopped_refresh")
    assert sorted(r["customer_id"] for r in rows.collect()) == ["10", "11", "12"]
    assert bag(spark.table("stopped_refresh.ratings")) == bag(rows)


def test_erased_customers_stay_out(spark, raw_root, monkeypatch):
    lake = tempfile.mkdtemp(prefix="lake-")
    refresh.full_refresh(spark, raw_root, lake, "erased_reg")
    asked = spark.createDataFrame([("10",), ("21",), (None,)], "customer_id string")
    expected = Counter(row for row in EXPECTED_RATINGS if row[0] not in ("10", "21"))
    with monkeypatch.context() as patch:
        patch.setattr(refresh.states, "switch", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.erase_customers(spark, lake, asked)
    assert bag(spark.table("erased_reg.ratings")) == Counter(EXPECTED_RATINGS)
    for _ in range(2):
        assert bag(refresh.erase_customers(spark, lake, asked)) == expected
    assert bag(refresh.incremental_refresh(spark, raw_root, lake)) == expected
    assert bag(spark.table("erased_reg.ratings")) == expected
    for zone, name, column in (("silver", "processed_netflix", "customer_id"), ("silver", "amazon_final", "customer_id"),
                               ("gold", "ratings", "customer_id"), ("gold", "customer", "id")):
        assert not {r[0] for r in zones.load_table(spark, lake, zone, name).select(column).collect()} & {"10", "21"}
    assert zones.load_table(spark, lake, "gold", "movies").count() == len({(r[1], r[4]) for r in expected})
    assert bag(refresh.full_refresh(spark, raw_root, lake)) == expected


def test_partitioned_ratings_by_name(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    df = gold.build_ratings(line_table(spark, RATING_FILES), line_table(spark, TITLE_FILES),
                            review_table(spark, REVIEWS))
    publish.publish_gold_tables(df, root)
    publish.write_partitioned_ratings(df, root)
    named = publish.register_gold_tables(spark, "partitioned_reg", root)
    assert named.columns == df.columns and bag(named) == bag(df)


def test_incremental_refresh_reenriches_after_catalogue_change(spark):
    staged = tempfile.mkdtemp(prefix="raw-inc-")
    lake = tempfile.mkdtemp(prefix="lake-")
    _write_lines(f"{staged}/netflix/movie_titles.csv", ["1,2001,Alpha"])
    _write_lines(f"{staged}/netflix/combined_data_1.txt", ["1:", "10,5,2005-12-31", "2:", "11,4,2005-12-31"])
    first = refresh.incremental_refresh(spark, staged, lake)
    assert sorted((r["movie_id"], r["title"] or "") for r in first.collect()) == [("1", "Alpha"), ("2", "")]
    _write_lines(f"{staged}/netflix/movie_titles_02.csv", ["2,2002,Beta"])
    second = refresh.incremental_refresh(spark, staged, lake)
    assert sorted((r["movie_id"], r["title"]) for r in second.collect()) == [("1", "Alpha"), ("2", "Beta")]


def test_zone_table_overwrites_and_keeps_types(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    df = gold.build_ratings(line_table(spark, RATING_FILES), line_table(spark, TITLE_FILES),
                            review_table(spark, REVIEWS))
    for fmt in ("parquet", "json", "csv"):
        zones.save_table(df, root, "silver", f"t_{fmt}", fmt)
        back = zones.write_and_read(df, root, "silver", f"t_{fmt}", fmt)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        assert bag(back) == bag(df)


def test_partitioned_ratings_prune_by_source(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    df = gold.build_ratings(line_table(spark, RATING_FILES), line_table(spark, TITLE_FILES),
                            review_table(spark, REVIEWS))
    back = publish.write_partitioned_ratings(df, root)
    assert back.columns[-1] == "source" and bag(back) == bag(df)
    only = back.where("source = 'amazon'")
    assert "PartitionFilters: [isnotnull(source" in explain_text(only)
    assert only.count() == 6


def test_registration_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    df = gold.build_ratings(line_table(spark, RATING_FILES), line_table(spark, TITLE_FILES),
                            review_table(spark, REVIEWS))
    publish.publish_gold_tables(df, root)
    location = f"{root}/_databases/reg"
    publish.register_gold_tables(spark, "reg_test", root, location)
    rows = publish.register_gold_tables(spark, "reg_test", root, location)
    assert bag(rows) == bag(df)
    assert spark.table("reg_test.customer").count() == 5
    publish.publish_gold_tables(df.where("source = 'netflix'"), root)
    publish.register_gold_tables(spark, "reg_test", root, location)
    assert spark.table("reg_test.ratings").count() == 6


def test_refresh_registers_tables(spark, raw_root):
    lake = tempfile.mkdtemp(prefix="lake-")
    refresh.full_refresh(spark, raw_root, lake, database="refresh_reg")
    assert bag(spark.table("refresh_reg.ratings")) == Counter(EXPECTED_RATINGS)
    inc_lake = tempfile.mkdtemp(prefix="lake-")
    refresh.incremental_refresh(spark, raw_root, inc_lake, database="refresh_inc")
    assert spark.table("refresh_inc.ratings").count() == len(EXPECTED_RATINGS)


def test_registration_follows_a_new_location(spark):
    df = gold.build_ratings(line_table(spark, RATING_FILES), line_table(spark, TITLE_FILES),
                            review_table(spark, REVIEWS))
    first, second = tempfile.mkdtemp(prefix="lake-"), tempfile.mkdtemp(prefix="lake-")
    publish.publish_gold_tables(df, first)
    publish.publish_gold_tables(df.where("source = 'amazon'"), second)
    location = f"{first}/_databases/moving"
    publish.register_gold_tables(spark, "moving_test", first, location)
    assert spark.table("moving_test.ratings").count() == 12
    publish.register_gold_tables(spark, "moving_test", second, location)
    assert spark.table("moving_test.ratings").count() == 6


def test_ratings_partitioned_by_source_come_together_before_they_are_written(spark):
    rows = [(str(i), "1", 3, None, "t", 2000, ("amazon", "netflix")[i % 2]) for i in range(160)]
    ratings = spark.createDataFrame(
        rows, "customer_id string, movie_id string, ranking int, date date, title string, year int, source string"
    ).repartition(8)
    stored = publish.write_partitioned_ratings(ratings, tempfile.mkdtemp(prefix="lake-"))
    assert stored.count() == 160
    assert len(stored.inputFiles()) == 2
