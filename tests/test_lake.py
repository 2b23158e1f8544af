"""Jobs that change a published lake: what readers see, stops half-way, corrections, layout."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from cinelake.plans import publish, refresh
from cinelake.schemas import RATINGS_SCHEMA
from cinelake.sources import states
from tests.conftest import explain_text
from tests.golden import EXPECTED_RATINGS, RATING_FILES, REVIEWS, TITLE_FILES
from tests.test_io import _write_lines, _write_reviews, bag


class Stop(Exception):
    """A job that is stopped half-way."""


def stop(*args, **kwargs):
    raise Stop


@pytest.fixture()
def raw_root():
    """Raw files whose names hold signs that readers could take for patterns or codes."""
    root = tempfile.mkdtemp(prefix="raw-")
    for name, lines in RATING_FILES.items():
        _write_lines(f"{root}/netflix/{name.replace('.txt', ' [a]%20+é.txt')}", lines)
    for name, lines in TITLE_FILES.items():
        _write_lines(f"{root}/netflix/{name}", lines)
    _write_reviews(f"{root}/amazon/part {{1}}.tsv", REVIEWS[:4])
    _write_reviews(f"{root}/amazon/part%202.tsv", REVIEWS[4:])
    return root


@pytest.fixture()
def lake():
    return tempfile.mkdtemp(prefix="lake-")


def dimensions(spark, lake):
    state = states.current(spark, lake)
    return [bag(states.read_parts(spark, lake, name, state[name]).drop("load_id")) for name in ("customer", "movies")]


def expected_dimensions(ratings):
    return [Counter({(r[0],) for r in ratings}), Counter({(r[1], r[4]) for r in ratings})]


def test_readers_see_one_state_throughout_a_refresh(spark, raw_root, lake, monkeypatch):
    first = spark.createDataFrame([EXPECTED_RATINGS[0]], RATINGS_SCHEMA)
    publish.publish_gold_tables(first, lake)
    named = publish.register_gold_tables(spark, "gapless", lake)
    write, seen = states.write_part, []

    def watched(*args, **kwargs):
        part = write(*args, **kwargs)
        seen.append((bag(publish.stored_ratings(spark, lake)), *dimensions(spark, lake)))
        return part

    monkeypatch.setattr(states, "write_part", watched)
    after = refresh.full_refresh(spark, raw_root, lake)
    assert len(seen) == 7 and all(state == (bag(first), *expected_dimensions([EXPECTED_RATINGS[0]])) for state in seen)
    assert bag(after) == bag(spark.table("gapless.ratings")) == Counter(EXPECTED_RATINGS) and named.columns == after.columns
    assert dimensions(spark, lake) == expected_dimensions(EXPECTED_RATINGS)
    # Read without regard to states, the folders hold the new rows alone.
    assert spark.read.parquet(f"{lake}/gold/tables/ratings").count() == len(EXPECTED_RATINGS)


def test_corrected_files_replace_their_rows_only(spark, raw_root, lake, monkeypatch):
    rating_file, export = (glob.glob(f"{raw_root}/{folder}")[0] for folder in ("netflix/combined_data_1*", "amazon/*1}.tsv"))
    right = open(rating_file, encoding="utf-8").read()
    _write_lines(rating_file, [line.replace(",5,", ",1,") for line in right.split("\n")[:-3]])
    _write_reviews(export, REVIEWS[:2])
    wrong = bag(refresh.full_refresh(spark, raw_root, lake))
    state = states.current(spark, lake)
    _write_lines(rating_file, right.split("\n")[:-1])
    _write_reviews(export, REVIEWS[:4])
    for other in glob.glob(f"{raw_root}/*/*"):
        os.utime(other, (2e9, 2e9))  # delivered again as well, unchanged
    assert wrong != Counter(EXPECTED_RATINGS)
    read = []
    parse = refresh._parsed
    monkeypatch.setattr(refresh, "_parsed", lambda s, l, files: read.extend(f["path"] for f in files) or parse(s, l, files))
    with monkeypatch.context() as patch:
        patch.setattr(states, "switch", stop)
        with pytest.raises(Stop):
            refresh.reload_corrected_files(spark, raw_root, lake)
    assert bag(publish.stored_ratings(spark, lake)) == wrong and states.current(spark, lake) == state
    read.clear()
    assert bag(refresh.reload_corrected_files(spark, raw_root, lake)) == Counter(EXPECTED_RATINGS)
    assert sorted(read) == sorted(f"file:{path}" for path in (rating_file, export))
    assert dimensions(spark, lake) == expected_dimensions(EXPECTED_RATINGS)
    state = states.current(spark, lake)
    assert bag(refresh.reload_corrected_files(spark, raw_root, lake)) == Counter(EXPECTED_RATINGS)
    assert bag(refresh.incremental_refresh(spark, raw_root, lake)) == Counter(EXPECTED_RATINGS)
    assert states.current(spark, lake) == state


def test_stored_rows_are_not_sorted_to_find_those_of_corrected_files(spark, raw_root, lake, monkeypatch):
    refresh.full_refresh(spark, raw_root, lake)
    with open(glob.glob(f"{raw_root}/netflix/combined_data_1*")[0], "a", encoding="utf-8") as file:
        file.write("5,5,2005-01-01\n")
    write, plans = states.write_part, {}

    def watched(rows, root, name):
        plans.setdefault(name, explain_text(rows))  # the first part of a table has the rows that stay
        return write(rows, root, name)

    monkeypatch.setattr(states, "write_part", watched)
    refresh.reload_corrected_files(spark, raw_root, lake)
    for name in ("processed_netflix", "ratings"):
        assert "BroadcastHashJoin LeftAnti" in plans[name] and "SortMergeJoin" not in plans[name]


def test_broken_deliveries_are_not_published(spark, raw_root, lake):
    broken = tempfile.mkdtemp(prefix="raw-")
    _write_lines(f"{broken}/netflix/movie_titles.csv", ["1,2001,Alpha"])
    _write_lines(f"{broken}/netflix/combined_data_1.txt", ["1:", *["5;5;2005-01-01"] * 20])

    def checks(root):
        return {row["check_name"]: tuple(row)[1:] for row in refresh.checked_refresh(spark, root, lake, 0.5).collect()}

    assert checks(broken)["bad_lines"] == (20 / 21, False, False, 0)
    assert publish.stored_ratings(spark, lake) is None and not glob.glob(f"{lake}/gold/**/*.parquet", recursive=True)
    assert checks(raw_root)["amazon_rows"] == (None, True, True, len(EXPECTED_RATINGS))
    found = checks(broken)
    assert found["amazon_rows"] == found["netflix_rows"] == (0, False, False, len(EXPECTED_RATINGS))
    assert bag(publish.stored_ratings(spark, lake)) == Counter(EXPECTED_RATINGS)


def test_latest_day_lies_in_few_row_groups(spark, lake):
    start = dt.date(2001, 1, 1)
    rows = [(str(i), "1", 5, start + dt.timedelta(days=i * 7919 % 1500), "A", 2001, ("amazon", "netflix")[i % 2]) for i in range(6000)]
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    try:
        publish.publish_gold_tables(spark.createDataFrame(rows, RATINGS_SCHEMA).repartition(8), lake)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    latest = max(row[3] for row in rows if row[6] == "netflix")
    groups = read = 0
    for path in glob.glob(f"{lake}/gold/tables/ratings/*/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        for i in range(meta.num_row_groups):
            held = {(c := meta.row_group(i).column(j)).path_in_schema: c.statistics for j in range(meta.num_columns)}
            groups += 1
            read += held["date"].min <= latest <= held["date"].max and held["source"].min <= "netflix" <= held["source"].max
    assert groups >= 8 and read <= groups / 3
