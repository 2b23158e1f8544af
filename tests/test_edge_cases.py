"""Dirty values and corner cases of the parsing and report rules."""

from __future__ import annotations

from decimal import Decimal

from cinelake.plans import gold, refine, reports
from tests.conftest import line_table, review_table, rows_of
from tests.golden import RATING_FILES, REVIEWS, TITLE_FILES


def _ratings(spark, rating_files=RATING_FILES, title_files=TITLE_FILES, reviews=REVIEWS):
    return gold.build_ratings(
        line_table(spark, rating_files), line_table(spark, title_files), review_table(spark, reviews)
    )


def test_lenient_rating_and_date_rules(spark):
    lines = line_table(spark, {"f.txt": [
        "7:", "1,4.5,2005-01-01", "2,9,2005-01-01", "3, 3,2005-01-01", "4,0,2005-01-01",
        "5,x,2005-01-01", "6,,2005-01-01", "7,4,2005-02-30", "8,4,01/02/2005", "9,4,unknown",
        "10,4,2005-01-01 ", "11,4,2005-01-01\r", "12,.5,2005-01-01",
    ]})
    got = rows_of(refine.parse_block_ratings(lines), "customer_id")
    assert [(r[1], r[2]) for r in got] == [("1", 4), ("2", 9), ("3", 3), ("4", 0)]


def test_header_with_trailing_space_is_not_a_header(spark):
    lines = line_table(spark, {"f.txt": ["1:", "7: ", "5,3,2005-01-01"]})
    assert [(r["movie_id"], r["customer_id"]) for r in refine.parse_block_ratings(lines).collect()] == [("1", "5")]


def test_padded_header_joins_catalogue_and_keeps_its_text(spark):
    ratings = _ratings(spark, {"f.txt": ["007:", "5,3,2005-01-01"]}, {"t.csv": ["7,2000,Seven"]}, [])
    assert [(r["movie_id"], r["title"]) for r in ratings.collect()] == [("007", "Seven")]


def test_review_customer_ids(spark):
    rows = [dict(marketplace="US", customer_id=c, product_id="B1", review_id=f"R{i}", star_rating="5",
                 review_date="2015-01-01", product_title="T") for i, c in enumerate(["007", "abc", "3000000000"])]
    got = sorted((r["customer_id"] or "") for r in refine.normalize_reviews(review_table(spark, rows)).collect())
    assert got == ["", "", "7"]


def test_duplicate_catalogue_id_doubles_ratings(spark):
    titles = {"t.csv": TITLE_FILES["movie_titles.csv"] + ["1,2001,Alpha"]}
    netflix = _ratings(spark, title_files=titles).where("source = 'netflix' and movie_id = '1'")
    assert netflix.count() == 6


def test_unmatched_rating_empties_q6(spark):
    files = dict(RATING_FILES)
    files["combined_data_3.txt"] = ["99:", "30,5,2005-01-01"]
    assert _ratings(spark, rating_files=files).transform(reports.missing_from_netflix).count() == 0


def test_untitled_review_changes_q2_and_q5(spark):
    extra = dict(marketplace="US", customer_id="30", product_id="B09", review_id="R9",
                 star_rating="4", review_date="2015-01-01")
    ratings = _ratings(spark, reviews=REVIEWS + [extra])
    assert rows_of(reports.catalog_size(ratings)) == [("amazon", 4), ("netflix", 4)]
    assert rows_of(reports.catalog_overlap(ratings)) == [(20.0,)]
    assert reports.missing_from_amazon(ratings).count() == 0


def test_half_up_average_qualifies(spark):
    rows = [("c", "m", 5, "2015-01-01", "T", 2015, "amazon")] * 99 + [("c", "m", 4, "2015-01-01", "T", 2015, "amazon")] * 101
    df = spark.createDataFrame(rows, "customer_id string, movie_id string, ranking int, date string, "
                                     "title string, year int, source string").selectExpr(
        "customer_id", "movie_id", "ranking", "cast(date as date) as date", "title", "year", "source")
    got = reports.latest_day_best_titles(df, "amazon").collect()
    assert [(r["total_weighted_ranking"], r["weighted_average"]) for r in got] == [(899, Decimal("4.50"))]


def test_null_rating_lowers_weighted_average(spark):
    rows = [("c", "m", 5, "T"), ("d", "m", None, "T")]
    df = spark.createDataFrame(rows, "customer_id string, movie_id string, ranking int, title string").selectExpr(
        "customer_id", "movie_id", "ranking", "date'2015-01-01' as date", "title", "2015 as year", "'amazon' as source")
    assert reports.latest_day_best_titles(df, "amazon").count() == 0


def test_customer_tie_broken_by_text(spark):
    rows = [(c, t) for c, n in [("1", 5), ("2", 5), ("3", 5), ("4", 5), ("9", 1), ("10", 1)] for t in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, t int").selectExpr(
        "customer_id", "'m' as movie_id", "4 as ranking", "date'2015-01-01' as date",
        "cast(t as string) as title", "2015 as year", "'netflix' as source")
    got = [r["customer_id"] for r in reports.top_customers(df).collect()]
    assert got == ["1", "2", "3", "4", "10"]


def test_no_retailer_rows(spark):
    ratings = _ratings(spark, reviews=[])
    assert rows_of(reports.catalog_overlap(ratings)) == [(None,)]
    assert rows_of(reports.rating_gap(ratings)) == [(None,)]
    assert reports.latest_day_title_count(ratings, "amazon").first()[0] == 0
    assert reports.latest_day_best_titles(ratings, "amazon").count() == 0
    everything = ratings.where("ranking in (4, 5)").select("title").distinct().count()
    assert reports.missing_from_amazon(ratings).count() == everything


def test_every_line_lands_once(spark):
    classified = refine.classify_block_lines(line_table(spark, RATING_FILES))
    kinds = {(r["file"], r["line_no"]): r["kind"] for r in classified.collect()}
    assert len(kinds) == sum(len(v) for v in RATING_FILES.values())
    reasons = sorted(r["reason"] for r in refine.rejected_block_lines(line_table(spark, RATING_FILES)).collect())
    assert reasons == ["bad_date", "bad_rating", "blank", "missing_field", "no_header"]


def test_catalogue_join_same_without_broadcast(spark):
    from collections import Counter

    from tests.conftest import explain_text

    bound = "spark.sql.autoBroadcastJoinThreshold"
    block = refine.parse_block_ratings(line_table(spark, RATING_FILES))
    catalog = refine.type_title_catalog(line_table(spark, TITLE_FILES))
    small = Counter(tuple(r) for r in gold.enrich_ratings(block, catalog).collect())
    before = spark.conf.get(bound)
    spark.conf.set(bound, "-1")
    try:
        large = gold.enrich_ratings(block, catalog)
        assert "BroadcastHashJoin" not in explain_text(large)
        assert Counter(tuple(r) for r in large.collect()) == small
    finally:
        spark.conf.set(bound, before)
