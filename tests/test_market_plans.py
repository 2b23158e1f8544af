"""Market history, corrected ratings, fair scores and demand forecasts."""

from __future__ import annotations

import datetime as dt
import logging
import re

import numpy as np
import pytest

from cinelake import runs
from cinelake.plans import cleaning, forecast, history, reports, scores
from cinelake.schemas import RATINGS_SCHEMA
from tests.conftest import line_table, review_table, rows_of
from tests.reference import assert_matches


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("run, sql", [
    (runs.market_history, history.MARKET_HISTORY_SQL), (runs.clean_ratings, cleaning.CLEAN_RATINGS_SQL),
])
def test_against_sql(spark, data_root, folder, run, sql):
    assert_matches(run(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_last_month_agrees_with_the_reports(spark, data_root):
    ratings = runs.ratings(spark, f"{data_root}/sf0.001").where("date is not null")
    *_, last = rows_of(history.market_history(ratings), "month")
    sizes = dict(rows_of(reports.catalog_size(ratings)))
    assert last[1:3] == (sizes["amazon"], sizes["netflix"])
    assert last[5] == reports.rating_gap(ratings).first()[0]
    assert history.market_history(ratings.limit(0)).collect() == []


def test_corrections(spark, tmp_path):
    # Made-up lines and reviews with the faults that are corrected.
    lines = line_table(spark, {
        "data_2.txt": ["007,4,2005-01-02", "004: ", "8, 3 ,02/01/2005\r", "8,3,2005-02-01", "x,3,2005-02-01", ""],
        "data_10.txt": [" 9,5,2005-03-01", "9,6,2005-03-01", "9,5,2005-02-30"],
        "data_1.txt": ["1,1,2005-01-01", "03:"],
    })
    titles = line_table(spark, {"b.csv": ["3,1999,Late"], "a.csv": ["3,2001, Good, Bad ", "4,NULL,Café"]})
    base = {"marketplace": "us", "star_rating": "5", "review_date": "2005-01-01", "product_id": "P"}
    reviews = review_table(spark, [
        {**base, "review_id": "a", "customer_id": "00012345678901234", "product_title": " "},
        {**base, "review_id": "b", "customer_id": "2", "product_title": "B"},
        {**base, "review_id": "c", "customer_id": "-2", "product_title": "A"},
        {**base, "review_id": "d", "customer_id": "2", "product_id": "Q"},
        {**base, "review_id": "e", "customer_id": "2", "marketplace": "UK"},
    ])
    day = dt.date
    assert set(rows_of(cleaning.clean_ratings(lines, titles, reviews, str(tmp_path)))) == {
        ("7", "3", 4, day(2005, 1, 2), "Good, Bad", 2001, "netflix"),
        ("8", "4", 3, day(2005, 2, 1), "Café", None, "netflix"),
        ("9", "4", 5, day(2005, 3, 1), "Café", None, "netflix"),
        ("12345678901234", "P", 5, day(2005, 1, 1), "A", 2005, "amazon"),
        ("2", "P", 5, day(2005, 1, 1), "B", 2005, "amazon"),
        ("2", "Q", 5, day(2005, 1, 1), None, 2005, "amazon"),
    }
    assert rows_of(cleaning.quarantine(spark, str(tmp_path)), "place") == [
        ("reviews", "c", "bad_customer"), ("rating_lines", "data_1.txt:1", "no_block"),
        ("rating_lines", "data_10.txt:2", "bad_rating"), ("rating_lines", "data_10.txt:3", "bad_date"),
        ("rating_lines", "data_2.txt:5", "bad_customer"), ("rating_lines", "data_2.txt:6", "bad_customer"),
    ]


def exact_scores(rows, penalty):
    """Title effects and the mean ranking, from the equations solved whole."""
    titles, customers = (sorted({row[i] for row in rows}) for i in (1, 0))
    means = {s: np.mean([r for _, _, r, source in rows if source == s]) for s in {row[3] for row in rows}}
    design = np.zeros((len(rows), len(titles) + len(customers)))
    for i, (customer, title, _, _) in enumerate(rows):
        design[i, titles.index(title)] = design[i, len(titles) + customers.index(customer)] = 1
    above = np.array([r - means[s] for _, _, r, s in rows])
    effects = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]), design.T @ above)
    return {t: np.mean([row[2] for row in rows]) + effects[i] for i, t in enumerate(titles)}


@pytest.mark.parametrize("penalty", [5.0, 0.5])
def test_fair_scores_are_the_exact_solution(spark, data_root, penalty):
    ratings = runs.ratings(spark, f"{data_root}/sf0.001")
    used = ratings.where("title is not null and customer_id is not null and ranking between 1 and 5")
    rows = [tuple(r) for r in used.select("customer_id", "title", "ranking", "source").collect()]
    found = {r["title"]: r for r in scores.fair_title_scores(ratings, penalty).collect()}
    expected = exact_scores(rows, penalty)
    assert found.keys() == expected.keys()
    assert max(abs(found[t]["score"] - expected[t]) for t in expected) < 1e-5
    assert sum(r["rating_count"] for r in found.values()) == len(rows)
    assert scores.fair_title_scores(ratings.limit(0)).collect() == []


def test_forecast_beats_repetition(spark, data_root, caplog):
    ratings = runs.ratings(spark, f"{data_root}/sf0.1")
    with caplog.at_level(logging.INFO):
        rows = forecast.forecast_title_demand(ratings).collect()
    ours, repeated = map(float, re.findall(r": ([0-9.]+)", caplog.text.split("demand forecast")[1]))
    print("errors", ours, repeated, len(rows))
    assert ours < repeated
    assert all(r["forecast"] >= 0 for r in rows)
    assert len({(r["title"], r["month"]) for r in rows}) == len(rows)


def test_forecast_learns_from_the_past_only(spark):
    past = [("1", "1", 5, dt.date(2005, m, 1), "A", 2000, "netflix") for m in range(1, 10) for _ in range(m)]
    later = [("1", "1", 5, dt.date(2005, 10, 1), t, 2000, "netflix") for t in "AAB"]
    ahead = [rows_of(forecast.forecast_title_demand(spark.createDataFrame(r, RATINGS_SCHEMA))) for r in (past, past + later)]
    assert ahead[0] == ahead[1]
    assert [row[:2] for row in ahead[0]] == [("A", dt.date(2005, m, 1)) for m in (10, 11, 12)]
    assert forecast.forecast_title_demand(spark.createDataFrame([], RATINGS_SCHEMA)).collect() == []


def test_scores_are_the_same_when_titles_are_too_many_to_send(spark, monkeypatch):
    ratings = spark.range(300).selectExpr(
        "cast(id * 7 % 31 as string) customer_id", "cast(id * id % 5 as int) + 1 ranking", "cast(id % 11 as string) title",
        "if(id % 11 < 5, 'amazon', 'netflix') source",
    )
    sent = {row["title"]: row["score"] for row in scores.fair_title_scores(ratings).collect()}
    monkeypatch.setattr(scores, "SENT_TITLES", 0)
    joined = {row["title"]: row["score"] for row in scores.fair_title_scores(ratings).collect()}
    assert joined == pytest.approx(sent, abs=1e-9)
