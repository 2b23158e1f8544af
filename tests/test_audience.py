"""Retention, launch catalogue, recommendations and the combined market report."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cinelake import runs
from cinelake.plans import audience
from cinelake.schemas import RATINGS_SCHEMA
from tests.conftest import explain_text, rows_of


def _ratings(spark, rows):
    """Ratings from (customer, title, ranking, day of 2005, source)."""
    start = dt.date(2005, 1, 1)
    return spark.createDataFrame(
        [(c, "1", r, start + dt.timedelta(days=d), t, 2000, s) for c, t, r, d, s in rows], RATINGS_SCHEMA
    )


@pytest.mark.parametrize("candidates, recounted", [(1000, 50), (2, 1)])
def test_launch_catalog_against_brute_force(spark, data_root, monkeypatch, candidates, recounted):
    monkeypatch.setattr(audience, "CANDIDATES", candidates)
    monkeypatch.setattr(audience, "RECOUNTED", recounted)
    data = f"{data_root}/sf0.001"
    fans = defaultdict(set)
    for row in runs.ratings(spark, data).where("ranking in (4, 5)").collect():
        if row["title"] is not None and row["customer_id"] is not None:
            fans[row["title"]].add(row["customer_id"])
    everyone, reached, expected = set().union(*fans.values()), set(), []
    for rank in range(1, 21):
        title = min(fans, key=lambda t: (-len(fans[t] - reached), t.encode()))
        added = len(fans[title] - reached)
        if not added:
            break
        reached |= fans[title]
        expected.append((rank, title, added, len(reached), len(reached) / len(everyone)))
    assert rows_of(runs.launch_catalog(spark, data), "rank") == expected


def test_launch_catalog_ends_when_no_title_adds_anyone(spark):
    rows = [("1", "B", 5, 0, "netflix"), ("1", "A", 4, 0, "amazon"), ("2", "C", 3, 0, "amazon"), (None, "D", 5, 0, "amazon")]
    assert rows_of(audience.launch_catalog(_ratings(spark, rows))) == [(1, "A", 1, 1, 1.0)]
    assert audience.launch_catalog(_ratings(spark, rows[2:])).count() == 0


def test_recommendations_follow_taste(spark):
    # Two made-up tastes: customers rate the titles of one letter only.
    rows = [
        (f"{kind}{i}", f"{kind}{title:02}", 5, day, "netflix")
        for kind in "XY" for i in range(140) for day, title in enumerate(random.Random(i).sample(range(14), 6))
    ]
    training, held_out = audience.before_latest_day(_ratings(spark, rows))
    ours, popular = audience.recommend_from(training, prior=5)
    given = ours.collect()
    seen = {(r["customer_id"], r["title"]) for r in training.collect()}
    assert Counter(r["customer_id"] for r in given) == {f"{k}{i}": 10 for k in "XY" for i in range(140)}
    assert not seen & {(r["customer_id"], r["title"]) for r in given}
    own_taste = [r["title"][0] == r["customer_id"][0] for r in given if r["rank"] <= 3]
    assert sum(own_taste) > 0.9 * len(own_taste)
    assert audience.hits(ours, held_out) > audience.hits(popular, held_out)


def test_customers_without_much_rated_titles_get_popular_ones(spark):
    rows = [(f"a{i}", "A", 5, 1, "netflix") for i in range(9)] + [(f"b{i}", "B", 5, 1, "netflix") for i in range(6)]
    training = _ratings(spark, [*rows, ("c", "C", 5, 1, "netflix")]).select("customer_id", "title", "ranking")
    ours, popular = audience.recommend_from(training, seeds=1, prior=1)
    for found in (ours, popular):
        assert rows_of(found.where("customer_id = 'c'").orderBy("rank").select("rank", "title")) == [(1, "A"), (2, "B")]


def test_latest_day_is_found_once_for_all_comparisons(spark):
    rows = [("a", "A", 5, 1, "netflix"), ("a", "B", 4, 2, "netflix"), ("a", "C", 3, 2, "netflix"), ("b", "A", 2, 3, "netflix")]
    held_out = audience.before_latest_day(_ratings(spark, rows))[1]
    assert sorted(rows_of(held_out)) == [("a", "B", 4), ("a", "C", 3), ("b", "A", 2)]
    plan = explain_text(held_out)
    assert "Join" not in plan and "Aggregate" not in plan


def test_recommendations_keep_up_with_popularity(spark, data_root):
    training, held_out = audience.before_latest_day(runs.ratings(spark, f"{data_root}/sf0.01"))
    ours, popular = audience.recommend_from(training)
    found, baseline = audience.hits(ours, held_out), audience.hits(popular, held_out)
    print("hits", found, baseline)
    assert found >= baseline - 3 * baseline**0.5


def test_market_report_repeats_the_reports(spark, data_root):
    data = f"{data_root}/sf0.001"
    figures = runs.market_report(spark, data)
    assert figures.columns == ["report", "platform", "subject", "metric", "value"]
    found = defaultdict(set)
    for report, *rest in rows_of(figures):
        found[report].add(tuple(rest))
    assert found["q01_catalog_size"] == {(s, None, "movie_count", float(n)) for s, n in rows_of(runs.catalog_size(spark, data))}
    assert found["q04_top_release_year"] == {
        (None, str(y), "film_count", float(n)) for y, n in rows_of(runs.top_release_year(spark, data))
    }
    assert found["q05_missing_from_amazon"] == {(None, t, "title", None) for t, in rows_of(runs.missing_from_amazon(spark, data))}
    assert found["q06_missing_from_netflix"] == {(None, t, "title", None) for t, in rows_of(runs.missing_from_netflix(spark, data))}
    assert found["q08_top_customers"] == {(p, c, "product_count", float(n)) for p, c, n in rows_of(runs.top_customers(spark, data))}
    assert len(found["q10_latest_best_amazon"]) == 3 * runs.latest_best_amazon(spark, data).count()
