"""Title identity clusters against a brute-force union-find; the model beats the baseline."""

from __future__ import annotations

import re
import unicodedata

from cinelake import runs
from cinelake.plans import identity, model


def _name(title: str) -> str:
    folded = re.sub(r"\s+", " ", unicodedata.normalize("NFC", title)).strip().lower()
    return re.sub(r" (\([^()]*\)|\[[^\[\]]*\])$", "", folded)


def brute_force_clusters(rows):
    nodes = {f"{s}:{m}" for s, m, _ in rows if m is not None}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for s, m, t in rows:
        if m is not None and t is not None:
            by_name.setdefault(_name(t), []).append(f"{s}:{m}")
    for members in by_name.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_clusters_match_brute_force(spark, data_root):
    ratings = runs.ratings(spark, f"{data_root}/sf0.01")
    rows = [(r["source"], r["movie_id"], r["title"]) for r in
            ratings.select("source", "movie_id", "title").distinct().collect()]
    expected = brute_force_clusters(rows)
    got = {f"{r['source']}:{r['movie_id']}": (r["cluster"], r["cluster_size"])
           for r in identity.title_identity_clusters(ratings).collect()}
    assert got == expected


def test_clusters_link_transitively(spark):
    rows = [("amazon", "B1", "Alpha (DVD)"), ("amazon", "B1", "Beta"), ("netflix", "7", "beta  "),
            ("netflix", "8", "ALPHA"), ("netflix", "9", None), ("amazon", "B2", "Gamma [Blu-ray]")]
    df = spark.createDataFrame(rows, "source string, movie_id string, title string")
    got = {(r["source"], r["movie_id"]): (r["cluster"], r["cluster_size"])
           for r in identity.title_identity_clusters(df).collect()}
    assert got[("netflix", "7")] == ("amazon:B1", 3)
    assert got[("netflix", "8")] == ("amazon:B1", 3)
    assert got[("netflix", "9")] == ("netflix:9", 1)
    assert got[("amazon", "B2")] == ("amazon:B2", 1)


def test_model_not_worse_than_baseline(spark, data_root):
    result = model.rating_model_rmse(runs.ratings(spark, f"{data_root}/sf0.01")).collect()
    assert result
    for r in result:
        assert r["test_rows"] > 0
        assert r["model_rmse"] <= r["baseline_rmse"]


def test_the_model_takes_its_ratings_only_once(spark):
    taken = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            taken.add(len(frame))
            yield frame

    ratings = spark.range(400).selectExpr(
        "cast(id % 20 as string) customer_id", "cast(id % 5 as int) + 1 ranking", "date '2020-01-01' + cast(id as int) date",
        "cast(id % 7 as string) title", "'netflix' source",
    )
    found = model.rating_model_rmse(ratings.mapInPandas(count, ratings.schema)).collect()
    assert [row["test_rows"] for row in found] == [90]
    assert taken.value == 400
