"""Ranked search against scoring every document for every query."""

import math
import random
import re

import pytest

from cinelake.llm import ranking
from cinelake.llm.rows import bounded_parts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_scores(docs, items, count):
    """(item, rank, document, score) by the definition of the score."""
    held = [(key, terms(text)) for key, text in docs if terms(text)]
    total = sum(len(words) for _, words in held)
    rows = []
    for item, text in items:
        scores = []
        for key, words in held:
            score, m = 0, 75 + 25 * len(words) * len(held) // total
            for term in terms(text):
                df, tf = sum(term in w for _, w in held), words.count(term)
                if tf:
                    score += math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:count], 1)]
    return sorted(rows)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 300)
    monkeypatch.setattr(ranking, "FIRST_READ", 2)
    monkeypatch.setattr(ranking, "QUERY_BYTES", 90)


def test_ranks_equal_those_of_all_scores(spark, small_blocks):
    chance = random.Random(2)
    words = ["a", "B", "c3", "É", "été", "The", "the", "x-y", "z_", "Ж", "q", "rare", "\x00n"]
    text = lambda n: chance.choice([" ", "\n", "."]).join(chance.choices(words, range(1, 14), k=n))
    docs = [(i, text(chance.choice([1, 3, 8, 40]))) for i in range(250)]
    docs += [(900, None), (901, ""), (902, "?! "), (903, "rare " * 3000), (904, docs[3][1]), (905, docs[3][1])]
    items = [(i, text(6)) for i in range(12)] + [(50, None), (51, ""), (52, "nowhere"), (None, "rare a a")]
    table = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, n int, terms string").repartition(3)
    found = ranking.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), 7)
    rows = sorted((tuple(r) for r in found.collect()), key=str)
    assert rows == sorted(all_scores([d for d in docs], [i for i in items if i[0] is not None], 7)
                          + all_scores(docs, items[-1:], 7), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), items).collect() == []
    assert ranking.rank_documents(docs, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in ranking.rank_documents(docs, items).collect()] == [(1, 1, 1)]


def test_parts_hold_every_row_and_few_bytes(spark):
    rows = spark.createDataFrame([(None,), ("é" * 5,), ("a" * 30,), ("b",), ("c" * 9,)], "text string").coalesce(1)
    parts = [[r["text"] for r in part] for part in bounded_parts(rows, "text", 10)]
    assert parts == [[None, "é" * 5], ["a" * 30], ["b", "c" * 9]]
