"""Licence scanning against a comparison of every place in a text with every place in a licence."""

import random
import re

import pytest

from cinelake.llm.licence_texts import LICENCES, NOTICES, PHRASES
from cinelake.llm.licences import SuffixAutomaton, chained, scan_licences


def common_stretches(texts, words, least):
    found = set()
    for number, text in enumerate(texts):
        for i in range(len(text)):
            for j in range(len(words)):
                if text[i] == words[j] and not (i and j and text[i - 1] == words[j - 1]):
                    n = 0
                    while i + n < len(text) and j + n < len(words) and text[i + n] == words[j + n]:
                        n += 1
                    if n >= least:
                        found.add((number, i, j, n))
    return found


def test_automaton_finds_all_common_stretches():
    chance = random.Random(4)
    for _ in range(300):
        letters = range(chance.randint(1, 4))
        texts = [chance.choices(letters, k=chance.randint(1, 12)) for _ in range(chance.randint(1, 4))]
        words = chance.choices([*letters, 9], k=chance.randint(0, 20))
        least = chance.randint(1, 3)
        found = list(SuffixAutomaton(texts).matches(words, least))
        assert len(found) == len(set(found)) and set(found) == common_stretches(texts, words, least)


def test_chains_skip_gaps_and_count_overlaps_once():
    assert chained([(0, 10, 5), (5, 17, 6)]) == [(11, 10, 23)]
    assert chained([(0, 10, 5), (3, 13, 6)]) == [(9, 10, 19)]
    # Backward in the licence or too far on in the document, they are separate.
    assert chained([(9, 0, 5), (0, 7, 6)]) == [(6, 7, 13), (5, 0, 5)]
    assert chained([(0, 0, 5), (6, 90, 6)]) == [(6, 90, 96), (5, 0, 5)]
    assert chained([(0, i * 50, 5) for i in range(3)]) == [(5, 0, 5), (5, 50, 55), (5, 100, 105)]
    assert chained([]) == []


def by_definition(text):
    """Words, and the places and labels of the phrases."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


@pytest.fixture(scope="module")
def scanned(spark):
    mit = LICENCES["MIT"]
    texts = {
        1: "Copyright 1999 Ann Example\n" + mit, 2: mit.replace("\n", "\n# ")[:-400], 3: "foo " * 50 + NOTICES["GPL-3.0-only"],
        4: None, 5: "", 6: "The mit license, MIT License; cc-by CC BY_NC apachelicense apache\x00license",
        7: "é" + mit.replace("charge", "any charge") + LICENCES["ISC"], 8: "the of and to in " * 4000 + "mit license",
        9: " ".join(mit.split()[::-1]), 10: "cc by", 11: "by cc", 12: "gnu general",
    }
    rows = [(i, text, "x", 0.5) for i, text in texts.items()] + [(11, "by cc", None, None)]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string, labels string, score double")).collect()
    assert len(found) == len(rows)
    return texts, {row["doc_id"]: row for row in found}


def test_phrases_follow_their_definition(scanned):
    texts, found = scanned
    for i, text in texts.items():
        assert tuple(found[i])[1:6] == by_definition(text), i


def test_licence_texts_are_found_whole_or_edited(scanned):
    _, found = scanned
    labels = {i: row["labels"] for i, row in found.items()}
    assert labels == {1: "MIT", 2: "", 3: "GPL-3.0-only,gpl", 4: "", 5: "", 6: "apache,cc-by,mit", 7: "ISC,MIT", 8: "mit",
                      9: "", 10: "cc-by", 11: "", 12: ""}
    assert found[1]["score"] == 1 and found[1]["spans"][0]["word"] == 4
    assert 0.5 < found[2]["score"] < 0.8 and found[5]["score"] == 0


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
