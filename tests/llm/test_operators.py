"""Corpus operators against brute force, on small tables with odd rows. All texts, credentials
and pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm import (
    decontaminate,
    extraction,
    neighbours,
    packing,
    repeats,
    secrets,
    sharding,
    simhash,
    toxicity,
    warc,
)
from cinelake.llm.labelled_pages import PAGES
from tests.conftest import explain_text, rows_of

WORDS = [f"w{i}{'abcdefg'[i % 7] * (i % 5)}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty and repeated rows, ties, a long text, and columns with clashing names."""
    texts = [prose(i, 40 + i) for i in range(30)]
    texts += [texts[3], texts[4] + " end", None, "", "one", prose(99, 9000), "x " + texts[5][:300] + " y"]
    rows = [(i, text, f"s{i % 4}", "shard") for i, text in enumerate(texts)]
    rows += [rows[0], (None, texts[6], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_shards_keep_keys_and_number_slots(docs):
    rows = sharding.shard_records(docs, [1.0, 2.0, 1.0]).collect()
    assert len(rows) == docs.count()
    for shard in {row["shard"] for row in rows}:
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(
            range(sum(row["shard"] == shard for row in rows))
        )
    assert all(row["grown_shard"] in (row["shard"], 3) for row in rows)
    assert sharding.shard_records(docs.limit(0), [1.0]).count() == 0


def test_secrets_tell_live_from_copied(spark):
    live, copied = "token = 'k3yk3yk3y'", "password: changeme1"
    rows = [(i, f"é {copied}", f"o{i}") for i in range(4)] + [(9, f"😀 {live} {'a1' * 16}", "o1"), (10, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = by_id(secrets.scan_secrets(table, F.col("source"), F.col("source")))
    assert found[9]["spans"] == found[9]["live_spans"] == "assign:2:20,hex:22:54"
    assert (found[0]["spans"], found[0]["n_live"]) == ("assign:2:21", 0)
    assert found[10]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    texts = by_id(secrets.redact_live(table, F.col("source"), F.col("source")))
    assert texts[9]["text"] == "😀 token = '<secret>' <secret>" and texts[0]["text"] == f"é {copied}"


def test_secret_spans_equal_a_plain_search(spark):
    """Candidates that touch, overlap or are too short, beside signs of several bytes."""
    chance = random.Random(6)
    bits = ["token", "PassWord", "api_key", "apikey", '"', "'", " ", ":", "=", "é", "😀", "AKIA" + "Z9" * 7, "AKIAB", "0af3" * 8, "c0ffee", "x"]
    texts = ["".join(chance.choices(bits, k=chance.randint(0, 60))) for _ in range(300)]
    table = spark.createDataFrame([(i, t, str(i % 50)) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = by_id(secrets.scan_secrets(table, F.col("source"), F.col("source")))
    redacted = by_id(secrets.redact_live(table, F.col("source"), F.col("source")))
    for i, text in enumerate(texts):
        spans, live = [], set(found[i]["live_spans"].split(","))
        gone = []
        for rank, (kind, (pattern, group, least)) in enumerate(secrets.KINDS.items()):
            for m in re.finditer(pattern, text):
                if len(m[group]) >= least:
                    spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
                    if spans[-1][2] in live:
                        gone.append((m.end() - len(m[group]), m.end()))
        assert found[i]["spans"] == ",".join(s[2] for s in sorted(spans))
        left, at = "", 0
        for start, end in sorted(gone):
            left, at = (left + text[at:start] + "<secret>" if start >= at else left), max(at, end)
        assert redacted[i]["text"] == left + text[at:]
    assert sum(r["n_live"] for r in found.values()) > 20


def test_very_many_secrets_in_one_text(spark):
    text = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000))
    table = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    started = time.monotonic()
    assert secrets.scan_secrets(table, F.col("source"), F.col("source")).first()["n_live"] == 100_000
    assert secrets.redact_live(table, F.col("source"), F.col("source")).first()["text"] == " ".join(["<secret>"] * 100_000)
    assert time.monotonic() - started < 60


def test_packing_is_gapless_and_tight(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(docs, vocabulary, length=512, keep_ids=True).collect()
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0) and len(row["ids"]) == row["length"]
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 512 and len(ends) <= sum(ends.values()) / 512 * 1.1 + 1
    long = sorted((r for r in rows if r["doc_id"] == 35), key=lambda r: r["piece"])
    ids = [i for row in long for i in row["ids"]]
    assert packing.encoder(vocabulary).decode(ids[:-1]) == prose(99, 9000) and ids[-1] == 0


def test_ids_equal_those_of_the_whole_tokenizer(docs):
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoding = packing.encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    space = " \t" * 300_000
    texts = [space + "x", "a" + space, f"é{space}\n b{space[:5000]}\xa0c", "\x1c\x1f  \u3000 ok's 12!?\r\n ", "", " ", "日本 😀<s>", "\0"]
    for text in texts:
        assert packing.token_ids(encoding, text).tolist() == whole.encode(text, add_special_tokens=False).ids
    rows = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    assert rows.count() >= docs.count()
    pieces = packing.piece_column(os.path.join(folder, "byte_bpe_50k.tiktoken"), 2048, False)
    cut = docs.select("doc_id", pieces(F.col("text")).alias("pieces")).select("doc_id", F.inline("pieces"))
    assert explain_text(cut).count("- ArrowEvalPython") == 1


def test_near_duplicates_match_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = [int(row["fingerprint"], 16) for row in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    for i, row in enumerate(rows):
        ids = [r["doc_id"] for r, g in zip(rows, group, strict=True) if g == group[i] and r["doc_id"] is not None]
        assert row["component_id"] == min(ids)
    assert simhash.without_near_duplicates(docs).count() == len(set(group))


def check_repeats(docs):
    found, seen = by_id(repeats.remove_repeats(docs)), set()
    for key, text in sorted({(r["doc_id"], r["text"] or "") for r in docs.collect()}):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(byte for byte, mark in zip(data, gone, strict=True) if not mark)
        assert (found[key]["n_removed"], found[key]["kept_sha256"]) == (sum(gone), hashlib.sha256(kept).hexdigest())


def test_repeats_match_all_strings(docs, monkeypatch):
    check_repeats(docs.where("doc_id is not null"))
    monkeypatch.setattr(repeats, "CROWDED", 1)
    check_repeats(docs.where("doc_id is not null"))


def test_strings_of_one_hash_are_told_apart_by_their_bytes(monkeypatch):
    hashes = repeats.stretch_hashes
    monkeypatch.setattr(repeats, "stretch_hashes", lambda data, length: hashes(data, length) % np.uint64(5))
    data = np.frombuffer((prose(1, 60) + prose(2, 40) + prose(1, 60)[50:] + prose(3, 9) + prose(2, 40)).encode(), np.uint8)
    strings = [data[i : i + 100].tobytes() for i in range(len(data) - 99)]
    expected = [string in strings[:i] for i, string in enumerate(strings)]
    assert repeats.seen_before(data, np.arange(len(strings))).tolist() == expected and 300 < sum(expected) < len(strings) - 300


def test_runs_of_one_character_do_not_gather(spark, monkeypatch):
    find, most = repeats._find_repeats, repeats.CROWDED * 2 * repeats.LENGTH

    def watched(batches):
        def sized():
            held: dict[int, int] = {}
            for batch in batches:
                for key, context in zip(batch["hash"].to_pylist(), batch["context"].to_pylist(), strict=True):
                    held[key] = held.get(key, 0) + len(context)
                assert max(held.values(), default=0) <= most
                yield batch

        return find(sized())

    monkeypatch.setattr(repeats, "_find_repeats", watched)
    texts = [f"{prose(i, 20)}\n{'-' * 200}\n{prose(i + 50, 20)}" for i in range(40)] + ["=" * 20_000, "ab" * 500]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_crowded_anchors_give_few_rows(spark, monkeypatch):
    """A passage within many different texts gives some rows for each text, not one for each string."""
    rng = np.random.default_rng(5)
    passage, *around = ("".join(rng.choice(list("abcdefgh "), n)) for n in (150, *[120] * 400))
    texts = [a + passage + b for a, b in zip(around[::2], around[1::2], strict=True)]
    find, rows = repeats._crowded_stretches, spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in find(batches):
            rows.add(len(batch))
            yield batch

    monkeypatch.setattr(repeats, "CROWDED", 20)
    monkeypatch.setattr(repeats, "_crowded_stretches", counted)
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8))
    assert len(texts) < rows.value < 20 * len(texts)


def test_benchmark_items_are_found_when_edited(spark):
    item = prose(7, 30).split()
    edited = " ".join(["other", *item[1:]])
    rows = [(1, prose(8, 50) + " " + edited + " " + prose(9, 50)), (2, prose(10, 90)), (3, None), (4, " ".join(item[:12]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["word"]) for r in decontaminate.contaminated(table, items).collect()] == [(1, 5, 50)]
    assert sorted(r["doc_id"] for r in decontaminate.without_benchmark(table, items).collect()) == [2, 3, 4]
    assert decontaminate.without_benchmark(table, items.limit(0)).count() == 4


def test_contamination_equals_a_comparison_of_all_windows(spark, monkeypatch):
    """Each part of the benchmark holds one item here; items without an id count too."""
    monkeypatch.setattr(decontaminate, "REFERENCE_BYTES", 1)
    items = [(i, prose(i, 9 + i)) for i in range(5)] + [(None, prose(70, 12)), (8, "two words"), (9, None)]
    texts = [prose(20, 30) + " " + prose(1, 10), prose(2, 11)[:-9] + " end " + prose(3, 12), prose(70, 12), "no two words here", None]

    def shingles(words):
        size = min(5, len(words))
        return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))

    expected = set()
    for doc, text in enumerate(texts):
        for item, wanted in items:
            words, of = (text or "").split(), (wanted or "").split()
            for i in range(len(words) - len(of) + 1 if of else 0):
                a, b = shingles(words[i : i + len(of)]), shingles(of)
                if (a & b).total() >= 0.8 * (a | b).total():
                    expected.add((doc, item))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(table, benchmark).collect()} == expected
    assert {doc for doc, _ in expected} == {0, 1, 2, 3}
    left = decontaminate.without_benchmark(table, benchmark)
    assert [r["doc_id"] for r in left.collect()] == [4]


def test_toxic_sentences_are_located():
    clean = [prose(i, 30) + ". All is well. Bye." for i in range(200)]
    toxic = [prose(i + 500, 30) + f". You {'vile' if i % 2 else 'rotten'} thing. All is well. Bye." for i in range(60)]
    model = toxicity.fit(pa.array(clean + toxic), np.array([0] * 200 + [1] * 60))
    cut = toxicity.sentences(pa.array(["All is well. You vile thing. Bye.", "All is well.", None]))
    logits = model.logits(cut)
    assert cut.document[logits > -0.8].tolist() == [0] and len(cut.document) >= 3
    assert toxicity.fit(pa.array([], pa.string()), np.array([])).logits(cut).max() < -30


def test_archives_hold_equal_payloads_once(spark):
    rows = [(3, "http://a", "<p>é</p>"), (1, "http://b c", "<p>é</p>"), (2, None, None), (5, "http://d", "WARC/1.1\r\n\r\nx")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row["page_id"]: row for row in warc.archived_pages(pages).collect()}
    assert [(i, found[i]["record_type"], found[i]["refers_to"], found[i]["payload_bytes"]) for i in sorted(found)] == [
        (1, "response", None, 9), (2, "response", None, 0), (3, "revisit", 1, 9), (5, "response", None, 13)
    ]


def test_gzipped_archives_and_unread_payloads(spark, tmp_path):
    pages = spark.createDataFrame(
        [(i, f"http://{i}", f"<p>{i % 7}</p>" * 50) for i in range(40)], "page_id long, url string, html string"
    )
    plain, packed = tmp_path / "plain", tmp_path / "packed"
    warc.write_archives(pages, str(plain))
    packed.mkdir()
    for i, file in enumerate(sorted(plain.glob("part-*"))):
        # Records begin where the last one's two line breaks end; one file is a single member.
        members = re.split(rb"(?<=\r\n\r\n)(?=WARC/)", file.read_bytes()) if i else [file.read_bytes()]
        (packed / f"{i}.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    warc.register(spark)
    read = [spark.read.format("warc").load(str(folder)) for folder in (plain, packed)]
    assert rows_of(read[1], "record_id") == rows_of(read[0], "record_id")
    revisits = read[1].where("record_type = 'revisit'")
    # The source applies the condition; Spark only keeps its own check for nulls.
    assert not re.search(r"Condition : .*= revisit", explain_text(revisits))
    assert revisits.count() == 33

    payloads = []

    class Watched(io.BufferedReader):
        def read(self, size=-1):
            payloads.append(size)
            return super().read(size)

    text = b"".join(file.read_bytes() for file in sorted(plain.glob("part-*")))
    wanted = lambda header: header["warc-target-uri"] == "http://3"
    assert [payload for _, payload in warc.records(Watched(io.BytesIO(text)), wanted)] == [b"<p>3</p>" * 50]
    assert payloads == [400]


def test_neighbours_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), rows[5]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, count=5).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -9)
    true = {(q, int(i)) for q in range(0, 600, 20) for i in np.argsort(-scores[q])[:5]}
    assert len(true & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(true)


@pytest.mark.parametrize("total", [1, 2, 20, 21])
def test_few_vectors_are_all_found(spark, total):
    vectors = np.random.default_rng(total).normal(size=(total, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).collect()
    scores = vectors @ vectors[0]
    order = sorted(range(1, total), key=lambda i: -scores[i])[:20]
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"])] == order


def test_vectors_of_unequal_length(spark):
    chance = np.random.default_rng(1)
    vectors = chance.normal(size=(2000, 64)) * chance.lognormal(0, 1, size=(2000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    true = {(q, int(i)) for q in range(0, 2000, 20) for i in np.argsort(-scores[q])[:20]}
    assert len(true & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(true)


def test_marginals_equal_those_of_all_labellings():
    weights = {"agree": 0.7, "<p>": 0.4, "<div>": -0.9, "size short": 0.3, "text linked": -1.1}
    page = extraction.parse("<div>a<p>b<div><p><a>c</a></div><div><p>d<p>e</div></div><p>f")
    own = [sum(weights.get(name, 0.0) for name in extraction.features(e)) for e in page.elements]
    chance, same, total = np.zeros(len(own)), np.zeros(len(own)), 0.0
    for labels in itertools.product([0, 1], repeat=len(own)):
        agrees = [labels[i] == labels[page.elements[i].parent] for i in range(1, len(own))]
        weight = np.exp(np.dot(own, labels) + weights["agree"] * sum(agrees))
        total += weight
        chance += weight * np.array(labels)
        same += weight * np.array([True, *agrees])
    found = extraction.marginals(page, weights)
    assert len(own) == 9 and np.allclose(found[0], chance / total) and np.allclose(found[1], same / total)


def test_page_text_of_odd_layouts():
    weights = extraction.train(PAGES)
    stray = "<article><p class=x'>One.</p><p>Two.</p><p id='y'>Three.</p><p>Four.</p></article>"
    assert extraction.main_text(stray, weights) == "One.\nTwo.\nThree.\nFour."
    blog = """<div class="site-content"><div class="entry-content"><p>We repotted the tomatoes.</p><p>They look fine.</p></div>
    <div class="widget-area"><h2>Recent</h2><ul><li><a>Beans</a></li></ul><p>Subscribe to our letter.</p></div></div>
    <footer class="site-footer"><p>Copyright 2020.</p></footer>"""
    assert extraction.main_text(blog, weights) == "We repotted the tomatoes.\nThey look fine."


def test_page_text_and_exact_marginals():
    weights = extraction.train(PAGES)
    page = "<nav><a>Home</a></nav><article><h1>T</h1><p>A &amp; b<br>\n c<p>No.</article><div class=ad>Buy</div><script>1<2</script>"
    assert extraction.main_text(page, weights) == "T\nA & b c\nNo." and extraction.main_text("", weights) == ""


def test_page_text_goes_on_after_a_closed_svg():
    def text(page):
        return "".join(piece for _, pieces in extraction.parse(page).texts for piece in pieces)

    assert text('<p>A<svg width="1"/>b<svg/>c<svg><path/>x</svg>d') == "Abcd"
    assert text("<p>A<svg width=1/>x</svg>b") == "Ab"
