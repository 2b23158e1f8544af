"""Ranked lexical search: the documents that best match each query by their words.

The corpus is searched in blocks of documents. A block has one posting list for each query
term, sorted by impact. The search reads all lists of a query from the top, as the algorithm
NRA ("no random access") does, and keeps for each document an interval: below, the score of
the terms seen so far; above, that and the most that its other terms can still add. Documents
that cannot reach the best ones any more are left out of further reading. It goes on until
the interval of every other document is closed, which settles membership, ties and scores.

Blocks are read side by side, and their best documents are merged at the end. Only counts
over the whole corpus (documents, terms, documents that hold a term) are needed before.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cinelake.llm.rows import bounded_batches, bounded_parts, stored
from cinelake.llm.words import coded_words, plain_words
from cinelake.operators.topk import top_k_per_group
from cinelake.session import scratch_path

#: Documents found for each query.
COUNT = 20
#: UTF-8 bytes of query texts that are searched for at a time.
QUERY_BYTES = 4 << 20
#: Postings of a block, and how many of each list are read first; each later round reads four times as many.
BLOCK = 1 << 20
FIRST_READ = 256
#: Groups in which the blocks' findings are merged before the last merge.
SPREAD = 64

POSTINGS = "key bigint, n bigint, terms array<int>, counts array<int>"
FOUND = "query int, item_id {}, doc_id bigint, score bigint"


def _count_terms(batches: Iterator[pa.RecordBatch], codes: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Length of each text with at least one term, and how often it holds each query term."""
    for batch in batches:
        keys, sizes, terms, counts, ends = [], [], [], [], [0]
        for key, text in zip(batch.column("key"), batch.column("text"), strict=True):
            words = coded_words(text.as_buffer().to_pybytes(), codes)
            if len(words):
                held, often = np.unique(words[words >= 0], return_counts=True)
                keys.append(key.as_py())
                sizes.append(len(words))
                terms.append(held)
                counts.append(often)
                ends.append(ends[-1] + len(held))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([[], *a]).astype(np.int32)))
                 for a in (terms, counts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["key", "n", "terms", "counts"]
        )


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, count: int = COUNT,
                   floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents among the ``count`` best, equal ones included, and their scores.

    Each list holds documents (0 to ``documents`` - 1, each once) and what they score there,
    highest first. Scores under ``floor`` are of no interest.
    """
    lower = np.zeros(documents, dtype=np.int64)
    seen = np.zeros((len(lists), documents), dtype=bool)
    open_ = np.ones(documents, dtype=bool)
    start, end = 0, FIRST_READ
    while True:
        ceilings = np.zeros(len(lists), dtype=np.int64)
        for i, (holders, scores) in enumerate(lists):
            read, gained = holders[start:end], scores[start:end]
            wanted = open_[read]
            read = read[wanted]
            lower[read] += gained[wanted]
            seen[i, read] = True
            ceilings[i] = scores[end] if end < len(scores) else 0
        places = np.flatnonzero(open_)
        if len(places) > count:
            floor = max(floor, int(np.partition(lower[places], -count)[-count]))
        more = ceilings.sum() - ceilings @ seen[:, places]
        open_[places] = lower[places] + more >= floor
        if not more[open_[places]].any():
            found = np.flatnonzero(open_)
            return found, lower[found]
        start, end = end, 4 * end


class _Search:
    """The best documents for every query among the blocks that one task reads."""

    def __init__(self, queries: list[dict[int, int]], weights: np.ndarray, documents: int, terms: int, count: int):
        self.queries, self.weights, self.count = queries, weights, count
        self.documents, self.terms = documents, terms
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def read(self, rows: pa.Table) -> None:
        """Searches a block of rows with ``key``, ``n``, ``terms`` and ``counts``."""
        rows = rows.combine_chunks()
        keys = rows["key"].fill_null(np.iinfo(np.int64).max).to_numpy()
        terms, often = (rows[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
        held = rows["terms"].combine_chunks().value_lengths().to_numpy()
        # In whole numbers of any size, as the products outgrow 64 bits in a large corpus.
        length = np.array([75 + 25 * n * self.documents // self.terms for n in rows["n"].to_pylist()], dtype=np.int64)
        often, holder = often.astype(np.int64), np.repeat(np.arange(len(keys), dtype=np.int32), held)
        impact = 1_000_000_000 * often // (1000 * often + 12 * length[holder])
        order = np.lexsort((-impact, terms))
        holder, impact = holder[order], impact[order]
        edges = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
        for i, query in enumerate(self.queries):
            lists = []
            for term, times in query.items():
                span = slice(edges[term], edges[term + 1])
                lists.append((holder[span], impact[span] * (times * self.weights[term])))
            known, scores = self.best[i]
            floor = int(scores[-1]) if len(scores) == self.count else 1
            found, gained = best_documents(lists, len(keys), self.count, floor)
            known, scores = np.append(known, keys[found]), np.append(scores, gained)
            first = np.lexsort((known, -scores))[: self.count]
            self.best[i] = known[first], scores[first]


def _search_blocks(batches: Iterator[pa.RecordBatch], search: _Search, ids: list) -> Iterator[pa.RecordBatch]:
    block, held, names = [], 0, ["query", "item_id", "doc_id", "score"]
    for batch in batches:
        block.append(batch)
        held += len(batch.column("terms").flatten()) + len(batch)
        if held > BLOCK:
            search.read(pa.Table.from_batches(block))
            block, held = [], 0
    if block:
        search.read(pa.Table.from_batches(block))
    sizes = [len(keys) for keys, _ in search.best]
    query = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    keys = np.concatenate([keys for keys, _ in search.best])
    yield pa.RecordBatch.from_arrays(
        [pa.array(query), pa.array(ids).take(pa.array(query)),
         pa.array(keys, mask=keys == np.iinfo(np.int64).max), pa.array(np.concatenate([s for _, s in search.best]))], names,
    )


def _ranked(texts: DataFrame, items: list[Row], id_type: str, count: int) -> DataFrame:
    """The best documents for each of a bounded list of queries."""
    codes: dict[bytes, int] = {}
    queries = [
        dict(Counter(codes.setdefault(word, len(codes)) for word in plain_words(item["text"] or ""))) for item in items
    ]
    postings = stored(texts.mapInArrow(lambda batches: _count_terms(batches, codes), POSTINGS), "postings")
    documents, terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each query term at most.
    holders = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(codes), dtype=np.int64)
    for term, held in holders:
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    ids = [item["item_id"] for item in items]
    found = postings.mapInArrow(
        lambda batches: _search_blocks(batches, _Search(queries, weights, documents, terms, count), ids),
        FOUND.format(id_type),
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    some = found.withColumn("spread", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
    some = top_k_per_group(some, ["query", "spread"], order, count)
    return top_k_per_group(some, ["query"], order, count).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = COUNT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``count`` documents that score highest for each row of ``items``, with rank and score.

    ``items`` has ``item_id`` and ``text``; ``key`` is a whole number. A term counts by how few
    documents hold it and by how often a document does for its length; only scores above 0
    count. Equal scores are ranked by key, a null key last. Null and wordless texts match
    nothing and count in no total. Repeated documents are ranked one after another, and
    repeated items each get their own ranks. Other columns are left out.

    Items are searched for in parts of bounded size, each of which reads the texts anew.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    items = items.select("item_id", "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    path = scratch_path(spark, "ranked")
    spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id bigint, score bigint").write.parquet(path)
    for part in bounded_parts(items, "text", QUERY_BYTES):
        _ranked(texts, part, id_type, count).write.mode("append").parquet(path)
    return spark.read.parquet(path).withColumnRenamed("doc_id", key)
