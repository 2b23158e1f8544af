"""Finding benchmark items in documents by SimHash windows.

A benchmark item of n words is looked for in every window of n words. Windows and items
get SimHash fingerprints of their word shingles; an index over blocks of the fingerprint
returns every item within a radius, because a fingerprint that differs in few bits
differs in very few of them in some block. Candidates are then compared exactly, by the
weighted overlap of their shingles.

A window that shares no shingle with an item has no overlap with it, so only windows
around shared shingles are fingerprinted. Texts are scanned whole and stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.llm.rows import bounded_batches, bounded_parts, stored
from cinelake.llm.words import bits_of, from_bits, shingle_hashes, word_hashes
from cinelake.session import scratch_path

#: Words of a shingle, and the weighted overlap from which a window counts as the item.
SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which the fingerprints of an item and of a window as similar as that may differ.
#: They differ in about 10; 23 is over four standard deviations more.
RADIUS = 23
BLOCKS = 8
#: UTF-8 bytes of benchmark texts that are sent to the tasks at a time.
REFERENCE_BYTES = 32 << 20

FOUND = "array<struct<item_id:bigint,word:bigint,similarity:double>>"


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SimHash of the ``count`` hashes from each start on, by differences of running sums."""
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits_of(hashes), axis=0, dtype=np.int32)])
    return from_bits(2 * (sums[starts + count] - sums[starts]) > count)


class BlockIndex:
    """Fingerprints that can be looked up by any within ``radius`` bits.

    With the 64 bits in eight blocks, two fingerprints within the radius differ by at most
    an eighth of it in some block. Each block has a table from its 256 values to the
    entries that near.
    """

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        self.prints, self.radius = prints, radius
        values = np.arange(256, dtype=np.uint8)[:, None]
        blocks = prints.astype("<u8").view(np.uint8).reshape(-1, BLOCKS)
        self.near = [np.bitwise_count(values ^ blocks[:, i]) <= radius // BLOCKS for i in range(BLOCKS)]

    def lookup(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``prints`` and in the index of all pairs within the radius."""
        blocks = prints.astype("<u8").view(np.uint8).reshape(-1, BLOCKS)
        hit = np.zeros((len(prints), len(self.prints)), dtype=bool)
        for i, near in enumerate(self.near):
            hit |= near[blocks[:, i]]
        asked, held = np.nonzero(hit)
        within = np.bitwise_count(prints[asked] ^ self.prints[held]) <= self.radius
        return asked[within], held[within]


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles, each as often as it occurs."""
    shingles, same = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.bincount(same[: len(a)], minlength=len(shingles)), np.bincount(same[len(a) :], minlength=len(shingles))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class Items:
    """Benchmark items of one shingle size, ready to be looked for."""

    def __init__(self, items: list[tuple[int, np.ndarray]], size: int, similarity: float):
        self.size, self.similarity = size, similarity
        self.ids = [item for item, _ in items]
        self.shingles = [shingle_hashes(words, size) for _, words in items]
        self.words = np.array([len(words) for _, words in items])
        owner = np.repeat(np.arange(len(items)), [len(s) for s in self.shingles])
        every = np.concatenate(self.shingles)
        order = np.argsort(every, kind="stable")
        self.known, self.first = np.unique(every[order], return_index=True)
        self.first, self.owner = np.append(self.first, len(every)), owner[order]
        self.common = np.zeros(1 << 22, dtype=bool)
        self.common[self.known >> np.uint64(42)] = True
        prints = np.array([_fingerprints(s, np.array([0]), len(s))[0] for s in self.shingles], dtype=np.uint64)
        self.of_length = {n: np.flatnonzero(self.words == n) for n in np.unique(self.words).tolist()}
        self.index = {n: BlockIndex(prints[at]) for n, at in self.of_length.items()}

    def find(self, words: np.ndarray, offsets: np.ndarray, found: list[dict]) -> None:
        """Adds to ``found`` (item -> (similarity, word), one for each text) the best windows."""
        hashes = shingle_hashes(words, self.size)
        at = np.flatnonzero(self.common[hashes >> np.uint64(42)])
        at = at[np.isin(hashes[at], self.known)]
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + self.size <= offsets[text + 1]
        at, text = at[inside], text[inside]
        for row, first, last in _stretches(text):
            begin, end = offsets[row], offsets[row + 1]
            hits = at[first:last]
            known = np.searchsorted(self.known, hashes[hits])
            lengths: dict[int, list[np.ndarray]] = {}
            for hit, k in zip(hits.tolist(), known.tolist(), strict=True):
                for n in np.unique(self.words[self.owner[self.first[k] : self.first[k + 1]]]).tolist():
                    lengths.setdefault(n, []).append((hit - n + self.size, hit))
            for n, ranges in lengths.items():
                self._windows(hashes, begin, end, n, ranges, found[row])

    def _windows(self, hashes, begin: int, end: int, n: int, ranges: list, best: dict) -> None:
        n_words = min(n, end - begin)
        low, high = np.clip(np.array(ranges).T, begin, end - n_words)
        starts = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high, strict=True)]))
        count = n_words - self.size + 1
        for a, b in _close(starts, n_words):
            part = starts[a:b]
            prints = _fingerprints(hashes[part[0] : part[-1] + count], part - part[0], count)
            for asked, held in zip(*self.index[n].lookup(prints), strict=True):
                item, start = self.of_length[n][held], part[asked]
                similar = overlap(hashes[start : start + count], self.shingles[item])
                if similar >= max(self.similarity, best.get(self.ids[item], (0, 0))[0] + 1e-12):
                    best[self.ids[item]] = (similar, int(start - begin))


def _stretches(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(value, from, to) of equal neighbours."""
    if not len(values):
        return
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    for a, b in zip(starts, [*starts[1:], len(values)], strict=True):
        yield int(values[a]), int(a), int(b)


def _close(starts: np.ndarray, gap: int) -> Iterator[tuple[int, int]]:
    """(from, to) of sorted positions that lie within ``gap`` of their neighbours."""
    cuts = np.flatnonzero(np.diff(starts) > gap) + 1
    yield from zip([0, *cuts], [*cuts, len(starts)], strict=True)


def prepared(items: pa.Table, similarity: float) -> list[Items]:
    """``(item_id, text)`` rows by shingle size; items of under five words are one shingle."""
    texts = items.column("text").combine_chunks()
    words, offsets = word_hashes(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
    sizes: dict[int, list] = {}
    for item, a, b in zip(items.column("item_id").to_pylist(), offsets, offsets[1:], strict=False):
        if b > a:
            sizes.setdefault(min(SHINGLE, int(b - a)), []).append((item, words[a:b]))
    return [Items(group, size, similarity) for size, group in sizes.items()]


def _matches(groups: list[Items], text: Column) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("word", pa.int64()), ("similarity", pa.float64())]))

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            words, offsets = word_hashes(texts)
            found: list[dict] = [{} for _ in range(len(texts))]
            for group in groups:
                group.find(words, offsets, found)
            rows = [[{"item_id": i, "word": w, "similarity": s} for i, (s, w) in sorted(f.items(), key=_by_id)] for f in found]
            yield pa.array(rows, kind)

    # Spark would copy a deterministic function into a filter of its own and run it twice.
    return search.asNondeterministic()(text)


def _by_id(found: tuple) -> tuple:
    """Orders (item, window) by item, those without an id last."""
    return found[0] is None, found[0] or 0


def _parts(benchmark: DataFrame, similarity: float) -> Iterator[list[Items]]:
    """The benchmark in parts of bounded size, each ready to be looked for."""
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    schema = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    for part in bounded_parts(rows, "text", REFERENCE_BYTES):
        items = pa.Table.from_pylist([row.asDict() for row in part], schema)
        if groups := prepared(items, similarity):
            yield groups


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item (see :func:`contaminated`), unchanged.

    A large benchmark makes for more passes over the texts that are left, not for larger tasks.
    """
    bounded_batches(docs.sparkSession)
    kept = None
    for groups in _parts(benchmark, similarity):
        rows = docs if kept is None else stored(kept, "clean")
        kept = rows.where(F.size(_matches(groups, F.col(text))) == 0)
    return docs if kept is None else kept


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 similarity: float = SIMILARITY) -> DataFrame:
    """``(key, item_id, word, similarity)`` for every benchmark item found in a row of ``docs``.

    ``word`` is the number of words before the best window. Null and empty texts hold no
    item, items without words are found nowhere; repeated rows are reported each. Items of
    fewer than five words must match as a whole. Items without an id are found as one item
    with a null id. Other columns are left out.

    Each part of the benchmark is searched for by a job of its own, whose matches are stored.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    path = scratch_path(spark, "contaminated")
    schema = StructType([texts.schema["key"], *StructType.fromDDL("item_id bigint, word bigint, similarity double")])
    spark.createDataFrame([], schema).write.parquet(path)
    for groups in _parts(benchmark, similarity):
        found = texts.select("key", _matches(groups, F.col("text")).alias("found")).select("key", F.inline("found"))
        found.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).withColumnRenamed("key", key)
