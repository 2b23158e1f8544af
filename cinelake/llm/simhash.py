"""Near-duplicates by SimHash fingerprints, linked by a self-join of binary tries.

Fingerprints are the paths of a binary trie. To find all pairs within a few differing
bits, pairs of trie nodes are traversed together from the top: both go to equal children
for free and to different ones at the cost of one bit, and a pair of nodes is dropped as
soon as it has cost more than allowed.

Two fingerprints within ``distance`` bits agree on at least one of ``distance + 1`` parts
of the bits. So there is a trie for each part, with that part's bits at the top, where
only equal nodes can be paired. The subtries below are independent of each other and spread over the
cluster; subtries with very many fingerprints are divided again in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.llm.rows import bounded_batches, stored
from cinelake.llm.words import bits_of, from_bits
from cinelake.operators.components import component_labels

#: Words of a shingle, and bits in which linked fingerprints may differ.
SHINGLE = 3
DISTANCE = 3

#: Fingerprints below one node from which its subtrie is divided again.
LARGE_SUBTRIE = 4096
#: Times a subtrie can be divided; 20 bits are left to tell its fingerprints apart then.
DIVISIONS = 4
#: Pairs of nodes that are traversed at a time, and shingles summed at a time.
BLOCK = 1 << 18

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_column(text: Column, size: int = SHINGLE) -> Column:
    """XXH64 hashes (seed 42) of all word shingles of a text, repeats included.

    A to Z are lower-cased; words are parted by spaces and the control characters 9 to 13.
    A text of fewer words is one shingle, a text of none has no shingle.
    """
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    words = F.filter(F.split(lowered, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(words: Column) -> Column:
        last = F.size(words) - size
        return (
            F.when(F.size(words) == 0, F.array().cast("array<bigint>"))
            .when(last < 0, F.array(F.xxhash64(F.array_join(words, " "))))
            .otherwise(
                F.transform(
                    F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                    lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(words, i + j) for j in range(size)])),
                )
            )
        )

    # The transform over one element keeps the split words from being worked out again
    # for each use of them.
    return F.transform(F.array(words), hashes)[0]


def majority(hashes: pa.ListArray) -> np.ndarray:
    """The bits that are set in over half of a row's hashes; 0 for no hashes."""
    offsets = np.asarray(hashes.offsets).astype(np.int64)
    values = np.asarray(hashes.values).view(np.uint64)
    made = np.zeros(len(hashes), dtype=np.uint64)
    row = 0
    while row < len(hashes):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, side="right")) - 1)
        rows = row + np.flatnonzero(np.diff(offsets[row : end + 1]))
        if len(rows):
            bits = bits_of(values[offsets[row] : offsets[end]])
            counts = np.add.reduceat(bits, offsets[rows] - offsets[row], axis=0, dtype=np.int32)
            made[rows] = from_bits(2 * counts > np.diff(offsets)[rows, None])
        row = end
    return made


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = pa.array(majority(batch.column("shingles")).view(np.int64))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], [*batch.schema.names[:-1], "fingerprint"])


def fingerprints(docs: DataFrame, text: str, kept: list[Column], size: int = SHINGLE) -> DataFrame:
    """The columns ``kept`` of ``docs`` with the SimHash of each text's word shingles, a long."""
    bounded_batches(docs.sparkSession)
    rows = docs.select(*kept, shingle_column(F.col(text), size).alias("shingles"))
    schema = StructType(rows.schema.fields[:-1]).add("fingerprint", "long")
    return rows.mapInArrow(_sum_up, schema)


def _divided(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` parts of the bits that it leaves open."""
    free = [bit for bit in range(63, -1, -1) if not mask >> bit & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def subtries(prints: DataFrame, distance: int, large: int = LARGE_SUBTRIE) -> DataFrame:
    """``(top, value, fingerprint)``: the subtries in which each fingerprint takes part.

    ``top`` numbers the bits that are fixed above a subtrie, ``value`` is what they are.
    """
    parts = distance + 1
    masks = [0]
    for node in range(sum(parts**level for level in range(DIVISIONS))):
        masks += _divided(masks[node], parts)
    fixed = F.array(*[F.lit(_signed(mask)) for mask in masks])

    def below(rows: DataFrame) -> DataFrame:
        tops = F.transform(F.sequence(F.lit(1), F.lit(parts)), lambda i: F.col("top") * parts + i)
        return rows.select(F.explode(tops).alias("top"), "fingerprint").select(
            "top", F.col("fingerprint").bitwiseAND(F.get(fixed, F.col("top"))).alias("value"), "fingerprint"
        )

    level = below(prints.select(F.lit(0).alias("top"), "fingerprint"))
    done = None
    for _ in range(DIVISIONS - 1):
        crowded = stored(
            level.groupBy("top", "value").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > large), "crowded"
        ).select("top", "value")
        if crowded.isEmpty():
            break
        fits = level.join(crowded, ["top", "value"], "left_anti")
        done = fits if done is None else done.unionByName(fits)
        level = below(level.join(crowded, ["top", "value"], "left_semi"))
    return level if done is None else done.unionByName(level)


def _roots(parent: np.ndarray, items: np.ndarray) -> np.ndarray:
    while True:
        up = parent[items]
        if (parent[up] == up).all():
            return up
        parent[items] = parent[up]
        items = up


def _join(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Joins the trees of ``parent`` that hold linked items, in place."""
    while len(left):
        left, right = _roots(parent, left), _roots(parent, right)
        differ = left != right
        left, right = left[differ], right[differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def linked(prints: np.ndarray, starts: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, one that it is linked with, directly or through others.

    ``prints`` holds subtries one after another, each sorted and free of repeats; subtrie
    ``i`` begins at ``starts[i]``. Returns positions; a fingerprint that is linked with no
    earlier one gets its own. A node is a range of positions, a pair of nodes
    ``(left from, left to, right from, right to, differing bits)``.
    """
    parent = np.arange(len(prints))
    ends = np.append(starts[1:], len(prints))
    several = ends - starts > 1
    ones = {}
    first = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])[:, several]
    waiting = [(63, first[:, i : i + BLOCK]) for i in range(0, first.shape[1], BLOCK)]
    while waiting:
        bit, pairs = waiting.pop()
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1))]).astype(np.int32)
        a, b, c, d, cost = pairs
        b1, d1 = b - (ones[bit][b] - ones[bit][a]), d - (ones[bit][d] - ones[bit][c])
        other = a != c
        pairs = np.concatenate(
            [
                [a, b1, c, d1, cost], [b1, b, d1, d, cost], [a, b1, d1, d, cost + 1],
                np.stack([b1, b, c, d1, cost + 1])[:, other],
            ],
            axis=1,
        )
        a, b, c, d, cost = pairs
        keep = (b > a) & (d > c) & (cost <= distance) & ((a != c) | (b - a > 1))
        leaves = keep & (b - a == 1) & (d - c == 1)
        left, right = a[leaves], c[leaves]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= distance
        _join(parent, left[near], right[near])
        pairs = pairs[:, keep & ~leaves]
        waiting += [(bit - 1, pairs[:, i : i + BLOCK]) for i in range(0, pairs.shape[1], BLOCK)]
    return _roots(parent, np.arange(len(prints)))


def _traverse(distance: int):
    """Links of a partition that is sorted by subtrie; whole subtries are joined at a time."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), dtype=np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            top, value, prints = rows
            prints = prints.view(np.uint64)
            order = np.lexsort((prints, value, top))
            top, value, prints = top[order], value[order], prints[order]
            new = np.append(True, (top[1:] != top[:-1]) | (value[1:] != value[:-1]))
            root = linked(prints, np.flatnonzero(new), distance)
            away = root != np.arange(len(root))
            columns = [pa.array(prints[at].view(np.int64)) for at in (np.flatnonzero(away), root[away])]
            return pa.RecordBatch.from_arrays(columns, ["a", "b"])

        for batch in batches:
            held = np.concatenate([held, np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])], axis=1)
            last = np.flatnonzero((held[0] != held[0, -1]) | (held[1] != held[1, -1]))
            if len(last) and last[-1] > BLOCK // 4:
                yield found(held[:, : last[-1] + 1])
                held = held[:, last[-1] + 1 :]
        if held.shape[1]:
            yield found(held)

    return links


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``(a, b)`` links that connect all fingerprints within ``distance`` bits.

    ``prints`` holds distinct longs in ``fingerprint``. Not every close pair is returned,
    but every one is connected by links; each subtrie gives fewer links than it has
    fingerprints.
    """
    return (
        subtries(prints, distance)
        .repartition("top", "value")
        .sortWithinPartitions("top", "value")
        .mapInArrow(_traverse(distance), "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """Groups the rows of ``docs`` by chains of close fingerprints.

    Returns ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest key that can be reached. A null text counts as an empty one, whose fingerprint
    is zero. Repeated rows each get a row. A null key is never the smallest; a group of
    null keys alone has a null component. Other columns are left out.
    """
    prints = stored(fingerprints(docs, text, [F.col(key).alias("key")], size), "prints")
    return grouped(prints, distance).select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def grouped(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` (a stored table with ``key`` and ``fingerprint``) with ``component_id``."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct")
    labels = component_labels(fingerprint_links(distinct.select("fingerprint"), distance), "a", "b")
    named = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id"))
    components = named.join(smallest, "label").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint")


def without_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """``docs`` with one row of each group: one with the smallest key."""
    row = "_row_of_group"
    held = stored(docs.withColumn(row, F.monotonically_increasing_id()), "deduplicated")
    prints = stored(fingerprints(held, text, [F.col(key).alias("key"), F.col(row)], size), "prints")
    prints = prints.select(F.struct(F.col("key").isNull(), "key", row).alias("key"), "fingerprint")
    kept = grouped(prints, distance).where(F.col("key") == F.col("component_id")).select(f"key.{row}")
    return held.join(kept, row, "left_semi").drop(row)
