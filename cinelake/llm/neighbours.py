"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform) turns the
vectors, and each goes to the signed axis that it lies nearest to. Near vectors often share
an axis. There are several tables with rotations of their own, and a query also looks in
the buckets of its next nearest axes. The vectors found so are ranked by their exact inner
products.

Queries and candidates of a bucket meet as blocks of bounded size: a crowded bucket becomes
more blocks, not a larger task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.rows import stored

#: Rotations, and axes that a query looks at in each. On unit vectors without any structure,
#: the hardest case, these find over nine tenths of the true neighbours.
TABLES = 8
PROBES = 16
#: Vectors of each side in a block.
BLOCK_ROWS = 8192


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotated rows; the width is padded with zeros to a power of two."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], size=(3, width))
    for round_signs in signs:
        turned *= round_signs
        step = 1
        while step < width:
            halves = turned.reshape(len(turned), -1, 2, step)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
            turned = turned.reshape(len(vectors), width)
            step *= 2
    return turned


def axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each row, nearest first."""
    turned = rotated(vectors, table)
    both = np.concatenate([-turned, turned], axis=1)
    return np.argsort(both, axis=1, kind="stable")[:, :count]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=float).reshape(-1, width)


def _hashed(tables: int, probes: int, typical: dict[int, float] | None = None):
    """Adds ``buckets``, table and axis in one number, to rows of (id, width, vector).

    Queries go to ``probes`` axes of each table. With the ``typical`` length of each width,
    candidates go to one, and those of several times that length to as many: they have large
    inner products also with queries that point elsewhere.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = np.asarray(batch.column("width"))
            for n in np.unique(width).tolist():
                part = batch.filter(pa.array(width == n))
                vectors = _matrix(part.column("vector"), n)
                count = np.full(len(vectors), probes)
                if typical is not None:
                    lengths = np.sqrt((vectors**2).sum(axis=1))
                    count = np.clip(np.rint(lengths / typical[n]), 1, probes).astype(int)
                found = np.stack([axes(vectors, t, count.max()) + (t << 32) for t in range(tables)], axis=1)
                wanted = np.broadcast_to(np.arange(found.shape[2]) < np.minimum(count, found.shape[2])[:, None, None], found.shape)
                ends = np.append(0, np.cumsum(wanted.sum(axis=(1, 2)))).astype(np.int32)
                buckets = pa.ListArray.from_arrays(ends, pa.array(found[wanted]))
                yield pa.RecordBatch.from_arrays([*part.columns, buckets], [*part.schema.names, "buckets"])

    return add


def _ranked(count: int):
    """The best ``count`` candidates of each query within a block."""

    def rank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, others = np.asarray(queries["id"].combine_chunks()), np.asarray(candidates["id"].combine_chunks())
        out = []
        if len(ids) and len(others):
            width = queries["width"][0].as_py()
            left = _matrix(queries["vector"].combine_chunks(), width)
            right = _matrix(candidates["vector"].combine_chunks(), width)
            for at in range(0, len(ids), 256):
                products = left[at : at + 256] @ right.T
                products[ids[at : at + 256, None] == others] = -np.inf
                least = np.partition(products, -min(count, len(others)), axis=1)[:, -min(count, len(others))]
                # The matrix product may round differently for other shapes: what comes
                # close is measured again in a fixed order.
                query, other = np.nonzero((products >= least[:, None] - 1e-9) & np.isfinite(products))
                exact = (left[at + query] * right[other]).sum(axis=1)
                order = np.lexsort((others[other], -exact, query))
                query, other, exact = query[order], other[order], exact[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                best = place < count
                out.append((ids[at + query[best]], others[other[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    return rank


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding",
    tables: int = TABLES, probes: int = PROBES,
) -> DataFrame:
    """The ``count`` largest inner products of every query among all other vectors.

    ``is_query`` tells queries by their columns; every row is a candidate. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product of the
    original vectors in double precision; ties go to the smaller id. Vectors that are null,
    zero, empty or hold null or non-finite values take no part, nor do null keys, and
    vectors are only compared with others of their width. Repeated rows count once. Other
    columns are left out. Where there are no more than ``count`` other vectors, all are found.
    """
    spark, held = vectors.sparkSession, F.col(vector).cast("array<double>")
    sound = F.forall(held, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.where(F.col(key).isNotNull() & sound & F.exists(held, lambda x: x != 0))
        .select(F.col(key).cast("long").alias("id"), F.size(held).alias("width"), held.alias("vector"),
                F.coalesce(is_query, F.lit(False)).alias("asks"))
        .dropDuplicates(["id", "vector"]),
        "vectors",
    )
    # One row for each width.
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    widths = rows.groupBy("width").agg(F.count_distinct("id").alias("n"), F.avg(length).alias("typical")).collect()
    typical = {row["width"]: row["typical"] for row in widths}
    # Of equal vectors, only the smallest ids can be among the nearest; one more for the query itself.
    same = Window.partitionBy("vector").orderBy("id")
    others = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= count + 1)
    kept = ["id", "width", "vector"]
    schema = "id bigint, width int, vector array<double>, buckets array<bigint>"
    bucketed = lambda df, lengths: df.select(kept).mapInArrow(_hashed(tables, probes, lengths), schema).select(
        *kept, F.explode("buckets").alias("bucket")
    )
    asked = rows.where("asks")
    best = _best(_compared(bucketed(asked, None), bucketed(others, typical), count), count)
    # A query that shared buckets with too few vectors is compared with all of its width.
    owed = spark.createDataFrame([(row["width"], min(count, row["n"] - 1)) for row in widths], "width int, owed int")
    found = best.groupBy("query_id").agg(F.count(F.lit(1)).alias("found")).withColumnRenamed("query_id", "id")
    short = stored(
        asked.join(F.broadcast(owed), "width").join(found, "id", "left")
        .where(F.coalesce("found", F.lit(0)) < F.col("owed")).select(kept), "short",
    )
    if not short.isEmpty():
        whole = [df.select(*kept, F.lit(-1).cast("long").alias("bucket")) for df in (short, others)]
        answered = short.select(F.col("id").alias("query_id"))
        best = best.join(answered, "query_id", "left_anti").unionByName(_best(_compared(*whole, count), count))
    return best.select("query_id", "rank", "vec_id", "score")


def _compared(asked: DataFrame, offered: DataFrame, count: int) -> DataFrame:
    """The best candidates of every query in each bucket, taken in blocks of bounded size."""
    kept = ["id", "width", "vector"]
    # One row for each table and axis.
    blocks = lambda df, name: df.groupBy("width", "bucket").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name)
    )
    sizes = stored(blocks(asked, "ask_blocks").join(blocks(offered, "offer_blocks"), ["width", "bucket"]), "buckets")

    def dealt(df: DataFrame, own: str, facing: str) -> DataFrame:
        """Each row goes to one block of its own side, against every block of the other."""
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(facing) - 1))
        return df.join(sizes, ["width", "bucket"]).select(*kept, "bucket", mine.alias(own), every.alias(facing))

    cell = ["width", "bucket", "ask_blocks", "offer_blocks"]
    return (
        dealt(asked, "ask_blocks", "offer_blocks")
        .groupBy(cell)
        .cogroup(dealt(offered, "offer_blocks", "ask_blocks").groupBy(cell))
        .applyInArrow(_ranked(count), "query_id bigint, vec_id bigint, score double")
    )


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return stored(found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count), "nearest")
