"""Removing long strings that a corpus has seen before.

A byte goes if it lies in a string of 100 bytes that also starts earlier in the corpus.
Every such string is a suffix of a text, cut after 100 bytes; equal ones are brought
together by sorting suffixes by their polynomial hashes, which differences of running sums
give for any stretch of text. Equal hashes are then verified on the bytes.

Sorting the suffixes of all positions is not needed. Each string of 100 bytes has an anchor:
the 32 bytes in it with the least hash. Equal strings have equal anchors, and neighbouring
strings mostly share theirs, so there is one anchor for about 35 bytes. Only suffixes around
anchors that occur more than once are sorted. Anchors, not texts, are shuffled to find them.

An anchor that very many strings share, as in a common passage or a run of one character,
would bring all of them to one task. Its strings are first compared among the texts that lie
together, which settles nearly all of them, and the rest by longer stretches than the anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.rows import bounded_batches, stored
from cinelake.llm.words import mixed

#: Bytes of a repeated string, and of the anchor within it.
LENGTH = 100
ANCHOR = 32
#: An anchor found more often is crowded.
CROWDED = 2000
#: Neighbouring strings around a crowded anchor that are compared by what they have in common.
STEP = 10
#: Bytes that are hashed at a time; a longer text is hashed alone. Positions take 32 bits.
BLOCK = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_PLACE = np.uint64((1 << 32) - 1)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def stretch_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * _powers(pow(_BASE, -1, 1 << 64), len(data) - length + 1))


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of the texts that ``offsets`` cut ``data`` into.

    Returns the anchors' hashes, positions and texts, and the first and last position of
    the strings that have each as theirs. Of equal hashes in a string the first counts.
    """
    hashes = stretch_hashes(data, ANCHOR)
    strings = len(data) - LENGTH + 1
    if strings < 1:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, window = 1, LENGTH - ANCHOR + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: width - window], least[window - width :])
    at = (least & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(text[:strings] == text[LENGTH - 1 :])
    at, text = at[inside], text[inside]
    new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]))) if len(at) else inside
    last = np.append(new[1:], len(at))[: len(new)] - 1
    return hashes[at[new]], at[new], text[new], inside[new], inside[last]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets = _bytes_of(batch.column(column))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several stretches, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _blocks(batches, "text"):
        data, offsets = _bytes_of(batch.column("text"))
        hashes, at, text, _, _ = anchors(data, offsets)
        rows = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), *(batch.column(c).take(rows) for c in ("place", "body", "size")),
             pa.array((at - offsets[text]).astype(np.int32))],
            ["hash", "place", "body", "size", "at"],
        )


def _repeated_anchors(found: DataFrame) -> DataFrame:
    """``(hash, crowded)`` of anchors that lie in different texts or places.

    Equal texts count once. Counts and bounds combine before the shuffle, so an anchor that
    a third of all texts hold arrives as one row per task.
    """
    where = F.xxhash64("body", "size", "at")
    return (
        found.groupBy("hash")
        .agg(F.min(where).alias("least"), F.max(where).alias("most"), F.count(F.lit(1)).alias("n"))
        .where(F.col("least") != F.col("most")).select("hash", (F.col("n") > CROWDED).alias("crowded"))
    )


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings around each repeated anchor that is not crowded."""
    for batch in _blocks(batches, "text"):
        data, offsets = _bytes_of(batch.column("text"))
        hashes, at, text, first, last = anchors(data, offsets)
        marks = batch.column("marks")
        marked = np.repeat(offsets[:-1], np.diff(np.asarray(marks.offsets))) + np.asarray(marks.flatten())
        kept = np.isin(at, marked)
        hashes, text, first, last = (column[kept] for column in (hashes, text, first, last))
        lengths = last - first + LENGTH
        cut = data[_gathered(first, lengths)]
        ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
        context = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(cut)])
        rows = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), *(batch.column(c).take(rows) for c in ("place", "body", "size")),
             pa.array((first - offsets[text]).astype(np.int32)), context],
            ["hash", "place", "body", "size", "start", "context"],
        )


def _crowded_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings around crowded anchors of some texts, in stretches.

    Strings that these texts have first come with their bytes, as ``context``, and with the hash
    of their ``core``: the bytes that all strings with the anchor at about the same place share.
    Those that the texts repeat are known to be repeats already and come without either.
    """
    for batch in _blocks(batches, "text"):
        data, offsets = _bytes_of(batch.column("text"))
        hashes, at, text, first, last = anchors(data, offsets)
        kept = np.isin(hashes.view(np.int64), np.asarray(batch.column("crowded").flatten()))
        count = (last - first + 1)[kept]
        starts, at, text = _gathered(first[kept], count), np.repeat(at[kept], count), np.repeat(text[kept], count)
        order = np.lexsort((starts, np.asarray(batch.column("place"))[text]))
        starts, at, text = starts[order], at[order], text[order]
        core = np.where(seen_before(data, starts), -1, at - (at - starts) // STEP * STEP)
        new = np.append(True, (text[1:] != text[:-1]) | (starts[1:] != starts[:-1] + 1) | (core[1:] != core[:-1]))
        new = new[: len(starts)]
        end = starts[np.append(new[1:], True)[: len(new)]] + LENGTH
        begin, text, core = starts[new], text[new], core[new]
        cores = stretch_hashes(data, LENGTH - STEP + 1).view(np.int64)
        for low in range(0, len(begin), 20_000):
            part = slice(low, low + 20_000)
            known, rows, before = core[part] < 0, pa.array(text[part]), offsets[text[part]]
            lengths = np.where(known, 0, end[part] - begin[part])
            ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
            cut = data[_gathered(begin[part], lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cores[np.where(known, 0, core[part])], mask=known),
                 *(batch.column(c).take(rows) for c in ("place", "body", "size")),
                 pa.array((begin[part] - before).astype(np.int32)), pa.array((end[part] - before).astype(np.int32)),
                 pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(cut)])],
                ["core", "place", "body", "size", "start", "end", "context"],
            )


def _crowded_repeats(marked: DataFrame) -> DataFrame:
    """Stretches of repeated strings around crowded anchors.

    Most copies of a common passage are found among the texts that a task reads together.
    What is left is at most one copy for each of these groups of texts. Equal stretches are
    settled whole. Of the others, only those whose core lies in another one too can share a
    string; these are compared string by string.
    """
    found = stored(
        marked.where(F.size("crowded") > 0).select("place", "body", "size", "text", "crowded").mapInArrow(
            _crowded_stretches,
            "core bigint, place bigint, body bigint, size int, start int, end int, context binary",
        ), "stretches",
    )
    copy = lambda of: F.row_number().over(Window.partitionBy(of).orderBy("place", "start", "body"))
    stretches = found.where(F.col("core").isNotNull()).withColumn("copy", copy("context"))
    different = stretches.where(F.col("copy") == 1)
    shared = different.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("core")
    shift = F.explode(F.sequence(F.lit(0), F.col("end") - F.col("start") - LENGTH))
    strings = different.join(shared, "core").select("place", "body", "size", "start", "context", shift.alias("shift")).select(
        "place", "body", "size", (F.col("start") + F.col("shift")).alias("start"),
        F.substring("context", F.col("shift") + 1, F.lit(LENGTH)).alias("string"),
    )
    later = strings.withColumn("copy", copy("string")).where(F.col("copy") > 1)
    span = ["body", "size", "start", "end"]
    return (
        found.where(F.col("core").isNull()).select(span)
        .unionByName(stretches.where(F.col("copy") > 1).select(span))
        .unionByName(later.withColumn("end", F.col("start") + LENGTH).select(span))
    )


def seen_before(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the strings at ``starts`` equal one that comes earlier in ``starts``.

    Suffixes are merge-sorted by hash. A string whose successor continues the same repeat
    needs only its first byte compared; the last of each repeat is compared in full.
    """
    hashes = stretch_hashes(data, LENGTH)[starts]
    order = np.argsort(hashes, kind="stable")
    new = np.append(True, hashes[order][1:] != hashes[order][:-1]) if len(order) else np.zeros(0, bool)
    first = np.empty(len(starts), dtype=np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    repeated = first != np.arange(len(starts))
    shift = starts - starts[first]
    goes_on = np.zeros(len(starts), dtype=bool)
    goes_on[:-1] = repeated[1:] & (starts[1:] == starts[:-1] + 1) & (shift[1:] == shift[:-1])
    wrong = repeated & (data[starts] != data[starts[first]])
    ends = np.flatnonzero(repeated & ~goes_on)
    for part in np.array_split(ends, len(ends) // 50_000 + 1):
        span = np.arange(LENGTH)
        same = data[starts[part][:, None] + span] == data[starts[first[part]][:, None] + span]
        wrong[part] |= ~same.all(axis=1)
    if wrong.any():  # different strings of one hash: told apart by their bytes
        known: set[bytes] = set()
        for i in np.flatnonzero(np.isin(hashes, hashes[wrong])):
            string = data[starts[i] : starts[i] + LENGTH].tobytes()
            repeated[i] = string in known
            known.add(string)
    return repeated


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of repeated strings; a partition is sorted by anchor and taken in whole anchors."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.take(pa.array(np.lexsort((np.asarray(rows["start"]), np.asarray(rows["place"])))))
        context = rows["context"].combine_chunks()
        data, offsets = _bytes_of(context.chunk(0) if isinstance(context, pa.ChunkedArray) else context)
        count = np.diff(offsets) - LENGTH + 1
        repeated = seen_before(data, _gathered(offsets[:-1], count))
        row, at = np.repeat(np.arange(len(rows)), count), _gathered(np.asarray(rows["start"]).astype(np.int64), count)
        row, at = row[repeated], at[repeated]
        new = np.append(True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)) if len(row) else np.zeros(0, bool)
        last = np.append(new[1:], True)[: len(new)]
        kept = pa.array(row[new])
        columns = [rows[c].take(kept).combine_chunks() for c in ("body", "size")]
        columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(at[new].astype(np.int32)), pa.array((at[last] + LENGTH).astype(np.int32))],
            ["body", "size", "start", "end"],
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(b.nbytes for b in held) > BLOCK:
            rows = pa.Table.from_batches(held)
            hashes = np.asarray(rows["hash"])
            whole = int(np.searchsorted(hashes, hashes[-1]))
            if whole:
                yield found(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held:
        yield found(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its spans."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            text, merged = text.as_py().encode(), []
            for span in sorted((s["start"], s["end"]) for s in spans.as_py()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(edge for span in merged for edge in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest()))
        removed, count, digest = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("body"), batch.column("size"), pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
             pa.array(digest, pa.string())],
            ["body", "size", "n_removed", "n_spans", "kept_sha256"],
        )


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every row of ``docs`` without strings of 100 bytes seen before.

    ``key`` is a whole number and gives the order of texts. Returns ``key``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed stretches) and ``kept_sha256`` of the remaining
    bytes. A null text counts as an empty one, a null key comes after all others. Rows that
    repeat both key and text are judged alike and do not remove each other. Other columns
    are left out.
    """
    bounded_batches(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("place"),
        F.xxhash64(body).alias("body"), F.octet_length(body).alias("size"), body.alias("text"),
    )
    long = texts.where(F.col("size") >= LENGTH)
    found = stored(
        long.mapInArrow(_find_anchors, "hash bigint, place bigint, body bigint, size int, at int"), "anchors"
    )
    # Stored, so that Spark knows its size when it plans the join. Crowded anchors are marked by
    # their hash, as a text may hold one at very many positions.
    repeated = found.join(stored(_repeated_anchors(found), "repeated"), "hash")
    marks = repeated.groupBy("body", "size").agg(
        F.min("place").alias("place"), F.collect_set(F.when(~F.col("crowded"), F.col("at"))).alias("marks"),
        F.collect_set(F.when(F.col("crowded"), F.col("hash"))).alias("crowded"),
    )
    marked = stored(long.join(marks, ["body", "size", "place"]).dropDuplicates(["body", "size", "place"]), "marked")
    spans = (
        marked.drop("crowded").mapInArrow(_cut_contexts, "hash bigint, place bigint, body bigint, size int, start int, context binary")
        .repartition("hash").sortWithinPartitions("hash")
        .mapInArrow(_find_repeats, "body bigint, size int, start int, end int")
        .union(_crowded_repeats(marked))
        .groupBy("body", "size").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    left = marked.select("body", "size", "text").join(spans, ["body", "size"]).mapInArrow(
        _remove, "body bigint, size int, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("place"),
        F.xxhash64(body).alias("body"), F.octet_length(body).alias("size"), F.sha2(body, 256).alias("whole"),
    )
    firsts = rows.groupBy("body", "size").agg(F.min("place").alias("first"))
    copy = (F.col("place") > F.col("first")) & (F.col("size") >= LENGTH)
    pick = lambda of_copy, found, else_: F.when(copy, of_copy).otherwise(F.coalesce(F.col(found), else_))
    return rows.join(firsts, ["body", "size"]).join(left, ["body", "size"], "left").select(
        F.col("key").alias(key), F.col("size").cast("long").alias("n_bytes"),
        pick(F.col("size").cast("long"), "n_removed", F.lit(0)).alias("n_removed"),
        pick(F.lit(1), "n_spans", F.lit(0)).cast("long").alias("n_spans"),
        pick(F.sha2(F.lit(""), 256), "kept_sha256", F.col("whole")).alias("kept_sha256"),
    )
