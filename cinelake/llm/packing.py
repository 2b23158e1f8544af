"""Packing token sequences into training sequences of fixed length.

Documents become token ids; only documents longer than a sequence are cut. Sequences are
then planned on the number of pieces of each length, a table that cannot outgrow the
sequence length however large the corpus is:

1. Large lengths are grouped by linear grouping: groups of equal cardinality, each length
   rounded up to the longest of its group. Few sizes are left.
2. Configurations of these few sizes are chosen by filling a sequence as well as possible
   and repeating that configuration as often as pieces last.
3. The actual pieces take the places of the rounded ones.
4. Small pieces go, longest first, where they leave the least room.

The plan says, for each length, which stretch of its pieces goes to which stretch of
sequences. Pieces are numbered within their length and look their place up.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.rows import bounded_batches, numbered, row_spread, stored

#: Tokens of a training sequence.
SEQUENCE_LENGTH = 2048
#: Shares of a sequence above which a length counts as large. A plan is made for each, and
#: the one with the fewest sequences is used.
LARGE_SHARES = (1 / 3, 1 / 2)
#: Groups that large lengths are rounded up in.
GROUPS = 640

#: How the vocabulary splits text before merging byte pairs.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: A run of white space, as the pattern above understands it, of some length.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
_END_OF_TEXT = "<|endoftext|>"

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:array<int>>>"
PLAN = "length int, first_number long, last_number long, first_sequence long, offset long"


@cache
def encoder(vocabulary: str):
    """Byte-pair encoder of a rank file; runs several times faster than the same
    vocabulary's JSON form and gives the same ids."""
    import base64

    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(vocabulary), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)}
    )


def token_ids(encoding, text: str):
    """The ids of a text. The encoder gives up on very long white space, which is then
    encoded by itself: all of a run but its last character, which may belong to a word."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        import numpy as np

        parts, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            parts += [text[start : run.start()], text[run.start() : end]]
            start = end
        if not parts:
            raise
        parts.append(text[start:])
        return np.concatenate([encoding.encode_to_numpy(part, allowed_special="all") for part in parts])


def cut(ids, length: int) -> list[tuple[int, int]]:
    """(start, end) of the pieces: all of full length but the first."""
    ends = range(len(ids) % length or length, len(ids) + 1, length)
    return list(zip([0, *ends], ends, strict=False))


def piece_column(vocabulary: str, length: int, keep_ids: bool):
    """A function of a text column: its pieces, as :data:`PIECES`."""
    import numpy as np
    from pyspark.sql.functions import arrow_udf

    @arrow_udf(PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = encoder(vocabulary)
        kind = pa.list_(
            pa.struct(
                [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                 ("ids", pa.list_(pa.int32()))]
            )
        )
        for texts in batches:
            rows = []
            for text in texts:
                ids = np.append(token_ids(encoding, text.as_py() or ""), 0).astype("<u4")
                rows.append(
                    [
                        {
                            "piece": number, "start": start, "length": end - start,
                            "ids_crc32": zlib.crc32(ids[start:end].tobytes()),
                            "ids": ids[start:end].tolist() if keep_ids else None,
                        }
                        for number, (start, end) in enumerate(cut(ids, length))
                    ]
                )
            yield pa.array(rows, kind)

    # Spark would copy a deterministic function into a filter of its own and run it twice.
    return pieces.asNondeterministic()


@dataclass
class Run:
    """``count`` consecutive sequences from ``first`` on, each filled up to ``used``."""

    first: int
    count: int
    used: int


def _groups(counts: dict[int, int], large: int, groups: int) -> list[list[int]]:
    """Large lengths, longest first, in groups of about equal cardinality."""
    lengths = sorted((n for n in counts if n > large), reverse=True)
    share = max(1, -(-sum(counts[n] for n in lengths) // groups))
    made: list[list[int]] = []
    held = share
    for length in lengths:
        if held >= share:
            made.append([])
            held = 0
        made[-1].append(length)
        held += counts[length]
    return made


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill ``capacity`` best; long sizes are used up first.

    ``reach[t]`` has the last size and the copies of it by which total ``t`` was reached.
    """
    start = next(i for i, n in enumerate(left) if n)
    reach: dict[int, tuple[int, int, int]] = {sizes[start]: (start, 1, 0)}
    for i in range(start, len(sizes)):
        spare = left[i] - (i == start)
        if not spare:
            continue
        for total in sorted(reach):
            for copies in range(1, min(spare, (capacity - total) // sizes[i]) + 1):
                reach.setdefault(total + copies * sizes[i], (i, copies, total))
        if capacity in reach:
            break
    use = [0] * len(sizes)
    total = max(reach)
    while total:
        i, copies, total = reach[total]
        use[i] += copies
    return use


def plan_sequences(
    counts: dict[int, int], capacity: int = SEQUENCE_LENGTH, large_shares: Sequence[float] = LARGE_SHARES,
    groups: int = GROUPS,
) -> list[tuple[int, int, int, int, int]]:
    """The plan with the fewest sequences among those for each of ``large_shares``."""
    plans = [_plan(counts, capacity, share, groups) for share in large_shares]
    return min(plans, key=lambda plan: max((first + n - m for _, m, n, first, _ in plan), default=0))


def _plan(
    counts: dict[int, int], capacity: int, large_share: float, groups: int
) -> list[tuple[int, int, int, int, int]]:
    """Rows of :data:`PLAN` for ``counts`` pieces of each length.

    Pieces ``first_number`` to ``last_number`` (exclusive) of a length go to consecutive
    sequences from ``first_sequence`` on, one to each, at ``offset``. The number of rows
    depends on the number of lengths, not on the number of pieces.
    """
    counts = {length: n for length, n in counts.items() if n}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError("lengths must lie between 1 and the capacity")
    plan: list[tuple[int, int, int, int, int]] = []
    taken = dict.fromkeys(counts, 0)
    rooms: dict[int, list[Run]] = {}
    opened = 0

    def place(length: int, n: int, run: Run) -> None:
        plan.append((length, taken[length], taken[length] + n, run.first, run.used))
        taken[length] += n

    def keep(run: Run) -> None:
        if run.used < capacity:
            rooms.setdefault(capacity - run.used, []).append(run)

    grouped = _groups(counts, int(capacity * large_share), groups)
    sizes = [lengths[0] for lengths in grouped]
    left = [sum(counts[n] for n in lengths) for lengths in grouped]
    while any(left):
        use = _fullest(sizes, left, capacity)
        repeats = min(n // used for n, used in zip(left, use, strict=True) if used)
        runs = [Run(opened, repeats, 0)]
        opened += repeats
        for i, copies in enumerate(use):
            left[i] -= copies * repeats
            for _ in range(copies):
                runs = _substitute(runs, grouped[i], counts, taken, place)
        for run in runs:
            keep(run)

    small = sorted((n for n in counts if taken[n] < counts[n]), reverse=True)
    sorted_rooms = sorted(rooms)
    for length in small:
        while (waiting := counts[length] - taken[length]) > 0:
            at = bisect.bisect_left(sorted_rooms, length)
            if at == len(sorted_rooms):
                copies = capacity // length
                run = Run(opened, max(1, waiting // copies), 0)
                opened += run.count
            else:
                room = sorted_rooms[at]
                run = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], sorted_rooms[at]
            # The least room that fits stays the least after a piece went there, so a
            # sequence takes as many copies as fit before the next one gets any.
            copies = min((capacity - run.used) // length, waiting)
            count = min(run.count, waiting // copies)
            if count < run.count:
                _add(rooms, sorted_rooms, capacity, Run(run.first + count, run.count - count, run.used))
            filled = Run(run.first, count, run.used)
            for _ in range(copies):
                place(length, count, filled)
                filled = Run(filled.first, count, filled.used + length)
            _add(rooms, sorted_rooms, capacity, filled)
    return plan


def _substitute(runs, lengths, counts, taken, place) -> list[Run]:
    """Puts the next actual pieces of a group, longest first, into every sequence of ``runs``."""
    filled = []
    for run in runs:
        while run.count:
            length = next(n for n in lengths if taken[n] < counts[n])
            n = min(run.count, counts[length] - taken[length])
            place(length, n, run)
            filled.append(Run(run.first, n, run.used + length))
            run = Run(run.first + n, run.count - n, run.used)
    return filled


def _add(rooms: dict[int, list[Run]], sorted_rooms: list[int], capacity: int, run: Run) -> None:
    room = capacity - run.used
    if room and run.count:
        if room not in rooms:
            bisect.insort(sorted_rooms, room)
            rooms[room] = []
        rooms[room].append(run)


def pack_documents(
    docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_LENGTH,
    keep_ids: bool = False,
) -> DataFrame:
    """Places every document of ``docs`` into sequences of at most ``length`` tokens.

    ``vocabulary`` is the path of a byte-pair rank file that every executor can read. A
    document is its ids and a closing 0. One longer than ``length`` is cut into pieces of
    that length, of which the first may be shorter. Returns a row per piece: ``key``,
    ``piece``, ``start`` (ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit words), ``sequence_id``, ``offset`` (place in the sequence; the
    places have no gaps), and ``ids`` when ``keep_ids`` is set. A null or empty text is
    the closing 0 alone. Repeated rows are packed each; other columns are left out.
    """
    bounded_batches(docs.sparkSession)
    cut_up = piece_column(vocabulary, length, keep_ids)
    pieces = stored(
        docs.select(F.col(key).alias("key"), cut_up(F.coalesce(F.col(text), F.lit(""))).alias("pieces"))
        .select("key", F.inline("pieces"))
        .withColumn("_spread", row_spread()),
        "pieces",
    )
    if not keep_ids:
        pieces = pieces.drop("ids")
    # At most `length` rows, whatever the corpus.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(plan_sequences(counts, length), PLAN).withColumnRenamed("length", "of")
    ordered = numbered(pieces, "length", "_spread", "_number")
    inside = (F.col("_number") >= F.col("first_number")) & (F.col("_number") < F.col("last_number"))
    return ordered.join(F.broadcast(plan), (F.col("length") == F.col("of")) & inside).select(
        F.col("key").alias(key), "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.col("_number") - F.col("first_number")).alias("sequence_id"),
        "offset", *(["ids"] if keep_ids else []),
    )
