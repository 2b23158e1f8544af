"""Weighted rendezvous hashing of records over shards.

Every record runs a race between the shards: a hash of the record key and the shard
number becomes an exponentially distributed time with the shard's weight as its rate,
and the shortest time wins. A shard therefore receives a share in proportion to its
weight, and a new shard takes over exactly the records whose race it wins; no record
moves between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.rows import numbered, row_spread, stored

#: Bytes counted for a record besides its text.
RECORD_OVERHEAD = 16


def _race(key: Column, shard: int, weight: float) -> Column:
    """(time, shard) of one shard; a smaller time is better."""
    draw = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.struct((-F.ln(draw) / F.lit(float(weight))).alias("time"), F.lit(shard).alias("shard"))


def winner(key: Column, weights: Sequence[float]) -> Column:
    """The (time, shard) that wins among shards 0 to ``len(weights) - 1``."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    races = [_race(key, shard, weight) for shard, weight in enumerate(weights)]
    return F.least(*races) if len(races) > 1 else races[0]


def shard_records(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text", added_weight: float = 1.0
) -> DataFrame:
    """Places every row of ``records`` into one of ``len(weights)`` shards.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``
    (unsigned), ``law`` (always ``key``), ``shard``, ``slot`` (the row's place in its
    shard, gapless from 0) and ``grown_shard`` (its shard once another of
    ``added_weight`` joins). The shard depends on the key and the weights alone:
    repeated keys share a shard, null keys count as one key. A null text counts as an
    empty one. Other columns are left out; an empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    won = records.select(
        F.col(key),
        (F.octet_length(body).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        winner(F.col(key), weights).alias("won"),
        _race(F.col(key), len(weights), added_weight).alias("added"),
    )
    placed = stored(
        won.select(
            key,
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            F.col("won.shard").alias("shard"),
            F.least("won", "added")["shard"].alias("grown_shard"),
            row_spread().alias("_spread"),
        ),
        "shards",
    )
    return numbered(placed, "shard", "_spread", "slot").select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
