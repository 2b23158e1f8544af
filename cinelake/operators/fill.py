"""Distributed forward fill (last non-null value so far) over ordered rows.

A plain ``last(x, ignorenulls=True)`` window partitioned by the group column puts a
whole group, such as a multi-gigabyte rating file, into one task; without any
partition it puts *everything* into one task. This operator is a two-level prefix
scan instead:

1. Rows are cut into chunks: ``chunk`` if given, else ``order div chunk_rows``.
   Within each (group, chunk) a window fills locally. A chunk holds at most
   ``chunk_rows`` rows, so no task grows with a hot group.
2. Each chunk is reduced to its last non-null value (partial aggregation, one row
   per chunk; only rows holding a value feed the value aggregation). On that small
   table a second window carries the last value of the *earlier* chunks of the same
   group; it holds one row per chunk, 1/65,536 of the rows by default.
3. The carry joins back on (group, chunk) and fills what the local pass left null.

The carry itself is computed in two levels as well: chunks are grouped into
super-chunks (``chunk_rows`` chunks, or ``chunk_span`` bytes of split offsets), a
window carries within each super-chunk, and a table of one row per super-chunk
carries across them. So even a file holding a large share of all rows never puts
more than a bounded number of rows into one window task.

The result is exact and does not depend on how rows are split across partitions.

Chunks suit few long groups, such as files. Where many short groups share one order, as the
customers of an event log do, nearly every row would be a chunk of its own;
:func:`fill_sorted` scans the rows in order instead and carries one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cinelake.session import scratch_path

DEFAULT_CHUNK_ROWS = 1 << 16
# For chunks named by byte offsets of input splits: 64 GiB of a file per carry group.
DEFAULT_CHUNK_SPAN = 1 << 36
# Texts that cast to some value of a group column's type; all others take "0".
_STAND_INS = {"string": "", "date": "1970-01-01", "timestamp": "1970-01-01", "timestamp_ntz": "1970-01-01"}


def fill_down(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: str,
    output: str,
    chunk: str | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    chunk_span: int = DEFAULT_CHUNK_SPAN,
) -> DataFrame:
    """Add ``output``: the last non-null ``value`` at or before each row.

    ``by`` names the group columns (the fill never crosses groups) and ``order`` a
    column that orders rows within a group. Rows before the first non-null value of
    their group get null. Rows whose group columns are null form groups too. ``chunk``, when given, names a column that is constant on
    contiguous runs of ``order`` within a group and increases with it (for example
    the byte offset of an input split); otherwise chunks of ``chunk_rows``
    consecutive ``order`` values are used and ``order`` must be integral.
    ``chunk_span`` is the range of ``chunk`` values that one carry group covers.
    """
    # Joins never match nulls, so a group column that may be null gets a stand-in value
    # and a flag until the end.
    groups = list(by)
    flags = {c: f"_fill_null_{c}" for c in groups if df.schema[c].nullable}
    for c, flag in flags.items():
        kind = df.schema[c].dataType
        stand_in = F.lit(_STAND_INS.get(kind.typeName(), "0")).cast(kind)
        df = df.withColumn(flag, F.col(c).isNull()).withColumn(c, F.coalesce(c, stand_in))
    by = groups + list(flags.values())
    chunk_col = chunk or "_fill_chunk"
    if chunk is None:
        df = df.withColumn(chunk_col, F.floor(F.col(order) / F.lit(chunk_rows)))
    keys = by + [chunk_col]

    local_window = (
        Window.partitionBy(*keys).orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.withColumn("_fill_local", F.last(value, ignorenulls=True).over(local_window))

    # One row per chunk with its last non-null value, or null. The chunk list is a
    # hash aggregation over all rows; the last value comes from the non-null rows
    # only, so the string-valued aggregation never sorts the bulk of the input.
    chunks = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_fill_rows"))
    last_values = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.max_by(F.col(value), F.col(order)).alias("_fill_tail"))
    )
    tails = chunks.join(last_values, keys, "left")
    carry = _carry(tails, by, chunk_col, chunk_span if chunk else chunk_rows)

    filled = local.join(carry, on=keys, how="left").withColumn(
        output, F.coalesce(F.col("_fill_local"), F.col("_fill_carry"))
    )
    for c, flag in flags.items():
        filled = filled.withColumn(c, F.when(~F.col(flag), F.col(c)))
    dropped = ["_fill_local", "_fill_carry", *flags.values()] + ([] if chunk else [chunk_col])
    return filled.drop(*dropped)


def _carry(tails: DataFrame, by: list[str], chunk_col: str, span: int) -> DataFrame:
    """Per chunk: the last non-null ``_fill_tail`` of the earlier chunks of its group."""
    supered = tails.withColumn("_fill_super", F.floor(F.col(chunk_col) / F.lit(span)))
    inner_keys = by + ["_fill_super"]
    inner_window = (
        Window.partitionBy(*inner_keys).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    inner = supered.select(
        *inner_keys, chunk_col, F.last("_fill_tail", ignorenulls=True).over(inner_window).alias("_fill_inner")
    )
    supers = supered.groupBy(*inner_keys).agg(
        F.max_by(F.col("_fill_tail"), F.when(F.col("_fill_tail").isNotNull(), F.col(chunk_col)))
        .alias("_fill_super_tail")
    )
    outer_window = Window.partitionBy(*by).orderBy("_fill_super").rowsBetween(Window.unboundedPreceding, -1)
    outer = supers.select(
        *inner_keys, F.last("_fill_super_tail", ignorenulls=True).over(outer_window).alias("_fill_outer")
    )
    return inner.join(outer, inner_keys, "left").select(
        *by, chunk_col, F.coalesce(F.col("_fill_inner"), F.col("_fill_outer")).alias("_fill_carry")
    )


def fill_sorted(df: DataFrame, value: str, by: Sequence[str], order: str, output: str) -> DataFrame:
    """As :func:`fill_down`, for any number of groups of any length.

    Rows are sorted by group and ``order`` over range partitions, so a long group covers many
    tasks. Each task fills its own stretch in one scan, and a table of one row per task carries
    the last value of a group that the next task goes on with. ``order`` may have any type that
    sorts; the filled stretches are stored in the shared checkpoint folder.
    """
    by = list(by)
    ranged = df.repartitionByRange(*by, order).sortWithinPartitions(*by, order)
    schema = StructType([*ranged.schema.fields, StructField(output, ranged.schema[value].dataType)])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                filled = _fill_batch(batch, last, value, by, output)
                last = filled.slice(filled.num_rows - 1)
                yield filled

    path = scratch_path(df.sparkSession, "filled")
    ranged.mapInArrow(fill, schema).withColumn("_fill_place", F.monotonically_increasing_id()).write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    task = F.shiftrightunsigned("_fill_place", 33)
    carry = _task_carry(stored, by, output, task)
    same = task == F.col("_fill_task")
    for i, c in enumerate(by):
        same &= F.col(c).eqNullSafe(F.col(f"_fill_group_{i}"))
    return stored.join(F.broadcast(carry), same, "left").select(
        *df.columns, F.coalesce(output, "_fill_carry").alias(output)
    )


def _fill_batch(batch: pa.RecordBatch, last: pa.RecordBatch | None, value: str, by: list[str], output: str) -> pa.RecordBatch:
    """``batch``, sorted by group, with ``output``; ``last`` is the filled row before it."""
    def column(name: str, before: str) -> pa.Array:
        own = batch.column(name)
        return own if last is None else pa.concat_arrays([last.column(before).cast(own.type), own])

    values = column(value, output)
    at = np.arange(len(values))
    begins = at == 0
    for name in by:
        code = np.asarray(column(name, name).dictionary_encode("encode").indices)
        begins[1:] |= code[1:] != code[:-1]
    begin = np.maximum.accumulate(np.where(begins, at, 0))
    known = np.maximum.accumulate(np.where(np.asarray(values.is_valid()), at, -1))
    filled = values.take(pa.array(known, mask=known < begin)).slice(len(values) - batch.num_rows)
    return pa.RecordBatch.from_arrays([*batch.columns, filled], [*batch.schema.names, output])


def _task_carry(stored: DataFrame, by: list[str], output: str, task: Column) -> DataFrame:
    """For each task, the group that the task before it ended with and the value to go on with."""
    groups = [f"_fill_group_{i}" for i in range(len(by))]
    end = F.max_by(F.struct(*(F.col(c).alias(g) for c, g in zip(by, groups, strict=True)), F.col(output).alias("tail")), "_fill_place")
    ends = stored.groupBy(task.alias("_fill_task")).agg(end.alias("end")).select("_fill_task", "end.*")
    so_far = Window.partitionBy(*groups).orderBy("_fill_task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = Window.orderBy("_fill_task")  # one row per task in all
    return ends.select(*groups, "_fill_task", F.last("tail", ignorenulls=True).over(so_far).alias("_fill_carry")).select(
        *groups, "_fill_carry", F.lead("_fill_task").over(following).alias("_fill_task")
    )
