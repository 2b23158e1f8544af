"""Shared steps: corpus tables, stored intermediates and numbering within groups."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Later steps read the stored copy, so expensive or order-dependent columns are
    computed once and a lost executor costs a re-read instead of a re-run.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession) -> None:
    """Has Spark pass texts to Python some thousand at a time instead of ten thousand, which
    long texts would make too large for a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def bounded_parts(rows: DataFrame, text: str, size: int) -> Iterator[list[Row]]:
    """All rows in lists whose texts take ``size`` bytes at most, or hold one longer text.

    For queries that are looked for in a larger table: the driver and the tasks hold one list
    at a time, however many rows there are.
    """
    part, held = [], 0
    for row in rows.toLocalIterator():
        length = len((row[text] or "").encode())
        if part and held + length > size:
            yield part
            part, held = [], 0
        part.append(row)
        held += length
    if part:
        yield part


def row_spread() -> Column:
    """A well-mixed long that differs between rows, repeated ones included."""
    return F.xxhash64(F.monotonically_increasing_id())


def numbered(df: DataFrame, group: str, spread: str, number: str) -> DataFrame:
    """Adds the long ``number``: gapless from 0 within each value of ``group``.

    ``df`` should be a stored table; ``spread`` is a column as from
    :func:`row_spread`. Rows are range-partitioned by (group, spread), so a hot group
    covers many tasks. Each task numbers its own stretch of a group, and a table with
    one row per task and group, at most tasks + groups rows, carries the counts on.
    """
    placed = "_place"
    ranged = stored(
        df.repartitionByRange(group, spread)
        .sortWithinPartitions(group)
        .withColumn(placed, F.monotonically_increasing_id()),
        "numbered",
    )
    task = F.shiftrightunsigned(F.col(placed), 33)
    stretches = ranged.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(
        F.min(placed).alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select(
        "_group", "_task", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return (
        ranged.join(F.broadcast(starts), F.col(group).eqNullSafe(F.col("_group")) & (task == F.col("_task")))
        .withColumn(number, F.col(placed) + F.col("_shift"))
        .drop("_group", "_task", "_shift", placed, spread)
    )
