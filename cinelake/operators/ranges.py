"""Places in an order that no single task has to sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import scratch_path


def numbered_in_order(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], number: str) -> DataFrame:
    """Adds ``number``: 1, 2, ... within each group of ``by``, in ``order``.

    As ``row_number`` over a window, but a large group covers many tasks: rows are sorted over
    range partitions and stored, each task numbers its own stretch, and a table of at most
    tasks + groups rows says where a stretch begins. ``order`` should leave no ties, as tied
    rows get their numbers in any order. Rows whose group columns are null form groups too.
    """
    place, by = "_ranges_place", list(by)
    path = scratch_path(df.sparkSession, "in-order")
    df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order).withColumn(
        place, F.monotonically_increasing_id()
    ).write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    task = F.shiftrightunsigned(place, 33)
    groups = [f"_ranges_group_{i}" for i in range(len(by))]
    stretches = stored.groupBy(*(F.col(c).alias(g) for c, g in zip(by, groups, strict=True)), task.alias("_ranges_task")).agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("rows")
    )
    earlier = Window.partitionBy(*groups).orderBy("_ranges_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select(
        *groups, "_ranges_task", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first") + 1).alias("_ranges_shift")
    )
    same = task == F.col("_ranges_task")
    for c, g in zip(by, groups, strict=True):
        same &= F.col(c).eqNullSafe(F.col(g))
    return stored.join(starts, same).select(*df.columns, (F.col(place) + F.col("_ranges_shift")).alias(number))
