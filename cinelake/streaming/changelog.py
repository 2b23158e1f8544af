"""An idempotent keyed result table for streaming aggregations in update mode.

Each micro-batch writes its updated rows to ``<path>/batch=<id>`` with overwrite, so
a batch replayed after a restart replaces its own output instead of adding to it.
The current result is, per key, the row of the latest batch that updated it.

Compaction writes that current result as a snapshot ``<path>/_snapshots/upto=<id>``
(folders starting with an underscore are skipped when the batches are listed);
reads then take the newest snapshot plus the batches after it, so the work of a
read stays bounded by the state size and the batches since the last snapshot. A
snapshot counts once its id is stored under ``<path>/_complete``, which happens last;
one that a stop left half-written is never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOTS = "_snapshots"
COMPLETE = "_complete"


def batch_writer(path: str):
    """A ``foreachBatch`` function that stores each batch's rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return write


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[int | None, DataFrame | None]:
    complete = _read(spark, f"{path.rstrip('/')}/{COMPLETE}")
    upto = None if complete is None else complete.agg(F.max("batch")).first()[0]
    if upto is None:
        return None, None
    return upto, spark.read.parquet(f"{path.rstrip('/')}/{SNAPSHOTS}/upto={upto}").withColumn("batch", F.lit(upto))


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
                before: int | None = None) -> DataFrame:
    """Per key, the values written by the latest batch (or the newest snapshot).

    Batches from number ``before`` on don't count, if given; snapshots never hold a batch that
    may still be repeated.
    """
    log = _read(spark, path)
    if log is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        log = log.where(F.col("batch") < before)
    upto, snapshot = _latest_snapshot(spark, path)
    if upto is not None:
        log = log.where(F.col("batch") > upto).unionByName(snapshot.select(*log.columns))
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
            min_batches: int = 20) -> None:
    """Snapshot the current rows once ``min_batches`` batches follow the last snapshot."""
    log = _read(spark, path)
    if log is None:
        return
    upto, _ = _latest_snapshot(spark, path)
    newer = log if upto is None else log.where(F.col("batch") > upto)
    stats = newer.agg(F.count_distinct("batch").alias("n"), F.max("batch").alias("last")).first()
    if stats["n"] < min_batches:
        return
    rows = latest_rows(spark, path, keys, schema)
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{SNAPSHOTS}/upto={stats['last']}")
    # One row, so one file: it is there whole or not at all.
    mark = spark.range(1).select(F.lit(stats["last"]).alias("batch")).coalesce(1)
    mark.write.mode("append").parquet(f"{path.rstrip('/')}/{COMPLETE}")
