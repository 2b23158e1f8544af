"""The last purchase of each customer, carried forward over an event log that is still growing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cinelake.operators.fill import fill_sorted
from cinelake.streaming import changelog

EVENTS = "entry_id bigint, customer_id bigint, event_time timestamp, event_type string, amount double"
LAST_PURCHASE = StructType([StructField("customer_id", LongType()), StructField("carried", DoubleType())])


def stream_last_purchases(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Every event with its customer's last purchase value up to it, as the log arrives.

    Files of events may come in any order within a stretch of the log; stretches follow each
    other by ``entry_id``, and one is taken in whole (``files_per_batch`` must not cut it).
    An event's row is final once its stretch is processed. Null customers are one group.

    Each micro-batch is filled like a log of its own. What it leaves open comes from the
    customers' last purchases in earlier batches, a keyed table to which a batch adds those it
    has changed. Both outputs are stored under the batch's number, and a batch repeated after a
    restart reads earlier numbers only, so no event and no purchase is lost or repeated.
    """
    events_dir, state_dir = (f"{output_dir.rstrip('/')}/{name}" for name in ("events", "last"))

    def fill(batch: DataFrame, batch_id: int) -> None:
        purchase = F.when(F.col("event_type") == "purchase", F.col("amount"))
        events = batch.select("entry_id", "customer_id", purchase.alias("purchase"))
        last = changelog.latest_rows(spark, state_dir, ["customer_id"], LAST_PURCHASE, before=batch_id)
        last = last.withColumnRenamed("customer_id", "_customer")
        filled = fill_sorted(events, "purchase", ["customer_id"], "entry_id", "own")
        filled.join(last, F.col("customer_id").eqNullSafe(F.col("_customer")), "left").select(
            "entry_id", "customer_id", F.coalesce("own", "carried").alias("last_purchase")
        ).write.mode("overwrite").parquet(f"{events_dir}/batch={batch_id}")
        changed = events.where(F.col("purchase").isNotNull()).groupBy("customer_id").agg(
            F.max_by("purchase", "entry_id").alias("carried")
        )
        changelog.batch_writer(state_dir)(changed, batch_id)

    writer = (
        spark.readStream.schema(EVENTS)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .parquet(source_dir).writeStream.foreachBatch(fill)
    )
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    changelog.compact(spark, state_dir, ["customer_id"], LAST_PURCHASE)
    return spark.read.parquet(events_dir).select("entry_id", "customer_id", "last_purchase")


# Reference SQL: each event with its customer's last purchase value up to it.
LAST_OWN_PURCHASES_SQL = """
SELECT entry_id, customer_id,
       LAST_VALUE(CASE WHEN event_type = 'purchase' THEN amount END IGNORE NULLS)
         OVER (PARTITION BY customer_id ORDER BY entry_id) AS last_purchase
FROM event_log
"""
