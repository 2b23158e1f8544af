"""Streaming jobs over landing folders.

Every job keeps its progress in a checkpoint folder, so a restart resumes where it
stopped: file sources record which files each micro-batch read, and outputs are
either Spark's exactly-once file sink or batch-id keyed writes that a replayed batch
overwrites. Each call processes what is available now and stops
(``trigger(availableNow=True)``); scheduling repeated calls, or using a processing
time trigger instead, keeps the outputs current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from cinelake.plans import refine
from cinelake.schemas import RATINGS_SCHEMA, REVIEW_SCHEMA
from cinelake.sources import landing
from cinelake.streaming import changelog


def _file_limit(files_per_batch: int | None) -> dict[str, int]:
    """Reader options: without a limit, a batch takes all waiting files."""
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_block_ratings(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse rating text files as they land and append the ratings to ``output_dir``.

    Each micro-batch holds whole files; blocks never cross files, so a batch is
    parsed on its own with the same distributed forward fill as the batch job. The
    batch is written under its batch id with overwrite, so a replay after a restart
    cannot repeat rows. Returns the parsed ratings written so far.
    """
    lines = (
        spark.readStream.option("lineSep", "\n")
        .options(**_file_limit(files_per_batch))
        .text(source_dir)
        .select(
            landing.file_path().alias("_path"),
            landing.file_name().alias("file"),
            F.col("_metadata.file_block_start").alias(landing.SPLIT_COLUMN),
            "value",
        )
    )
    out = output_dir.rstrip("/")

    def parse_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = landing.number_lines(batch.withColumn("_seq", F.monotonically_increasing_id()))
        parsed = landing.parse_raw_block_lines(numbered)
        parsed.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    _run(lines.writeStream.foreachBatch(parse_batch), checkpoint)
    return spark.read.parquet(out).select("movie_id", "customer_id", "ranking", "date")


def stream_normalize_reviews(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Normalise review rows as they arrive into the silver ``amazon_final`` folder.

    The file sink commits each batch exactly once through its own metadata log.
    """
    reviews = (
        spark.readStream.schema(REVIEW_SCHEMA)
        .options(**_file_limit(files_per_batch))
        .parquet(source_dir)
    )
    normalized = refine.normalize_reviews(reviews)
    _run(normalized.writeStream.format("parquet").option("path", output_dir).outputMode("append"), checkpoint)
    return spark.read.parquet(output_dir)


def _ratings_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    return spark.readStream.schema(RATINGS_SCHEMA).options(**_file_limit(files_per_batch)).parquet(source_dir)


DAILY_COUNT_SCHEMA = StructType([
    StructField("source", StringType()), StructField("date", DateType()), StructField("rating_count", LongType())
])
TITLE_COUNT_SCHEMA = StructType([StructField("title", StringType()), StructField("review_count", LongType())])
REVIEW_KEY_SCHEMA = StructType([
    StructField("product_id", StringType()), StructField("review_id", StringType()),
    StructField("rows", LongType()), StructField("us", BooleanType()),
])


def stream_daily_counts(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running ratings per source and day over a stream of gold rating rows.

    No watermark: a row dated long before the others still counts towards its own
    day. State holds one count per (source, day) and survives restarts.
    """
    counts = (
        _ratings_stream(spark, source_dir, files_per_batch)
        .where(F.col("date").isNotNull())
        .groupBy("source", "date")
        .agg(F.count(F.lit(1)).alias("rating_count"))
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(changelog.batch_writer(output_dir)), checkpoint)
    changelog.compact(spark, output_dir, ["source", "date"], DAILY_COUNT_SCHEMA)
    return changelog.latest_rows(spark, output_dir, ["source", "date"], DAILY_COUNT_SCHEMA)


def stream_title_counts(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running ratings per title across sources (null titles one group)."""
    counts = (
        _ratings_stream(spark, source_dir, files_per_batch)
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(changelog.batch_writer(output_dir)), checkpoint)
    changelog.compact(spark, output_dir, ["title"], TITLE_COUNT_SCHEMA)
    return changelog.latest_rows(spark, output_dir, ["title"], TITLE_COUNT_SCHEMA)


def stream_product_review_counts(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running per-product review counts that count a re-delivered review once.

    The streaming state is keyed by (product, review), which spreads a hot product
    over many keys; the per-product totals are rolled up from that state.
    """
    per_review = (
        spark.readStream.schema(REVIEW_SCHEMA)
        .options(**_file_limit(files_per_batch))
        .parquet(source_dir)
        .groupBy("product_id", "review_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.bool_or(F.col("marketplace") == "US").alias("us"))
    )
    _run(per_review.writeStream.outputMode("update").foreachBatch(changelog.batch_writer(output_dir)), checkpoint)
    changelog.compact(spark, output_dir, ["product_id", "review_id"], REVIEW_KEY_SCHEMA)
    state = changelog.latest_rows(spark, output_dir, ["product_id", "review_id"], REVIEW_KEY_SCHEMA)
    return state.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("rows").alias("row_count"),
        F.count_if(F.col("us")).alias("us_count"),
    )
