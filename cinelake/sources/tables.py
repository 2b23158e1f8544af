"""Load the raw landing tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.schemas import LINE_SCHEMA, REVIEW_SCHEMA

RAW_TABLES = ("rating_lines", "title_lines", "reviews")

# The landing tables' columns are fixed, so reads declare them instead of running a
# schema-inference job per table.
RAW_SCHEMAS = {"rating_lines": LINE_SCHEMA, "title_lines": LINE_SCHEMA, "reviews": REVIEW_SCHEMA}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the block-structured rating files: file, line_no, value."""
    return load_table(spark, data_dir, "rating_lines")


def title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the headerless title catalogue files: file, line_no, value."""
    return load_table(spark, data_dir, "title_lines")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailer review export rows, fifteen text columns."""
    return load_table(spark, data_dir, "reviews")
