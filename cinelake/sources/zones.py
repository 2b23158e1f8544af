"""Zone tables: ``<root>/<zone>/tables/<name>`` written whole and read back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, zone: str, name: str) -> str:
    """Location of a zone table."""
    return f"{root.rstrip('/')}/{zone}/tables/{name}"


def _reader(spark: SparkSession, fmt: str, schema: StructType | None):
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if schema is not None and fmt in ("csv", "json", "text"):
        reader = reader.schema(schema)
    return reader


def save_table(
    df: DataFrame,
    root: str,
    zone: str,
    name: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> str:
    """Replace the table's folder with the rows of ``df``; returns its path.

    A rerun, or a run restarted after a failed write, replaces whatever an earlier
    attempt left, so the folder always ends as one clean write.
    """
    path = table_path(root, zone, name)
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def load_table(
    spark: SparkSession, root: str, zone: str, name: str, fmt: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a zone table; text formats take ``schema`` to restore column types."""
    return _reader(spark, fmt, schema).load(table_path(root, zone, name))


def write_and_read(
    df: DataFrame, root: str, zone: str, name: str, fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write a zone table and return it read back with the written schema."""
    save_table(df, root, zone, name, fmt, partition_by)
    back = load_table(df.sparkSession, root, zone, name, fmt, df.schema)
    return back.select(*df.columns)
