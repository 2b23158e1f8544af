"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.schemas import LINE_SCHEMA, REVIEW_COLUMNS
from cinelake.session import configure


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cinelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="cinelake-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-checkpoints-"))
    yield configure(session)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


def line_table(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """A rating_lines / title_lines table from {file name: lines}."""
    rows = [(name, i + 1, value) for name, lines in files.items() for i, value in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def review_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A reviews table; unspecified columns are null."""
    full = [tuple(r.get(c) for c in REVIEW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in REVIEW_COLUMNS))


def rows_of(df: DataFrame, *order) -> list[tuple]:
    cols = order or df.columns
    return [tuple(r) for r in df.orderBy(*[F.asc_nulls_last(c) for c in cols]).collect()]


def explain_text(df: DataFrame) -> str:
    """The formatted physical plan, as ``df.explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()
