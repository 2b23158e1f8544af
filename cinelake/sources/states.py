"""States of a lake: the parts that make up each of its tables.

Jobs don't change a stored table in place. They write new parts, folders ``load_id=<part>`` of
the table, and then one record in a single file that lists the parts of all tables. Readers
take the newest record: every table changes at the same moment, and a job that stops before
its record has changed nothing. Parts that the newest state doesn't list, old ones and those
of stopped jobs, are emptied after the next record; who still reads an old state then gets an
error, never a mixture. One job at a time may write to a lake.

Customers who asked to be erased are listed beside the states, for later jobs to leave out.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cinelake.schemas import STORED_TABLES
from cinelake.sources import zones
from cinelake.sources.catalog import parquet_at

META = "_meta"
STATES = "states"
ERASED = "erased_customers"
PART = "load_id"

#: Parts by table name.
State = dict[str, list[str]]


def _found(spark: SparkSession, lake: str, name: str) -> DataFrame | None:
    try:
        return zones.load_table(spark, lake, META, name)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _newest(spark: SparkSession, lake: str) -> tuple[int, State]:
    records = _found(spark, lake, STATES)
    if records is None:
        return 0, {}
    # Names of tables and parts only.
    listed = F.collect_list(F.struct("name", PART)).alias("listed")
    newest = records.groupBy("state").agg(listed).orderBy(F.desc("state")).first()
    state: State = {}
    for name, part in newest["listed"]:
        state.setdefault(name, []).append(part)
    return newest["state"], state


def current(spark: SparkSession, lake: str) -> State:
    """The newest state; empty for a lake that no job has written to."""
    return _newest(spark, lake)[1]


def newest_parts_sql(lake: str, name: str) -> str:
    """A query for the parts of one table in the newest state."""
    records = parquet_at(zones.table_path(lake, META, STATES))
    return f"SELECT {PART} FROM {records} WHERE name = '{name}' AND state = (SELECT max(state) FROM {records})"


def write_part(df: DataFrame, lake: str, name: str, partition_by: list[str] | None = None) -> str:
    """Stores rows as a part that no state lists yet; returns its name."""
    zone, schema = STORED_TABLES[name]
    part = "p" + uuid.uuid4().hex[:16]
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in df.columns]
    rows = df.select("*", *missing).select(*schema.names)
    zones.save_table(rows, lake, zone, f"{name}/{PART}={part}", partition_by=partition_by)
    return part


def read_parts(spark: SparkSession, lake: str, name: str, parts: list[str]) -> DataFrame:
    """Rows of some parts of a table, and the part of each as ``load_id``."""
    zone, schema = STORED_TABLES[name]
    schema = StructType([*schema.fields]).add(PART, StringType())
    if not parts:
        return spark.createDataFrame([], schema)
    path = zones.table_path(lake, zone, name)
    return spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{PART}={part}" for part in parts))


def data_files(spark: SparkSession, lake: str, names: list[str]) -> DataFrame | None:
    """``name`` of the table, ``load_id``, ``path`` and ``length`` of all data files, whichever
    state has them; ``load_id`` is empty where another program has written the table. None if
    no such table is there."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    paths = []
    for name in names:
        path = zones.table_path(lake, STORED_TABLES[name][0], name)
        try:
            reader.load(path)
            paths.append(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    if not paths:
        return None
    return reader.load(paths).select(
        F.regexp_extract("path", "/tables/([^/]*)/[^/=]*(=|[^/]*$)", 1).alias("name"),
        F.regexp_extract("path", f"/{PART}=([^/]*)/", 1).alias(PART), "path", "length",
    )


def switch(spark: SparkSession, lake: str, state: State) -> None:
    """Makes ``state`` the newest and empties parts that it doesn't list.

    The record is one file; its appearance is the moment at which readers change over.
    """
    number = 1 + _newest(spark, lake)[0]
    rows = [(name, part) for name, parts in state.items() for part in parts]
    record = spark.createDataFrame(rows, f"name string, {PART} string").coalesce(1)
    zones.save_table(record, lake, META, f"{STATES}/state={number}")
    clean(spark, lake, state)


def clean(spark: SparkSession, lake: str, state: State) -> None:
    """Empties the parts that ``state`` doesn't list, such as those of stopped jobs."""
    listed = {(name, part) for name, parts in state.items() for part in parts}
    # Names of tables and parts only.
    files = data_files(spark, lake, list(STORED_TABLES))
    held = files.select("name", PART).distinct().collect() if files is not None else []
    for name, part in sorted({tuple(row) for row in held} - listed):
        # A partitioned write of no rows leaves no data file.
        nothing = spark.createDataFrame([], "a int, b int")
        zones.save_table(nothing, lake, STORED_TABLES[name][0], f"{name}/{PART}={part}", partition_by=["b"])


def clear_foreign(spark: SparkSession, lake: str, state: State) -> None:
    """Empties tables that another program has written without parts, to make room for them."""
    others = data_files(spark, lake, [name for name in STORED_TABLES if name not in state])
    if others is None:
        return
    for (name,) in others.where(F.col(PART) == "").select("name").distinct().collect():
        nothing = spark.createDataFrame([], "a int, b int")
        zones.save_table(nothing, lake, STORED_TABLES[name][0], name, partition_by=["b"])


def erased_customers(spark: SparkSession, lake: str) -> DataFrame | None:
    """``customer_id`` of everyone who was erased from this lake; None if nobody was."""
    erased = _found(spark, lake, ERASED)
    return None if erased is None else erased.distinct()


def record_erased(spark: SparkSession, lake: str, customers: DataFrame) -> None:
    """Adds to the customers whom later jobs leave out; null ids are no customers."""
    asked = customers.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").cast("string")).distinct()
    asked.write.mode("append").parquet(zones.table_path(lake, META, ERASED))


def without_erased(spark: SparkSession, lake: str, *tables: DataFrame) -> list[DataFrame]:
    """The tables' rows except those of erased customers."""
    erased = erased_customers(spark, lake)
    if erased is None:
        return list(tables)
    return [df.join(erased, "customer_id", "left_anti").select(df.columns) for df in tables]
