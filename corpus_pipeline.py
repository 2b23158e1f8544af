"""A training corpus from raw documents: clean, deduplicate, decontaminate, redact, pack.

Each stage takes the session, the documents that the stage before kept, and the folder of
corpus tables. ``run`` writes each stage's rows as Parquet and reads them for the next, so
a job that loses executors repeats one stage's lost tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import decontaminate, jobs, packing, secrets, simhash, toxicity
from cinelake.llm.rows import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = table(spark, data_dir, "labels").where(~jobs.held_out())
    model = toxicity.train(docs, labels)
    return docs.where(toxicity.judge(model, F.col("text"))["score"] < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_benchmark(docs, table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with live-looking credentials replaced by a mark."""
    redacted = secrets.redact_live(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every remaining document in the training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn, from the ``documents`` table in ``data_dir`` on."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
