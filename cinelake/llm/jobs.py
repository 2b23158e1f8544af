"""The corpus operators applied to a folder of corpus tables.

Each function takes a session and the folder that holds ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels`` as Parquet, and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import (
    decontaminate,
    extraction,
    licences,
    neighbours,
    packing,
    ranking,
    repeats,
    secrets,
    sharding,
    simhash,
    toxicity,
    warc,
)
from cinelake.llm.rows import table

#: Shards of equal weight that training jobs read.
SHARDS = 40


def vocabulary() -> str:
    """The byte-pair rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out() -> Column:
    """The quarter of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary())


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, place in the shard and next shard count's shard of every document."""
    return sharding.shard_records(table(spark, data_dir, "documents"), [1.0] * SHARDS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, and which look live.

    The source of a document owns it; its texts in one language are a repository.
    """
    docs = table(spark, data_dir, "documents")
    return secrets.scan_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, and by which sentences."""
    return toxicity.score_documents(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), held_out()
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as WARC records, equal payloads stored once, read back from the archives."""
    return warc.archived_pages(table(spark, data_dir, "pages"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return decontaminate.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_pages(table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without long strings seen before."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return ranking.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licences.scan_licences(table(spark, data_dir, "documents"))
