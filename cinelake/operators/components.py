"""Connected components of graphs given as links, found by contracting stars.

Each round gives every node's larger neighbours to its smallest one, then every node's
smaller neighbours likewise. Chains shrink to stars around their smallest node in a
number of rounds that grows with the logarithm of their length. Links are checkpointed to
the shared checkpoint folder each round, so lineage stays short and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import checkpoint_root


def component_labels(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, label)`` for every node of ``links`` that is linked to another node.

    ``label`` is the smallest node of its component; that node itself has no row.
    """
    checkpoint_root(links.sparkSession)
    stars = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col("high") != F.col("low"))
        .distinct()
        .checkpoint()
    )
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("least"))
        grown = (
            both.where(F.col("low") > F.col("high"))
            .join(smallest, "high")
            .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
            .distinct()
        )
        centre = grown.groupBy("high").agg(F.min("low").alias("least"))
        stars = (
            grown.join(centre, "high")
            .select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), "least")
            .withColumnRenamed("least", "low")
            .distinct()
            .checkpoint()
        )
        before, state = state, _state(stars)
        if before == state:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("label"))


def _state(stars: DataFrame) -> tuple:
    """A digest of the set of links; rounds end when it no longer changes."""
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(items: DataFrame, links: DataFrame, item: str = "item", key: str = "key") -> DataFrame:
    """``(item, component, size)`` for every item of ``items``.

    Two items are in one component when a chain of shared keys connects them. ``items``
    has one row per item (column ``item``, a string); ``links`` has ``(item, key)`` rows.
    ``component`` is the smallest item of the component in binary string order and
    ``size`` its number of items. Items without links form components of their own.
    """
    held = links.select(F.col(item).alias("item"), F.col(key).alias("key"))
    first = held.groupBy("key").agg(F.min("item").alias("first"))
    labels = component_labels(held.join(first, "key"), "item", "first")
    known = items.select(F.col(item).alias("item")).distinct()
    labelled = known.join(labels, F.col("item") == F.col("node"), "left").select(
        "item", F.coalesce("label", "item").alias("label")
    )
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "label").select(F.col("item").alias(item), F.col("label").alias("component"), "size")
