"""Link movie ids of both platforms that denote the same title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import identity_name
from cinelake.operators.components import connected_components


def title_identity_clusters(ratings: DataFrame) -> DataFrame:
    """Clusters of (source, movie id) nodes sharing a folded title, transitively.

    A node's names are its non-null titles in NFC, trimmed, with white space runs
    collapsed, lower-cased and one trailing edition group such as ' (DVD)' removed.
    ``cluster`` is the smallest member written ``source:movie_id``.
    """
    with_node = ratings.where(F.col("movie_id").isNotNull()).withColumn(
        "node", F.concat_ws(":", "source", "movie_id")
    )
    nodes = with_node.select("node", "source", "movie_id").distinct()
    # Distinct (node, title) pairs first: the folding runs once per pair, not per rating.
    names = (
        with_node.where(F.col("title").isNotNull())
        .select("node", "title")
        .distinct()
        .select("node", identity_name(F.col("title")).alias("name"))
    )
    components = connected_components(nodes.select("node"), names, item="node", key="name")
    return nodes.join(components, "node").select(
        "source", "movie_id", F.col("component").alias("cluster"), F.col("size").alias("cluster_size")
    )
