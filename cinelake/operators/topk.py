"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order``, numbered 1..k.

    ``order`` must be a total order (end it with the group's key) so that ties are
    resolved the same way on every run. Spark plans this as a partial
    ``WindowGroupLimit`` before the shuffle, so each task ships at most k rows per
    group however large the group is.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
