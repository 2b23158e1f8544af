"""Numbering within groups over range partitions."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from cinelake.operators.ranges import numbered_in_order


def test_numbers_follow_the_order_in_large_and_small_groups(spark):
    # One group holds half of all rows, another has no name.
    rows = [(random.Random(i).choice(["big", "big", "a", None]), float(i % 9), f"t{i}") for i in range(2000)]
    groups = defaultdict(list)
    for group, score, title in rows:
        groups[group].append((-score, title))
    expected = {(g, title): n for g, held in groups.items() for n, (_, title) in enumerate(sorted(held), 1)}
    table = spark.createDataFrame(rows, "g string, score double, title string").repartition(4)
    numbered = numbered_in_order(table, ["g"], [F.desc("score"), "title"], "n")
    assert numbered.columns == ["g", "score", "title", "n"]
    assert {(r["g"], r["title"]): r["n"] for r in numbered.collect()} == expected
    assert numbered_in_order(table.limit(0), ["g"], ["title"], "n").collect() == []
