"""The distributed forward fill equals a sequential fill for any split of the rows."""

from __future__ import annotations

import os
import random
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.operators import fill
from cinelake.operators.fill import fill_down, fill_sorted
from cinelake.plans import refine
from tests.conftest import explain_text, line_table


def sequential_fill(groups):
    out = {}
    for group, values in groups.items():
        last = None
        for i, v in enumerate(values):
            if v is not None:
                last = v
            out[(group, i)] = last
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    groups=st.dictionaries(
        st.sampled_from(["a", "", None]),
        st.lists(st.one_of(st.none(), st.text(alphabet="xyz", min_size=1, max_size=2)), max_size=40),
        max_size=3,
    ),
    chunk_rows=st.integers(min_value=1, max_value=16),
)
def test_fill_matches_sequential(spark, groups, chunk_rows):
    rows = [(g, i, v) for g, values in groups.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, i long, v string")
    filled = fill_down(df, "v", by=["g"], order="i", output="f", chunk_rows=chunk_rows)
    got = {(r["g"], r["i"]): r["f"] for r in filled.collect()}
    assert got == sequential_fill(groups)


def test_sorted_fill_carries_one_row_per_task(spark, monkeypatch):
    # A third of all rows belong to one group; the others are many short groups, null among them.
    random.seed(5)
    rows = [
        (random.choice([7, 7, *range(20), None]), i, random.choice([None, None, None, float(i)])) for i in range(3000)
    ]
    groups = {}
    for g, i, v in rows:
        groups.setdefault(g, []).append((i, v))
    expected = {}
    for held in groups.values():
        filled = sequential_fill({0: [v for _, v in held]})
        expected |= {i: filled[0, n] for n, (i, _) in enumerate(held)}
    carried = []
    task_carry = fill._task_carry
    monkeypatch.setattr(fill, "_task_carry", lambda *args: carried.append(task_carry(*args)) or carried[-1])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "g long, i long, v double").repartition(5)
        got = {r["i"]: r["f"] for r in fill_sorted(df, "v", ["g"], "i", "f").collect()}
        assert got == expected
        assert 4 < carried[0].count() <= 8
        whole = {r["i"]: r["f"] for r in fill_sorted(df, "v", [], "i", "f").collect()}
        assert whole == {i: v for (_, i), v in sequential_fill({0: [v for _, _, v in rows]}).items()}
        assert fill_sorted(df.limit(0), "v", ["g"], "i", "f").collect() == []
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_header_never_crosses_files(spark):
    lines = line_table(spark, {"a.txt": ["1:", "5,3,2005-01-01"], "b.txt": ["6,4,2005-01-02", "2:"]})
    got = {(r["file"], r["line_no"]): r["header"] for r in refine.fill_block_headers(lines).collect()}
    assert got == {("a.txt", 1): "1:", ("a.txt", 2): "1:", ("b.txt", 1): None, ("b.txt", 2): "2:"}


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        for line in lines:
            out.write(line + "\n")


def test_fill_plan_has_no_single_partition_exchange(spark):
    lines = line_table(spark, {"a.txt": ["1:", "5,3,2005-01-01"]})
    plan = explain_text(refine.parse_block_ratings(lines))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(file" in plan


def test_fill_matches_single_window_on_many_chunks(spark):
    # 2,000 chunks in 20 carry groups: both carry levels are exercised.
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    # One large file and one small one; values appear at a sparse, skewed pattern.
    rows = spark.range(1, 200_001).select(
        F.lit("big.txt").alias("g"),
        F.col("id").alias("i"),
        F.when((F.col("id") % 997 == 0) | (F.col("id") < 3), F.col("id").cast("string")).alias("v"),
    ).unionByName(
        spark.range(1, 50).select(
            F.lit("small.txt").alias("g"), F.col("id").alias("i"), F.lit(None).cast("string").alias("v")
        )
    )
    filled = fill_down(rows, "v", by=["g"], order="i", output="f", chunk_rows=100)
    whole = rows.withColumn(
        "f", F.last("v", ignorenulls=True).over(
            Window.partitionBy("g").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
        )
    )
    diff = filled.select("g", "i", "f").exceptAll(whole.select("g", "i", "f"))
    assert diff.count() == 0
    assert filled.count() == whole.count()
