"""Title scores that don't depend on how generous a title's raters and its platform are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.materialize import checkpointed, persisted

#: How strongly effects are drawn to zero, in ratings.
PENALTY = 5.0
#: Largest error of a score.
TOLERANCE = 1e-5
#: Up to so many titles, every task gets the number of each (16 bytes).
SENT_TITLES = 2_000_000
#: Rating counts that a task holds, on average.
TASK_CELLS = 1_000_000


def fair_title_scores(ratings: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """Every title's number of ratings, their mean and its fair ``score``.

    A ranking is taken as its platform's mean plus an effect of the title and one of the
    customer; ``score`` is the mean of all rankings plus the title's effect. The effects minimise
    the squared error plus ``penalty`` (above 0) times their own squares. Ratings without a title,
    a customer or a ranking from 1 to 5 are left out, and repeated ones count each time.

    Customers' effects follow from the titles', which leaves one equation per title. They are
    solved by conjugate gradients: each step joins the rating counts with one number per title
    and sums twice. The counts lie together by customer all along, so that a step moves sums per
    title, and the counts only if there are more than ``SENT_TITLES`` titles. ``penalty`` bounds the equations from below, so what is left of them also
    bounds the error, and steps end once no score can be off by more than ``tolerance``.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    spark = ratings.sparkSession
    rows = ratings.where(
        F.col("title").isNotNull() & F.col("customer_id").isNotNull() & F.col("ranking").between(1, 5)
    )
    cells = checkpointed(rows.groupBy("title", "customer_id", "source").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ranking").alias("total")
    ))
    means = cells.groupBy("source").agg((F.sum("total") / F.sum("n")).alias("mean"))  # one row per platform
    above = cells.join(F.broadcast(means), "source").groupBy("title", "customer_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("above")
    )
    # Numbers instead of texts, as every step shuffles them.
    place = F.monotonically_increasing_id()
    titles = checkpointed(above.groupBy("title").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("above").alias("above")
    ).withColumn("t", place))
    customers = checkpointed(above.groupBy("customer_id").agg(
        (F.sum("above") / (F.sum("n") + penalty)).alias("effect"), (F.sum("n") + penalty).alias("weight")
    ).withColumn("c", place))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cells.count() // TASK_CELLS + 1)
    cells = persisted(
        above.join(titles.select("title", "t"), "title").join(customers.select("customer_id", "c", "weight"), "customer_id")
        .select("t", "c", "n", "weight").repartition(tasks, "c")
    )
    sent = F.broadcast if titles.count() <= SENT_TITLES else lambda numbers: numbers

    def through_customers(effects: DataFrame) -> DataFrame:
        """Per title, the sum over its ratings of the customers' ``effect``."""
        return cells.join(effects, "c").groupBy("t").agg(F.sum(F.col("n") * F.col("effect")).alias("through"))

    state = titles.select("t", (F.col("n") + penalty).alias("weight"), "above").join(
        through_customers(customers.select("c", "effect")), "t"
    ).select("t", "weight", F.lit(0.0).alias("x"), (F.col("above") - F.col("through")).alias("left"))
    state = checkpointed(state.withColumn("way", F.col("left") / F.col("weight")))
    size = F.sum(F.col("left") ** 2 / F.col("weight")).alias("size")
    error = (F.sqrt(F.sum(F.col("left") ** 2)) / penalty).alias("error")
    now = state.agg(size, error).first()
    while now["error"] is not None and now["error"] > tolerance:
        effects = cells.join(sent(state.select("t", "way")), "t").groupBy("c").agg(
            (F.sum(F.col("n") * F.col("way")) / F.first("weight")).alias("effect")
        )
        pushed = checkpointed(state.join(through_customers(effects), "t").withColumn(
            "push", F.col("weight") * F.col("way") - F.col("through")
        ).drop("through"))
        step = now["size"] / pushed.agg(F.sum(F.col("way") * F.col("push"))).first()[0]
        moved = pushed.withColumn("x", F.col("x") + step * F.col("way")).withColumn("left", F.col("left") - step * F.col("push"))
        before, now = now, moved.agg(size, error).first()
        turn = now["size"] / before["size"]
        state = moved.select("t", "weight", "x", "left", (F.col("left") / F.col("weight") + turn * F.col("way")).alias("way"))
    cells.unpersist()
    overall = titles.agg(F.sum("total") / F.sum("n")).first()[0]
    return titles.join(state.select("t", "x"), "t").select(
        "title", F.col("n").alias("rating_count"), (F.col("total") / F.col("n")).alias("mean_ranking"),
        (F.lit(overall) + F.col("x")).alias("score"),
    )
