"""Questions about customers: who stays, what would please them, what to offer next."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.materialize import checkpointed, stored
from cinelake.operators.ranges import numbered_in_order
from cinelake.plans.gold import RATINGS_CTE_SQL
from cinelake.plans.reports import NETFLIX, WELL_RATED
from cinelake.session import scratch_path

LOG = logging.getLogger(__name__)

#: Leading titles that the choice of a catalogue keeps at hand at first, and how many of them
#: are counted again at a time.
CANDIDATES = 1000
RECOUNTED = 50
#: Much-rated titles that customers are grouped by when titles are recommended.
SEED_TITLES = 64
#: Average customers that each such group is mixed with, so that small groups follow the
#: taste of all.
PRIOR_CUSTOMERS = 500


def customer_retention(ratings: DataFrame) -> DataFrame:
    """Per source and month of first rating: customers who rate in each later month.

    A customer's months are gathered in one aggregation. Their number is bounded by the
    calendar, so a customer with very many ratings stays a small row.
    """
    month = F.trunc("date", "month")
    customers = (
        ratings.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("source", "customer_id")
        .agg(F.min(month).alias("cohort"), F.collect_set(month).alias("months"))
    )
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = (
        customers.select("source", "cohort", F.explode("months").alias("month"))
        .groupBy("source", "cohort", later.cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    # Every customer of a cohort rates in its own month.
    size = F.max("customer_count").over(Window.partitionBy("source", "cohort"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", F.col("customer_count") / F.col("cohort_size")
    )


def launch_catalog(ratings: DataFrame, picks: int = 20) -> DataFrame:
    """Titles that together please the most customers, each chosen for those it adds.

    A title pleases a customer who rated it 4 or 5. What a title adds only falls with every
    pick, so its last count is an upper bound. Only titles at the head of the list are counted
    again, until the first one's count is up to date; their rows lie together in the table.
    """
    spark, path = ratings.sparkSession, scratch_path(ratings.sparkSession, "pleased")
    ratings.where(
        F.col("ranking").isin(*WELL_RATED) & F.col("title").isNotNull() & F.col("customer_id").isNotNull()
    ).select("customer_id", "title").distinct().hint("rebalance", "title").sortWithinPartitions("title").write.parquet(path)
    pleased = spark.read.schema("customer_id string, title string").parquet(path)
    everyone = pleased.select(F.count_distinct("customer_id")).first()[0]
    counts = checkpointed(pleased.groupBy("title").agg(F.count(F.lit(1)).alias("most")))
    chosen: list[tuple] = []
    most: dict[str, int] = {}  # what each of the leading titles can add at most
    others, reached = everyone, 0  # the same for all titles not in `most`
    while len(chosen) < picks:
        fresh: set[str] = set()
        while True:
            order = sorted(most, key=lambda title: (-most[title], title))
            if others and (not order or most[order[0]] <= others):
                size = max(CANDIDATES, 2 * len(most))
                left = counts.where(~F.col("title").isin([row[1] for row in chosen])).orderBy(F.desc("most"), "title")
                rows = left.limit(size + 1).collect()
                others = rows[size]["most"] if len(rows) > size else 0
                most = {row["title"]: row["most"] for row in rows[:size]} | most
            elif not order or order[0] in fresh or not most[order[0]]:
                break
            else:
                stale = [title for title in order if title not in fresh][:RECOUNTED]
                most |= dict.fromkeys(stale, 0) | _added(pleased, stale, [row[1] for row in chosen])
                fresh.update(stale)
        if not order or not most[order[0]]:
            break
        added = most.pop(order[0])
        reached += added
        chosen.append((len(chosen) + 1, order[0], added, reached, reached / everyone))
    return spark.createDataFrame(
        chosen, "rank int, title string, new_customers long, reached_customers long, reached_share double"
    )


def _added(pleased: DataFrame, titles: list[str], chosen: list[str]) -> dict[str, int]:
    """How many customers each of ``titles`` pleases whom none of ``chosen`` does."""
    served = pleased.where(F.col("title").isin(chosen)).select("customer_id").distinct()
    new = pleased.where(F.col("title").isin(titles)).join(served, "customer_id", "left_anti")
    return dict(new.groupBy("title").count().collect())


def before_latest_day(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Subscription ratings before each customer's latest day, and those of that day.

    The latter are stored, as they are few and several lists are compared with them.
    """
    rows = ratings.where(
        (F.col("source") == NETFLIX)
        & F.col("customer_id").isNotNull() & F.col("title").isNotNull() & F.col("date").isNotNull()
    ).select("customer_id", "title", "date", "ranking")
    rows = stored(rows, "dated")
    latest = rows.groupBy("customer_id").agg(F.max("date").alias("latest"))
    dated = rows.join(latest, "customer_id")
    kept = ["customer_id", "title", "ranking"]
    return dated.where("date < latest").select(kept), stored(dated.where("date = latest").select(kept), "latest-day")


def _first_unseen(places: Column, count: int) -> Column:
    """The first ``count`` places of a list that aren't among the ``places`` of seen titles.

    A customer who has seen n titles finds them among the first n + ``count``.
    """
    return F.slice(F.array_except(F.sequence(F.lit(1), F.size(places) + count), places), 1, count)


def recommend_from(training: DataFrame, count: int = 10, seeds: int = SEED_TITLES,
                   prior: int = PRIOR_CUSTOMERS) -> tuple[DataFrame, DataFrame]:
    """``count`` unseen titles for each customer, and the same by plain popularity.

    Customers are grouped by the much-rated title that they liked best. Each group ranks all
    titles by how many of its customers rated them, mixed with the share among ``prior``
    average customers. Customers who rated none of the much-rated titles get the popular ones:
    ranked among themselves, these very titles would come last.
    """
    seen = stored(
        training.groupBy("customer_id", "title").agg(F.max("ranking").alias("liking"), F.count(F.lit(1)).alias("n")), "seen"
    )
    titles = checkpointed(seen.groupBy("title").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("raters")))
    # At most ``seeds`` rows.
    top = [row["title"] for row in titles.orderBy(F.desc("n"), "title").limit(seeds).collect()]
    # Groups go by the place of their title in ``top``. Then comes the list of all titles by
    # popularity.
    popular = len(top)
    numbers = seen.sparkSession.createDataFrame(list(enumerate(top)), "seed int, title string")
    # Of equally liked titles the most rated one has the largest group to learn from. One number
    # stands for both, as pairs would have to be sorted.
    own = F.col("seed") - F.coalesce("liking", F.lit(0)).cast("long") * (popular + 1)
    customers = checkpointed(
        seen.join(F.broadcast(numbers), "title", "left").groupBy("customer_id")
        .agg(F.coalesce(F.pmod(F.min(own), F.lit(popular + 1)), F.lit(popular)).cast("int").alias("seed"))
    )
    everyone = max(customers.count(), 1)
    grouped = seen.select("customer_id", "title").join(customers, "customer_id")
    held = grouped.where(F.col("seed") < popular).groupBy("seed", "title").agg(F.count(F.lit(1)).alias("held"))
    # A bounded number of rows for a title.
    every = titles.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(popular))))
    score = F.coalesce("held", F.lit(0)) + F.lit(prior / everyone) * F.col("raters")
    scored = every.join(held, ["seed", "title"], "left").withColumn(
        "score", F.when(F.col("seed") == popular, F.col("n").cast("double")).otherwise(score)
    )
    ranked = checkpointed(
        numbered_in_order(scored, ["seed"], [F.desc("score"), "title"], "place")
        .select("seed", "title", F.col("place").cast("int").alias("place"))
    )
    # A title's places in all lists, in the order of the lists' numbers.
    places = ranked.groupBy("title").agg(F.array_sort(F.collect_list(F.struct("seed", "place")))["place"].alias("places"))
    # A customer's row holds a number for each title seen, so it is bounded by the catalogue.
    offers = checkpointed(
        grouped.join(places, "title").groupBy("customer_id", "seed").agg(
            _first_unseen(F.collect_list(F.get("places", F.col("seed"))), count).alias("own"),
            _first_unseen(F.collect_list(F.get("places", F.lit(popular))), count).alias("popular"),
        )
    )

    def titles_at(seed: Column, chosen: str) -> DataFrame:
        offered = offers.select("customer_id", seed.alias("seed"), F.posexplode(chosen).alias("rank", "place"))
        return offered.join(ranked, ["seed", "place"]).select("customer_id", (F.col("rank") + 1).alias("rank"), "title")

    return titles_at(F.col("seed"), "own"), titles_at(F.lit(popular), "popular")


def hits(recommended: DataFrame, held_out: DataFrame) -> int:
    """Recommended titles that the customer rated on their latest day."""
    return recommended.join(held_out.select("customer_id", "title"), ["customer_id", "title"], "left_semi").count()


def recommend_titles(ratings: DataFrame, count: int = 10) -> DataFrame:
    """``count`` unseen titles for every subscription customer, best first.

    It learns from the ratings before each customer's latest day. How often that day's
    titles were recommended is logged beside the figure for plain popularity, with a warning
    if it is lower by more than chance.
    """
    training, held_out = before_latest_day(ratings)
    recommended, popular = recommend_from(training, count)
    recommended = checkpointed(recommended)
    found, baseline = hits(recommended, held_out), hits(popular, held_out)
    level = logging.WARNING if found < baseline - 3 * math.sqrt(baseline) else logging.INFO
    LOG.log(level, "recommended titles rated later: %d, by popularity alone: %d", found, baseline)
    return recommended


# Reference SQL: customers of each first month by months since.
CUSTOMER_RETENTION_SQL = RATINGS_CTE_SQL + """
, active AS (
  SELECT DISTINCT source, customer_id, CAST(date_trunc('month', date) AS DATE) AS month
  FROM ratings WHERE customer_id IS NOT NULL AND date IS NOT NULL
),
begun AS (SELECT source, customer_id, MIN(month) AS cohort FROM active GROUP BY ALL),
sizes AS (SELECT source, cohort, COUNT(*) AS cohort_size FROM begun GROUP BY ALL)
SELECT source, cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       COUNT(*) AS customer_count, cohort_size, COUNT(*) / cohort_size AS retention
FROM active JOIN begun USING (source, customer_id) JOIN sizes USING (source, cohort)
GROUP BY source, cohort, month, cohort_size
"""
