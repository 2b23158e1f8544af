"""How the market looked at the end of every month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.plans.gold import RATINGS_CTE_SQL
from cinelake.plans.reports import AMAZON, MEAN_UNITS, NETFLIX, mean_units


def market_history(ratings: DataFrame) -> DataFrame:
    """Catalogue sizes, overlap and rating gap over all ratings dated up to each month's end.

    One row per month with ratings. Each title adds to a month only what it changes there: that
    it appears on a platform, that both have it now, and by how much its mean moves. These
    changes are exact, so their running sums equal the reports over all ratings so far, and
    ratings are read once however many months there are. The null title is one title of the
    retailer in ``percent_available_on_netflix`` and of both in ``difference``, but isn't counted.
    """
    of = {"a": F.col("source") == AMAZON, "n": F.col("source") == NETFLIX}
    monthly = ratings.where(F.col("date").isNotNull()).groupBy("title", F.trunc("date", "month").alias("month")).agg(
        *(F.count_if(is_source).alias(f"rows_{s}") for s, is_source in of.items()),
        *(F.count(F.when(is_source, F.col("ranking"))).alias(f"rated_{s}") for s, is_source in of.items()),
        *(F.coalesce(F.sum(F.when(is_source, F.col("ranking"))), F.lit(0)).alias(f"sum_{s}") for s, is_source in of.items()),
    )
    past = Window.partitionBy("title").orderBy("month")
    so_far = monthly.select("title", "month", *(
        F.sum(f"{kind}_{s}").over(past).alias(f"{kind}_{s}") for kind in ("rows", "rated", "sum") for s in of
    ))
    named = F.col("title").isNotNull()
    has_a, has_n = F.col("rows_a") > 0, F.col("rows_n") > 0
    zero = F.lit(0).cast("decimal(38,0)")
    standing: dict[str, Column] = {
        "amazon_titles": (has_a & named).cast("long"),
        "netflix_titles": (has_n & named).cast("long"),
        "shared_titles": (has_a & has_n & named).cast("long"),
        "amazon_any": has_a.cast("long"),
    }
    for s in of:
        rated = F.col(f"rated_{s}") > 0
        standing[f"titles_{s}"] = rated.cast("long")
        standing[f"units_{s}"] = F.when(rated, mean_units(F.col(f"sum_{s}"), F.col(f"rated_{s}"))).otherwise(zero)
    now = so_far.select("title", "month", *(c.alias(name) for name, c in standing.items()))
    changes = now.select("month", *(
        (F.col(name) - F.coalesce(F.lag(name).over(past), F.lit(0))).alias(name) for name in standing
    ))
    months = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per calendar month from here on.
    totals = changes.groupBy("month").agg(*(F.sum(name).alias(name) for name in standing)).select(
        "month", *(F.sum(name).over(months).alias(name) for name in standing)
    )
    mean = {
        s: F.when(F.col(f"titles_{s}") > 0, F.col(f"units_{s}").cast("double") / F.lit(float(MEAN_UNITS)) / F.col(f"titles_{s}"))
        for s in of
    }
    share = F.when(F.col("amazon_any") > 0, F.lit(100.0) * F.col("shared_titles") / F.col("amazon_any"))
    return totals.select(
        "month", "amazon_titles", "netflix_titles", "shared_titles",
        share.alias("percent_available_on_netflix"), F.abs(mean["a"] - mean["n"]).alias("difference"),
    )


# Reference SQL: every figure from all ratings up to the month's end, month by month.
MARKET_HISTORY_SQL = RATINGS_CTE_SQL + """
, dated AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM ratings WHERE date IS NOT NULL),
months AS (SELECT DISTINCT month FROM dated),
past AS (
  SELECT m.month, d.source, d.title, AVG(d.ranking) AS mean
  FROM months m JOIN dated d ON d.month <= m.month GROUP BY ALL
),
both_sides AS (
  SELECT month, title, bool_or(source = 'amazon') AS a, bool_or(source = 'netflix') AS n FROM past GROUP BY ALL
),
counts AS (
  SELECT month, COUNT(title) FILTER (WHERE a) AS amazon_titles, COUNT(title) FILTER (WHERE n) AS netflix_titles,
         COUNT(title) FILTER (WHERE a AND n) AS shared_titles, COUNT(*) FILTER (WHERE a) AS amazon_any
  FROM both_sides GROUP BY month
),
means AS (
  SELECT month, AVG(mean) FILTER (WHERE source = 'amazon') AS a, AVG(mean) FILTER (WHERE source = 'netflix') AS n
  FROM past GROUP BY month
)
SELECT month, amazon_titles, netflix_titles, shared_titles,
       100.0::DOUBLE * shared_titles / NULLIF(amazon_any, 0) AS percent_available_on_netflix, ABS(a - n) AS difference
FROM counts JOIN means USING (month)
"""
