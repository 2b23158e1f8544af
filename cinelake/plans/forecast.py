"""How often subscription titles will be rated in the coming months."""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.materialize import checkpointed
from cinelake.plans.reports import NETFLIX

LOG = logging.getLogger(__name__)
#: Months that are forecast.
AHEAD = 3
#: What a month counts in a title's share, relative to the month after it.
DECAYS = (0.5, 0.7, 0.85, 0.93, 0.97, 1.0)
#: How much of the platform's growth goes on.
GROWTHS = (0.0, 0.5, 1.0)
#: Earlier quarters that the choice among these is tried on.
TRIALS = 3
#: Months that the platform's level and growth are taken from, and as many before them.
LEVEL = 6


def _month(date: Column) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def platform_totals(totals: dict[int, int], start: int, growth: float) -> list[float]:
    """Expected ratings of all titles in each month from ``start`` on, from the months before."""
    level, before = (sum(totals.get(start - back - i, 0) for i in range(1, LEVEL + 1)) / LEVEL for back in (0, LEVEL))
    pace = (level / before) ** (1 / LEVEL) if level and before else 1.0
    centre = start - (LEVEL + 1) / 2
    return [level * min(max(pace, 0.5), 2.0) ** (growth * (start + ahead - centre)) for ahead in range(AHEAD)]


def _titles(counts: DataFrame, start: int) -> DataFrame:
    """Titles rated before month ``start``: a weighted count per decay, the last three months'
    rows and the actual rows of each month from ``start`` on."""
    month, n = F.col("month"), F.col("n")
    past = month < start
    return counts.where(month < start + AHEAD).groupBy("title").agg(
        *(F.sum(F.when(past, n * F.pow(F.lit(decay), start - 1 - month)).otherwise(0.0)).alias(f"share_{i}")
          for i, decay in enumerate(DECAYS)),
        F.sum(F.when(past & (month >= start - 3), n).otherwise(0)).alias("recent"),
        *(F.sum(F.when(month == start + ahead, n).otherwise(0)).alias(f"actual_{ahead}") for ahead in range(AHEAD)),
        F.max(past).alias("known"),
    ).where("known")


def _forecasts(titles: DataFrame, totals: dict[int, int], start: int) -> dict[tuple[int, float], list[Column]]:
    """For each decay and growth, a title's forecast for each month."""
    sums = titles.agg(*(F.sum(f"share_{i}") for i in range(len(DECAYS)))).first()
    return {
        (i, growth): [F.col(f"share_{i}") * F.lit(total / (sums[i] or 1.0)) for total in platform_totals(totals, start, growth)]
        for i in range(len(DECAYS)) for growth in GROWTHS
    }


def _error(forecast: list[Column]) -> Column:
    return F.coalesce(F.sum(sum(F.abs(f - F.col(f"actual_{ahead}")) for ahead, f in enumerate(forecast))), F.lit(0.0))


def forecast_title_demand(ratings: DataFrame, first: dt.date = dt.date(2005, 10, 1)) -> DataFrame:
    """Expected ratings of every subscription title in the three months from ``first`` on.

    A title gets its share of what the platform as a whole can expect. How fast old months lose
    weight in the share, and how much of the platform's growth goes on, is chosen by how well
    earlier quarters would have been forecast. Only ratings dated before ``first`` are learnt from.

    The sum of the forecasts' errors is logged beside that of repeating the last three months'
    mean, with a warning if it is larger by more than chance. It says something once the
    forecast months have passed.
    """
    start = first.year * 12 + first.month - 1
    counts = checkpointed(
        ratings.where((F.col("source") == NETFLIX) & F.col("title").isNotNull() & F.col("date").isNotNull())
        .groupBy("title", _month(F.col("date")).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per calendar month.
    totals = dict(counts.where(F.col("month") < start).groupBy("month").agg(F.sum("n")).collect())
    errors = dict.fromkeys([(i, growth) for i in range(len(DECAYS)) for growth in GROWTHS], 0.0)
    for trial in range(1, TRIALS + 1):
        then = start - AHEAD * trial
        titles = _titles(counts, then)
        tried = _forecasts(titles, totals, then)
        for way, error in zip(tried, titles.agg(*map(_error, tried.values())).first(), strict=True):
            errors[way] += error
    titles = checkpointed(_titles(counts, start))
    chosen = _forecasts(titles, totals, start)[min(errors, key=errors.get)]
    ours, repeated = titles.agg(_error(chosen), _error([F.col("recent") / 3] * AHEAD)).first()
    level = logging.WARNING if ours > repeated + 3 * math.sqrt(repeated) else logging.INFO
    LOG.log(level, "errors of the demand forecast: %.1f, of the last three months' mean: %.1f", ours, repeated)
    months = [dt.date((start + ahead) // 12, (start + ahead) % 12 + 1, 1) for ahead in range(AHEAD)]
    rows = F.array(*(F.struct(F.lit(m).alias("month"), f.alias("forecast")) for m, f in zip(months, chosen, strict=True)))
    return titles.select("title", F.inline(rows))
