"""All twelve reports in one table, answered from published ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns of the reports that say what a row is about; all others are figures.
PLATFORM = ("platform", "source")
SUBJECT = ("title", "customer_id", "year")


def as_figures(report: DataFrame, name: str) -> DataFrame:
    """A report as ``(report, platform, subject, metric, value)``, one row per figure.

    Rows of a report without figures, a plain list of titles, give one row each with the
    metric ``title`` and no value.
    """
    def about(names: tuple[str, ...]):
        found = [F.col(c).cast("string") for c in names if c in report.columns]
        return found[0] if found else F.lit(None).cast("string")

    figures = [c for c in report.columns if c not in PLATFORM + SUBJECT]
    pairs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in figures]
    pairs = pairs or [F.struct(F.lit("title").alias("metric"), F.lit(None).cast("double").alias("value"))]
    return report.select(
        F.lit(name).alias("report"), about(PLATFORM).alias("platform"), about(SUBJECT).alias("subject"),
        F.inline(F.array(*pairs)),
    )


def market_report(reports: dict[str, DataFrame]) -> DataFrame:
    """The figures of all ``reports``, given by name."""
    return reduce(DataFrame.unionByName, [as_figures(report, name) for name, report in reports.items()])
