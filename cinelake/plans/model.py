"""Rating prediction: a shrunken bias model against a per-title mean baseline.

Per source, ratings of the last ``holdout_days`` days are the test set and earlier
ratings train. The baseline predicts the title's training mean (else the source
mean). The model predicts ``mu + b_title + b_customer``, clipped to 1..5, where
each bias is a mean residual shrunk towards zero by a pseudo-count, so titles and
customers with few ratings stay near the mean. The pseudo-counts are chosen per
source on training rows only: the last ``holdout_days`` days of the training
period validate models fitted on the days before. A title pseudo-count of zero
without customer bias reproduces the baseline, so the choice can fall back to it.

Every statistic is a grouped aggregation joined back by key; all candidate
pseudo-counts are evaluated together in one pass, and only the per-source
validation errors (a few numbers) reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.session import scratch_path

TITLE_SHRINKS = (0.0, 5.0, 25.0)
CUSTOMER_SHRINKS = (None, 5.0, 25.0, 100.0)


def split_by_recency(ratings: DataFrame, holdout_days: int = 90, flag: str = "is_test") -> DataFrame:
    """Rows with ``flag``: dated within the source's last ``holdout_days`` days."""
    latest = ratings.groupBy("source").agg(F.max("date").alias("_latest"))
    # One row per source; ratings carry two sources by construction.
    return ratings.join(F.broadcast(latest), "source").withColumn(
        flag, F.col("date") >= F.date_sub("_latest", holdout_days - 1)
    ).drop("_latest")


def _eligible(ratings: DataFrame) -> DataFrame:
    return ratings.where(
        F.col("customer_id").isNotNull() & F.col("title").isNotNull() & F.col("date").isNotNull()
        & F.col("ranking").between(1, 5)
    ).select("source", "title", "customer_id", "date", F.col("ranking").cast("double").alias("r"))


def _fit(train: DataFrame, title_shrinks: Sequence[float]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Source means, per-title biases and per-customer residual sums for each title shrink."""
    # One row per source; ratings carry two sources by construction.
    mu = train.groupBy("source").agg(F.avg("r").alias("mu"))
    with_mu = train.join(F.broadcast(mu), "source")
    titles = with_mu.groupBy("source", "title").agg(
        F.avg("r").alias("title_mean"),
        *[(F.sum(F.col("r") - F.col("mu")) / (F.count(F.lit(1)) + F.lit(t))).alias(f"bt{i}")
          for i, t in enumerate(title_shrinks)],
    )
    customers = with_mu.join(titles, ["source", "title"]).groupBy("source", "customer_id").agg(
        F.count(F.lit(1)).alias("n_customer"),
        *[F.sum(F.col("r") - F.col("mu") - F.col(f"bt{i}")).alias(f"res{i}") for i in range(len(title_shrinks))],
    )
    return mu, titles, customers


def _score(rows: DataFrame, fit: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    mu, titles, customers = fit
    return (
        rows.join(F.broadcast(mu), "source", "left")
        .join(titles, ["source", "title"], "left")
        .join(customers, ["source", "customer_id"], "left")
    )


def _baseline() -> Column:
    return F.coalesce(F.col("title_mean"), F.col("mu"))


def _prediction(i: int, customer_shrink: float | None) -> Column:
    if TITLE_SHRINKS[i] == 0 and customer_shrink is None:
        # The same number as mu plus the bias, without its rounding.
        return _baseline()
    bias = F.coalesce(F.col(f"bt{i}"), F.lit(0.0))
    if customer_shrink is not None:
        bias = bias + F.coalesce(F.col(f"res{i}") / (F.col("n_customer") + F.lit(customer_shrink)), F.lit(0.0))
    return F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("mu") + bias))


def _rmse(pred: Column) -> Column:
    return F.sqrt(F.avg(F.pow(pred - F.col("r"), 2)))


def choose_shrinkage(train: DataFrame, holdout_days: int) -> dict[str, tuple[int, float | None]]:
    """Per source, the (title shrink index, customer shrink) with the lowest error on
    the last ``holdout_days`` days of ``train`` when fitted on the days before."""
    split = split_by_recency(train, holdout_days, "is_valid")
    fit = _fit(split.where(~F.col("is_valid")), TITLE_SHRINKS)
    scored = _score(split.where(F.col("is_valid")), fit)
    grid = [(i, c) for i in range(len(TITLE_SHRINKS)) for c in CUSTOMER_SHRINKS]
    errors = scored.groupBy("source").agg(
        *[_rmse(_prediction(i, c)).alias(f"e{k}") for k, (i, c) in enumerate(grid)]
    ).collect()
    chosen = {}
    for row in errors:
        scores = [(row[f"e{k}"], k) for k in range(len(grid)) if row[f"e{k}"] is not None]
        chosen[row["source"]] = grid[min(scores)[1]] if scores else (0, None)
    return chosen


def rating_model_rmse(ratings: DataFrame, holdout_days: int = 90) -> DataFrame:
    """Per source: test rows, baseline RMSE and bias-model RMSE on the later ratings."""
    spark, path = ratings.sparkSession, scratch_path(ratings.sparkSession, "eligible")
    # Stored once in the shared checkpoint folder, as the latest days, the fits and the scores
    # below read these rows several times, and mostly some columns of them.
    _eligible(ratings).write.parquet(path)
    rows = split_by_recency(spark.read.parquet(path), holdout_days)
    train = rows.where(~F.col("is_test")).drop("is_test")
    test = rows.where(F.col("is_test")).drop("is_test")
    chosen = choose_shrinkage(train, holdout_days)

    scored = _score(test, _fit(train, TITLE_SHRINKS))
    model = F.lit(None).cast("double")
    for source, (i, c) in chosen.items():
        model = F.when(F.col("source") == source, _prediction(i, c)).otherwise(model)
    # Sources without validation rows fall back to the baseline.
    model = F.coalesce(model, _baseline())
    return scored.groupBy("source").agg(
        F.count(F.lit(1)).alias("test_rows"),
        _rmse(_baseline()).alias("baseline_rmse"),
        _rmse(model).alias("model_rmse"),
    )
