"""The SQL reports over registered gold tables equal the DataFrame reports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from cinelake import runs
from cinelake.plans import publish, report_sql, reports
from cinelake.schemas import RATINGS_SCHEMA
from cinelake.sources import zones
from tests.conftest import explain_text

DATAFRAME_REPORTS = {
    "catalog_size": reports.catalog_size,
    "catalog_overlap": reports.catalog_overlap,
    "rating_gap": reports.rating_gap,
    "top_release_year": reports.top_release_year,
    "missing_from_amazon": reports.missing_from_amazon,
    "missing_from_netflix": reports.missing_from_netflix,
    "most_reviewed": reports.most_reviewed,
    "top_customers": reports.top_customers,
    "latest_count_amazon": lambda r: reports.latest_day_title_count(r, reports.AMAZON),
    "latest_best_amazon": lambda r: reports.latest_day_best_titles(r, reports.AMAZON),
    "latest_count_netflix": lambda r: reports.latest_day_title_count(r, reports.NETFLIX),
    "latest_best_netflix": lambda r: reports.latest_day_best_titles(r, reports.NETFLIX),
}


@pytest.fixture(scope="module")
def gold(spark, data_root):
    root = tempfile.mkdtemp(prefix="lake-")
    odd = os.path.join(data_root, "odd")
    source = odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.01")
    publish.publish_gold_tables(runs.ratings(spark, source), root)
    publish.register_gold_tables(spark, "report_sql_test", root, f"{root}/_databases/report_sql_test")
    return zones.load_table(spark, root, "gold", "ratings")


def test_latest_day_reports_skip_other_days(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    rows = [("1", "1", 5, dt.date(2005, 1, day), "Alpha", 2001, "netflix") for day in (1, 2, 2)]
    publish.publish_gold_tables(spark.createDataFrame(rows, RATINGS_SCHEMA), root)
    best = runs.latest_best_netflix(spark, root)
    assert "EqualTo(date,2005-01-02)" in explain_text(best)
    assert [tuple(r)[:3] for r in best.collect()] == [("Alpha", 10, 2)]
    assert runs.latest_count_netflix(spark, root).first()[0] == 1
    assert runs.latest_count_amazon(spark, root).first()[0] == 0
    assert runs.latest_best_amazon(spark, root).count() == 0


def _rows(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", sorted(report_sql.REPORT_SQL))
def test_sql_report_matches(spark, gold, name):
    by_sql = report_sql.run_report(spark, "report_sql_test", name)
    by_frame = DATAFRAME_REPORTS[name](gold)
    assert by_sql.columns == by_frame.columns
    assert _rows(by_sql) == _rows(by_frame)
