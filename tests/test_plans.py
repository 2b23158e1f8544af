"""Plan shape: reports stay inside the JVM and scans read only needed columns."""

from __future__ import annotations

import tempfile

from cinelake import runs
from tests.conftest import explain_text


def test_reports_run_without_python_evaluation(spark, data_root):
    for job in (runs.most_reviewed, runs.top_customers, runs.latest_count_netflix, runs.catalog_overlap):
        plan = explain_text(job(spark, f"{data_root}/sf0.001"))
        assert "EvalPython" not in plan


def test_review_scan_reads_only_used_columns(spark, data_root):
    plan = explain_text(runs.amazon_reviews(spark, f"{data_root}/sf0.001"))
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line and "marketplace" in line)
    assert "review_body" not in schema_line and "review_headline" not in schema_line


def test_top_k_limits_before_the_shuffle(spark, data_root):
    plan = explain_text(runs.top_customers(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_summary_does_not_expand_rows(spark, data_root):
    for job in (runs.title_rating_summary, runs.monthly_rating_trend, runs.cross_platform_customers,
                runs.block_file_summary, runs.latest_day_per_source):
        assert "Expand" not in explain_text(job(spark, f"{data_root}/sf0.001"))
