"""The command line runs a job and writes its result."""

from __future__ import annotations

import tempfile

from cinelake.__main__ import main


def test_run_job_to_parquet(spark, data_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/most_reviewed"
    main(["run", "most_reviewed", f"{data_root}/sf0.001", out])
    written = spark.read.parquet(out)
    assert written.columns == ["title", "review_count"]
    assert 0 < written.count() <= 10
