"""Session helpers: shared checkpoint folder and fresh scratch paths."""

from __future__ import annotations

from cinelake.session import RECOMMENDED_CONF, checkpoint_root, configure, scratch_path


def test_checkpoint_root_is_reused(spark):
    first = checkpoint_root(spark)
    assert first and checkpoint_root(spark) == first


def test_scratch_paths_are_fresh_and_shared(spark):
    a, b = scratch_path(spark, "lake"), scratch_path(spark, "lake")
    assert a != b
    assert a.startswith(checkpoint_root(spark).rstrip("/"))


def test_configure_sets_recommended_settings(spark):
    configure(spark)
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value
