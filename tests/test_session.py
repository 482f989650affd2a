"""Stores live below the checkpoint folder the session names."""

from __future__ import annotations

from tablewright.session import DEFAULT_CONF, checkpoint_root, new_store


def test_stores_are_fresh_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_store(spark, "t"), new_store(spark, "t")
    assert first.startswith(root + "/tablewright/t-") and second.startswith(root + "/tablewright/t-")
    assert first != second


def test_session_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
