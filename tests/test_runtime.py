"""Tests for shared scratch directories and concurrent actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from epimart.runtime import run_concurrently, scratch_folder, get_shared_dir


def create_spark_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_folders_are_unique_and_under_configured_dir():
    spark = create_spark_session("yarn", "hdfs:///shared/")
    first, second = (scratch_folder(spark, "staging") for _ in range(2))
    assert first.startswith("hdfs:///shared/staging_")
    assert first != second


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_spark_session("yarn"))


def test_local_mode_falls_back_to_temp_dir():
    spark = create_spark_session("local[2]")
    shared_dir = get_shared_dir(spark)
    assert Path(shared_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
