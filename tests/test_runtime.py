"""Tests for scratch paths on shared storage and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from lanewatch.runtime import (
    CHECKPOINT_SETTING,
    cached,
    run_concurrently,
    new_scratch_path,
)


def make_fake_session(master, conf):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = make_fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(spark).startswith("hdfs:///shared/lanewatch-")
    assert new_scratch_path(spark) != new_scratch_path(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_fake_session(master, {}))


def test_failed_action_raises_after_others_finish_and_cache_is_released(spark):
    counts = []
    with pytest.raises(ZeroDivisionError), cached(spark.range(5)) as df:
        run_concurrently(spark, lambda: 1 / 0, lambda: counts.append(df.count()))
    assert counts == [5]
    assert not df.is_cached
