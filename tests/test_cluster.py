"""Test scratch directories, size-checked broadcasts and parallel actions."""

import tempfile
import time
from types import SimpleNamespace

import pytest

from flagfall import cluster


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = cluster.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_unconfigured_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert cluster.new_scratch_dir(
        make_unconfigured_session("local[2]"), "anything"
    ).startswith(tempfile.gettempdir())
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.new_scratch_dir(make_unconfigured_session("yarn"), "anything")


def test_only_small_dataframes_are_broadcast(spark):
    small_df = spark.range(100)
    large_df = spark.range(10**9)
    assert cluster.broadcast_if_small(small_df) is not small_df
    assert cluster.broadcast_if_small(large_df) is large_df


def test_run_in_parallel_preserves_result_order(spark):
    assert cluster.run_in_parallel(
        spark, [spark.range(n).count for n in range(12)]
    ) == list(range(12))


def test_run_in_parallel_waits_for_running_actions_on_failure(spark):
    finished = []

    def slow_action():
        time.sleep(0.3)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        cluster.run_in_parallel(spark, [lambda: 1 / 0, slow_action])
    assert finished
