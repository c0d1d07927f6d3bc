import threading
from types import SimpleNamespace

import pytest

from ghg_ledger.execution import (
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
    repartition_if_small,
)


def mock_session_without_shared_folder(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context), checkpoint_dirs


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path = new_scratch_path(spark, "a")
    second_path = new_scratch_path(spark, "a")
    assert first_path != second_path
    assert first_path.startswith(get_shared_dir(spark))


def test_shared_dir_defaults_to_temp_dir_in_local_mode():
    session, checkpoint_dirs = mock_session_without_shared_folder("local[2]")
    assert [get_shared_dir(session)] == checkpoint_dirs


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, 1, parallelism + 1)
    assert repartition_if_small(df) is df
    assert repartition_if_small(df.coalesce(1)).rdd.getNumPartitions() == parallelism


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise KeyError("first")

    with pytest.raises(KeyError):
        run_concurrently(spark, fail, lambda: results.append(failure_event.wait(10)))
    assert results == [True]
