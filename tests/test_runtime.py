from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from tests.support.folders import get_data_dir
from tillhouse import runtime
from tillhouse.sources.files import Location


def test_scratch_tables_are_written_to_shared_dir(spark, tmp_path, monkeypatch):
    original_get = type(spark.conf).get
    overrides = {runtime.SHARED_DIR_CONFIG_KEY: str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda conf, key, *args: overrides.get(key) or original_get(conf, key, *args),
    )
    files = runtime.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scoped_scratch_space_is_cleaned_up_and_preserves_checkpoint_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    unscoped_dir = Location(spark, runtime.create_scratch_dir(spark, "lasting"))
    with runtime.own_scratch_space():
        scoped_dir = Location(spark, runtime.create_scratch_dir(spark, "passing"))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_dir_config(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.SHARED_DIR_CONFIG_KEY):
        runtime.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=context), "numbers"
        )


def test_missing_test_data_fails_with_setup_hint(monkeypatch):
    monkeypatch.delenv("TEST_DATA_DIR", raising=False)
    with pytest.raises(pytest.fail.Exception, match="Set TEST_DATA_DIR"):
        get_data_dir("sf0.01")


def test_only_small_results_are_collected(spark):
    assert runtime.collect_if_small(spark.range(3), 3).num_rows == 3
    assert runtime.collect_if_small(spark.range(4), 3) is None


def test_session_settings_are_restored_after_exception(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyError), runtime.session_settings(spark, {key: "77"}):
        raise KeyError
    assert spark.conf.get(key) == original_value


def test_session_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with ExitStack() as first_context:
        first_context.enter_context(runtime.session_settings(spark, {key: "77"}))
        with runtime.session_settings(spark, {key: "77"}):
            first_context.close()
            assert spark.conf.get(key) == "77"
    assert spark.conf.get(key) == original_value


def test_concurrent_steps_complete_even_if_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
