"""Tests for session settings and scratch directories."""

from types import SimpleNamespace

import pytest

from daytally.errors import InvalidArgumentError
from daytally.folders import Folder, new_scratch_dir
from daytally.operators.staging import stage, staging_scope
from daytally.session import read_settings, source_bytes, using_settings
from tests.support import local_path


def test_key_value_pairs_override_dictionary_settings():
    assert read_settings("{'a': 1, 'b': '2'}", ["b=x=y"]) == {"a": "1", "b": "x=y"}


@pytest.mark.parametrize("dictionary", ["{'a': ", "[1, 2]", "print('never run')"])
def test_malformed_settings_are_skipped_with_warning(dictionary, caplog):
    assert read_settings(dictionary, ["no separator", "a=1"]) == {"a": "1"}
    assert [record.levelname for record in caplog.records] == ["WARNING", "WARNING"]


def test_scoped_settings_are_reverted_after_exception(spark):
    with pytest.raises(KeyError), using_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "job.own": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("job.own", None) is None


def test_stage_writes_to_checkpoint_dir(spark):
    files = stage(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_staging_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(5))
    with staging_scope():
        scoped_files = stage(outer_df).inputFiles()
    assert outer_df.count() == 5 and not any(
        local_path(file).exists() for file in scoped_files
    )


def test_source_bytes_sums_input_file_sizes_regardless_of_transformations(spark):
    df = stage(spark.range(1000))
    size_bytes = sum(local_path(file).stat().st_size for file in df.inputFiles())
    assert (
        source_bytes(df.filter("id = 1")) == size_bytes
        and source_bytes(df.join(df, "id")) == 2 * size_bytes
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InvalidArgumentError, match="spark.checkpoint.dir"):
        new_scratch_dir(cluster_session, "stage")


def test_record_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path) / "records"
    folder.add_record("a.json", {"name": "café"})
    with pytest.raises(FileExistsError):
        folder.add_record("a.json", {})
    assert folder.names() == ["a.json"]
    assert folder.read_record("a.json") == {"name": "café"}
