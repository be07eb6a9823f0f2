from types import SimpleNamespace

import pytest

from tillstream.session import scoped_settings
from tillstream.sources.files import Location
from tillstream.workspace import SHARED_DIR_CONF_KEY, materialize, shared_root


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_directory_is_required_outside_local_mode():
    assert (
        shared_root(make_fake_session("yarn", {SHARED_DIR_CONF_KEY: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    assert shared_root(make_fake_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF_KEY):
        shared_root(make_fake_session("yarn", {}))


def test_materialize_writes_to_shared_directory(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        Location(spark, shared_root(spark)).uri_path() in path
        for path in df.inputFiles()
    )


def test_make_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path).make_temporary_folder()


def test_scoped_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), scoped_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.test.flag": 1}
    ):
        raise KeyError
    assert spark.conf.getAll == original_conf
