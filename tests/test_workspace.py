from pathlib import Path
from types import SimpleNamespace

import pytest

from tripyard.errors import SettingsError
from tripyard.workspace import materialize, shared_folder, temporary_workspace


def get_input_folder(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_temporary_workspace_removes_only_its_own_files(spark):
    existing_dir = get_input_folder(materialize(spark.range(3)))
    with temporary_workspace(spark):
        temp_dir = get_input_folder(materialize(spark.range(3)))
        assert temp_dir.exists() and temp_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert existing_dir.exists() and not temp_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
