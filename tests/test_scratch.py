"""Tests for scratch table locations and session helpers."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from touchline.filesystem import FileSystem
from touchline.scratch import ScratchSpace, new_scratch_path
from touchline.session import apply_default_conf, run_concurrently


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark, "test") as scratch:
        file = Path(urlparse(scratch.keep(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_remove_rejects_paths_not_owned_by_job(spark, tmp_path):
    with pytest.raises(PermissionError):
        FileSystem(spark, str(tmp_path)).remove(str(tmp_path))
    assert tmp_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_default_conf_preserves_user_settings(spark, configure):
    configure("spark.sql.files.openCostInBytes", "9m")
    apply_default_conf(spark)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "9m"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
