from pathlib import Path
from types import SimpleNamespace

import pytest

from farebox import session


def session_without_shared_folder(master: str):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default)
    )


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first, second = (session.new_scratch_dir(spark, "test") for _ in range(2))
    assert first != second
    assert Path(first).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "k8s://https://cluster"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(session_without_shared_folder(master))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(session.get_shared_dir(session_without_shared_folder("local[2]"))).parent
        == tmp_path
    )


def test_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": 3, "farebox.test": True}
    with pytest.raises(ZeroDivisionError), session.settings(spark, overrides):
        assert session.get_shuffle_partitions(spark) == 3
        raise ZeroDivisionError
    assert (
        session.get_shuffle_partitions(spark),
        spark.conf.get("farebox.test", None),
    ) == (8, None)
