"""The shared scratch folder of a session."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from eventloom.session import checkpoint_dir, materialize


def fake_session(master: str, setting: str | None):
    folders = []
    context = SimpleNamespace(master=master, setCheckpointDir=folders.append,
                              getCheckpointDir=lambda: folders[-1] if folders else None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: setting))


def test_scratch_folder_of_a_local_session(spark):
    assert checkpoint_dir(spark)
    assert materialize(spark.range(5), "numbers").count() == 5


def test_setting_wins_and_cluster_needs_it():
    assert checkpoint_dir(fake_session("spark://host:7077", "s3://bucket/scratch")) == "s3://bucket/scratch"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(fake_session("spark://host:7077", None))
    local = fake_session("local[2]", None)
    assert checkpoint_dir(local) == checkpoint_dir(local)
