"""The shared checkpoint folder comes from the session; a local one is made only in local mode."""

from __future__ import annotations

import pytest

from shoplens.session import checkpoint_dir, scratch_dir


class Context:
    def __init__(self, master, current=None):
        self.master, self.current, self.set_to = master, current, None

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.set_to = path
        self.current = path


class Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class Session:
    def __init__(self, master, current=None, conf=None):
        self.sparkContext = Context(master, current)
        self.conf = Conf(conf or {})


def test_existing_checkpoint_folder_wins():
    s = Session("yarn", current="hdfs://nn/ckpt", conf={"spark.checkpoint.dir": "hdfs://nn/other"})
    assert checkpoint_dir(s) == "hdfs://nn/ckpt" and s.sparkContext.set_to is None


def test_session_setting_is_used_when_no_folder_is_set():
    s = Session("yarn", conf={"spark.checkpoint.dir": "s3a://bucket/ckpt"})
    assert checkpoint_dir(s) == "s3a://bucket/ckpt" and s.sparkContext.set_to == "s3a://bucket/ckpt"


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_dir(Session("yarn"))


def test_local_mode_gets_a_fresh_local_folder_and_runs_get_unique_scratch():
    s = Session("local[2]")
    path = checkpoint_dir(s)
    assert path and s.sparkContext.set_to == path
    assert scratch_dir(s, "x") != scratch_dir(s, "x")
