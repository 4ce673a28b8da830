"""The shared work area: never a machine-local folder on a cluster."""

import pytest

from usagelens.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf, registered=None):
        self.master = master
        self._conf = _Conf(conf)
        self.registered = registered

    def getCheckpointDir(self):
        return self.registered

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self.registered = path + "/run-1"


class _Session:
    """A stand-in exposing only what checkpoint_root reads."""

    def __init__(self, master, conf=None, registered=None, runtime=None):
        self.sparkContext = _Context(master, conf or {}, registered)
        self.conf = _Conf(runtime or {})


def test_registered_folder_wins():
    assert checkpoint_root(_Session("yarn", registered="hdfs://nn/ckpt/abc")) == "hdfs://nn/ckpt/abc"


def test_configured_folder_is_registered():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs://nn/ckpt"})
    assert checkpoint_root(s) == "hdfs://nn/ckpt/run-1"
    assert s.sparkContext.registered == "hdfs://nn/ckpt/run-1"


def test_cluster_without_shared_folder_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn"))


def test_local_mode_gets_a_fresh_folder():
    s = _Session("local[2]")
    root = checkpoint_root(s)
    assert root.endswith("/run-1") and "usagelens-" in root
