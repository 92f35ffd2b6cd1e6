"""The shared folder rule: local sessions may get a scratch folder, clusters
must name one."""

from __future__ import annotations

import pytest

from meterflow.session import fresh_subdir, shared_dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "spark://cluster:7077"

    def getCheckpointDir(self):
        return None


class _ClusterSession:
    conf = _Conf()
    sparkContext = _Context()


def test_cluster_session_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_ClusterSession())


def test_fresh_folders_are_below_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = fresh_subdir(spark, "x"), fresh_subdir(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)
