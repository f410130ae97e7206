"""Where intermediate data goes."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from shoplytics.session import checkpoint_root


def _session(**settings: str):
    known = {name.replace("_", "."): value for name, value in settings.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: known.get(name, default)))


def test_a_cluster_needs_a_shared_folder():
    warehouse = {"spark_sql_warehouse_dir": "file:/opt/warehouse"}
    assert checkpoint_root(_session(spark_master="local[4]", **warehouse)) == "file:/opt/warehouse/_checkpoints"
    assert checkpoint_root(_session(spark_master="yarn", spark_sql_warehouse_dir="hdfs:///w/")) == "hdfs:///w/_checkpoints"
    assert checkpoint_root(_session(spark_master="yarn", spark_checkpoint_dir="hdfs:///c/", **warehouse)) == "hdfs:///c"
    with pytest.raises(RuntimeError):
        checkpoint_root(_session(spark_master="yarn", **warehouse))
