"""Where tables go on a cluster whose session names no warehouse folder."""

import os

import pytest

from croplens.config import checkpoint_root, warehouse_root
from croplens.sources.sinks import write_table


@pytest.fixture(params=["yarn", "local-cluster[2,1,1024]"])
def cluster(request, spark, monkeypatch):
    """The session as a cluster without ``spark.sql.warehouse.dir`` shows it."""
    get, unset = type(spark.conf).get, f"file:{os.getcwd()}/spark-warehouse"
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, *default: (
        unset if key == "spark.sql.warehouse.dir" else get(conf, key, *default)))
    monkeypatch.setattr(spark.sparkContext, "master", request.param)
    return spark


def test_tables_go_below_the_shared_checkpoint_folder(cluster):
    assert warehouse_root(cluster) == f"{checkpoint_root(cluster)}/warehouse"
    rows = write_table(cluster.range(3), "shared_folder_test", "numbers")
    assert rows.count() == cluster.table("shared_folder_test.numbers").count() == 3
    assert all(f"{checkpoint_root(cluster)}/warehouse/" in name for name in rows.inputFiles())


def test_the_unset_folder_is_known_after_a_change_of_directory(cluster, monkeypatch, tmp_path):
    monkeypatch.chdir(tmp_path)
    assert warehouse_root(cluster) == f"{checkpoint_root(cluster)}/warehouse"


def test_no_shared_folder_is_an_error(cluster, monkeypatch):
    monkeypatch.setattr("croplens.config.checkpoint_root", _unset)
    with pytest.raises(RuntimeError, match="made up"):
        warehouse_root(cluster)


def _unset(spark):
    raise RuntimeError("made up for the test: no folder is shared")
