"""Where jobs write: warehouse tables, published files and streaming checkpoints.

All locations come from the Spark session so that a cluster's shared
filesystem settings are honoured:

* tables go under ``spark.sql.warehouse.dir`` (one ``<schema>.db`` folder per
  schema, as Spark lays out managed tables), or on a cluster that leaves it
  unset under ``spark.checkpoint.dir``;
* streaming checkpoints and lineage cuts go under ``spark.checkpoint.dir``;
* published CSV goes under ``croplens.publish.dir`` when set, else under the
  warehouse folder.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

PUBLISH_DIR_CONF = "croplens.publish.dir"


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of warehouse tables, from ``spark.sql.warehouse.dir``.

    Where that is unset Spark names a folder of the directory in which the driver
    started, which executors may not see. Tables then go below the shared checkpoint
    folder, unless the session has no executors besides the driver.
    """
    root = _strip_slash(spark.conf.get("spark.sql.warehouse.dir"))
    default = f"{spark._jvm.java.lang.System.getProperty('user.dir')}/spark-warehouse"
    alone = re.match(r"local(\[|$)", spark.sparkContext.master)
    if re.sub("^file:(//)?", "", root) == default and not alone:
        return f"{checkpoint_root(spark)}/warehouse"
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    Raises when it is unset: a machine-local fallback would lose streaming
    progress as soon as the driver moves to another host.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return _strip_slash(value)


def publish_root(spark: SparkSession) -> str:
    """Base folder for published clean datasets."""
    value = spark.conf.get(PUBLISH_DIR_CONF, None)
    return _strip_slash(value) if value else warehouse_root(spark) + "/published"
