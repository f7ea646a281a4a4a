"""Where operators put tables that they write on the way to their result."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from croplens.config import warehouse_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the session's shared checkpoint folder.

    ``spark.checkpoint.dir`` names it on a cluster; where it is unset, as in a
    local session, the folder lies in the session's warehouse, which a cluster must share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or warehouse_root(spark)
    return f"{root.rstrip('/')}/croplens-{purpose}-{uuid.uuid4().hex}"


# For rows of megabytes: Parquet's writer looks at its size after every row, not after 100, and
# holds little, as does whoever reads a whole group of rows.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(16 << 20)}


def written(df: DataFrame, purpose: str, compression: str = "zstd", options: Mapping[str, str] | None = None) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back, which cuts its lineage."""
    folder = new_folder(df.sparkSession, purpose)
    df.write.options(**(options or {})).parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
