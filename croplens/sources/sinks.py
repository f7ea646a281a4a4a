"""Sinks: CSV files, warehouse tables, views and JDBC.

Every write of a warehouse table goes to a new folder,
``<warehouse>/<schema>.db/<table>/<run>``; afterwards the catalog entry points at
it. Jobs that write the same table at once, or read it meanwhile, therefore never
touch each other's files. Earlier runs' folders stay until they are removed by hand.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from croplens.config import warehouse_root

_LOG = logging.getLogger(__name__)
# Replacing a catalog entry takes two statements.
_CATALOG = threading.Lock()


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headed CSV that reads back exactly.

    Fields holding a separator, quote or line break are double-quoted with
    quotes doubled; leading and trailing spaces are kept (Spark trims them by
    default); NULL is an empty field and the empty string is ``""``.
    """
    (df.write.mode(mode)
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def create_schemas(spark: SparkSession, schemas: Sequence[str]) -> None:
    """Create catalog schemas, with their folders in the warehouse, if they do not exist yet."""
    for s in schemas:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{s}` LOCATION '{warehouse_root(spark)}/{s}.db'")


def table_location(spark: SparkSession, schema: str, table: str, root: str | None = None) -> str:
    """Folder of a warehouse table."""
    return f"{root or warehouse_root(spark)}/{schema}.db/{table}"


def write_table(df: DataFrame, schema: str, table: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None, root: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet table ``schema.table`` and return the rows as read back.

    ``mode='overwrite'`` makes the new rows the table's contents; the returned
    frame reads this run's files, whatever other jobs write. ``'append'`` adds
    rows to the existing table by column position and returns the whole table.
    Reading back cuts the lineage: later steps start from the files.
    """
    spark = df.sparkSession
    if mode == "append" and spark.catalog.tableExists(f"`{schema}`.`{table}`"):
        df.write.insertInto(f"`{schema}`.`{table}`")
        return spark.table(f"`{schema}`.`{table}`")
    path = f"{table_location(spark, schema, table, root)}/{uuid.uuid4().hex}"
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    register_table(spark, schema, table, path, partitioned=bool(partition_by))
    return spark.read.schema(df.schema).parquet(path)


def register_table(spark: SparkSession, schema: str, table: str, path: str, partitioned: bool = False,
                   columns: StructType | None = None) -> None:
    """Point catalog entry ``schema.table`` at the Parquet folder ``path``.

    For a folder written with ``partitionBy`` the partitions are discovered
    from the folder layout and registered. ``columns`` is needed where the
    folder may hold no file yet.
    """
    listed = f"({', '.join(f'`{c.name}` {c.dataType.simpleString()}' for c in columns)})" if columns else ""
    name = f"`{schema}`.`{table}`"
    with _CATALOG:
        create_schemas(spark, [schema])
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} {listed} USING parquet LOCATION '{path}'")
        if partitioned:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def folder_names(spark: SparkSession, path: str) -> set[str]:
    """Names of what lies in a folder of any Hadoop file system; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return {status.getPath().getName() for status in files.listStatus(folder)} if files.exists(folder) else set()


def create_view(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Create or replace a session view, optionally renaming columns by position."""
    view = df.toDF(*columns) if columns else df
    view.createOrReplaceTempView(name)
    return view


STATUS_SCHEMA = StructType([
    StructField("dataset", StringType()),
    StructField("path", StringType()),
    StructField("rows", LongType()),
    StructField("status", StringType()),
])


@dataclass(frozen=True)
class PublishResult:
    dataset: str
    path: str
    rows: int | None
    status: str


def publish_datasets(spark: SparkSession, datasets: Mapping[str, Callable[[], DataFrame]],
                     base_uri: str) -> DataFrame:
    """Write each dataset as headed CSV under ``<base_uri>/clean/<name>/``.

    Each write replaces earlier output. A failure (a bad input, an unreachable
    destination) is recorded as ``failed`` and the remaining datasets are
    still written. ``rows`` is counted from the files just written, so it
    reports what landed rather than what was planned. Works with any Hadoop
    filesystem URI the cluster is configured for.
    """
    results: list[PublishResult] = []
    base = base_uri.rstrip("/")
    for name, build in datasets.items():
        path = f"{base}/clean/{name}"
        try:
            df = build()
            write_csv(df, path)
            back = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
                    .option("multiLine", True).schema(df.schema).csv(path))
            results.append(PublishResult(name, path, back.count(), "ok"))
        except Exception:
            _LOG.exception("publishing %s to %s failed", name, path)
            results.append(PublishResult(name, path, None, "failed"))
    return spark.createDataFrame([(r.dataset, r.path, r.rows, r.status) for r in results], STATUS_SCHEMA)


def append_to_jdbc(spark: SparkSession, folder: str, schema: StructType, url: str, table: str,
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """Append every data row of the headed CSV files in ``folder`` to a JDBC table.

    Rows are written in parallel by the executors (one connection per
    partition) in ``append`` mode, so what the table held before is kept.
    Returns ``(file_path, rows_loaded)`` per file holding data rows, counted
    from the same files (which the job does not change).
    """
    rows = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .schema(schema).csv(folder))
    rows.write.mode("append").jdbc(url, table, properties=dict(properties or {}))
    return (rows.groupBy(F.col("_metadata.file_path").alias("file_path"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded")))
