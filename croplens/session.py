"""A Spark session configured for the croplens jobs.

Settings are defaults only: anything the cluster or caller already set wins.
Adaptive execution re-plans joins from runtime sizes, coalesces small shuffle
partitions and splits skewed ones (one station or country can hold a large
share of the rows); the advisory partition size keeps shuffle partitions
small enough to avoid spilling.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "croplens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the croplens defaults applied where unset."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    cluster = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if key not in (conf or {}) and not cluster.contains(key):
            spark.conf.set(key, value)
    return spark
