"""Raw input tables.

The raw exports arrive as Parquet tables, one per input, under one source
folder: ``<source_dir>/<name>.parquet``. Reading through ``spark.read.parquet``
lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CITY_ROSTER = "city_roster"
CROP_RECORDS = "crop_records"
EMISSION_HISTORY = "emission_history"
CLIMATE_FILE_LINES = "climate_file_lines"
WB_SERIES_WIDE = "wb_series_wide"
CO2_ANNUAL = "co2_annual"
GRID_LINES = "grid_lines"
STATION_LINES = "station_lines"
CELL_COUNTRIES = "cell_countries"
INDICATOR_META = "indicator_meta"


def table_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))
