"""Publishing clean datasets as CSV and loading them back into typed staging tables.

Loading maps each CSV line onto the staging schema by position. Lines that do
not fit (wrong field count, a numeric field that does not convert) are kept
in a reject table with their file and text; the header line of each file is
rejected that way too, since its numeric columns hold names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from croplens.plans.cleaning import clean_cereal
from croplens.sources.csv import parse_lines_by_position, read_csv_by_name
from croplens.sources.sinks import create_schemas, write_table
from croplens.plans.warehouse import STAGING_SCHEMA, WAREHOUSE_CTES_SQL, Staging

_S, _D, _L = StringType(), DecimalType(24, 6), LongType()

# Column layout of the four staging tables, in load order.
STAGING_SCHEMAS: dict[str, StructType] = {
    "cereal_data": StructType([StructField(n, t) for n, t in [
        ("country_id", _S), ("country", _S), ("element_code", _S), ("element", _S), ("item_id", _S),
        ("item", _S), ("year", _S), ("unit", _S), ("value", _D)]]),
    "greenhouse_gas": StructType([StructField(n, t) for n, t in [
        ("country", _S), ("sector", _S), ("gas", _S), ("unit", _S), ("year", _S), ("measure_value", _D)]]),
    "climate_indicator": StructType([StructField(n, t) for n, t in [
        ("year", _S), ("country", _S), ("location", _S), ("measure_value", _D), ("measure_name", _S),
        ("unit", _S)]]),
    "world_cities": StructType([StructField(n, t) for n, t in [
        ("country", _S), ("number_of_cities", _L), ("total_population", _L)]]),
}
REJECT_TABLE = "load_rejects"


# Headers of exported crop statistics that the staging table needs, in snake case.
EXPORTED_CROP_COLUMNS = ("area_code_(fao)", "area", "element_code", "element", "item_code_(fao)", "item", "year", "unit", "value")


def clean_cereal_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``cereal_data`` rows straight from the CSV files that the statistics agency exports, one per record."""
    return clean_cereal(read_csv_by_name(spark, paths, EXPORTED_CROP_COLUMNS))


def staging_builders(st: Staging) -> dict[str, Callable[[], DataFrame]]:
    """The four clean datasets by published name, each built on demand."""
    return {
        "cereal_data": lambda: st.cereal_data,
        "greenhouse_gas": lambda: st.greenhouse_gas,
        "climate_indicator": lambda: st.climate_indicator,
        "world_cities": lambda: st.world_cities,
    }


def load_staging(spark: SparkSession, base_uri: str) -> DataFrame:
    """Load ``<base_uri>/clean/<dataset>/`` CSV folders into ``clean_data`` tables, replacing them.

    Returns ``(table_name, rows_loaded, rows_rejected_data)`` per table, where
    rejected data lines exclude header lines; all rejected lines are kept in
    ``clean_data.load_rejects``.
    """
    create_schemas(spark, [STAGING_SCHEMA])
    rejects: list[DataFrame] = []
    loaded: dict[str, DataFrame] = {}
    base = base_uri.rstrip("/")
    for name, schema in STAGING_SCHEMAS.items():
        lines = (spark.read.text(f"{base}/clean/{name}")
                 .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")))
        parsed = parse_lines_by_position(lines, schema)
        header = ",".join(schema.fieldNames())
        loaded[name] = write_table(parsed.where("__ok").select(*schema.fieldNames()), STAGING_SCHEMA, name)
        rejects.append(parsed.where(~F.col("__ok")).select(
            F.lit(f"{STAGING_SCHEMA}.{name}").alias("table_name"), "file_path", "line",
            (F.col("line") == header).alias("is_header")))
    all_rejects = rejects[0]
    for r in rejects[1:]:
        all_rejects = all_rejects.union(r)
    written_rejects = write_table(all_rejects, STAGING_SCHEMA, REJECT_TABLE)
    rejected = (written_rejects.where(~F.col("is_header")).groupBy("table_name")
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows_rejected_data")))
    counts = None
    for name, df in loaded.items():
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded")).select(
            F.lit(f"{STAGING_SCHEMA}.{name}").alias("table_name"), "rows_loaded")
        counts = c if counts is None else counts.union(c)
    return counts.join(rejected, "table_name", "left").select(
        "table_name", "rows_loaded", F.coalesce("rows_rejected_data", F.lit(0)).cast("bigint").alias("rows_rejected_data"))


LOAD_STAGING_TABLES_SQL = f"WITH {WAREHOUSE_CTES_SQL} " + " UNION ALL ".join(
    f"SELECT 'clean_data.{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, "
    f"CAST(0 AS BIGINT) AS rows_rejected_data FROM {n}" for n in STAGING_SCHEMAS)
