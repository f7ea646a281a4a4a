"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

Every job reads the raw Parquet tables it needs from ``source_dir``
(``<source_dir>/<table>.parquet``) and returns a DataFrame. Jobs whose purpose
is to land data (staging tables, the warehouse, archives, published files,
streams) write it first and return what was written, read back from storage.
Output locations come from the session: tables under
``spark.sql.warehouse.dir``, streaming checkpoints under
``spark.checkpoint.dir`` (see :mod:`croplens.config`).
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplens.config import checkpoint_root, publish_root, warehouse_root
from croplens.plans import catalog_views, cleaning, crop_panels, effects, precipitation, quality, rainfall_places, reports, warehouse
from croplens.plans.loading import load_staging, staging_builders
from croplens.sources import tables as T
from croplens.sources.sinks import create_view, folder_names, publish_datasets, register_table, write_table
from croplens.streaming import stations as streams

QUALITY_SCHEMA = "quality"
LANDING_SCHEMA = "landing"


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return T.read_raw(spark, source_dir, name)


def _staging(spark: SparkSession, source_dir: str) -> warehouse.Staging:
    return warehouse.stage(
        _read(spark, source_dir, T.CITY_ROSTER), _read(spark, source_dir, T.CROP_RECORDS),
        _read(spark, source_dir, T.EMISSION_HISTORY), _read(spark, source_dir, T.CLIMATE_FILE_LINES))


def _warehouse(spark: SparkSession, source_dir: str) -> warehouse.Warehouse:
    """The warehouse derived from the raw tables without writing it; each job reads them as they are."""
    return warehouse.assemble(_staging(spark, source_dir))


def _source_key(source_dir: str) -> str:
    return hashlib.md5(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


# ---------------------------------------------------------------------------
# Staging tables
# ---------------------------------------------------------------------------

def clean_country_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """City count and total population of the four focus countries -> ``clean_data.world_cities``."""
    df = cleaning.clean_country_info(_read(spark, source_dir, T.CITY_ROSTER))
    return write_table(df, warehouse.STAGING_SCHEMA, "world_cities")


def clean_cereal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long crop statistics, normalized -> ``clean_data.cereal_data``."""
    df = cleaning.clean_cereal(_read(spark, source_dir, T.CROP_RECORDS))
    return write_table(df, warehouse.STAGING_SCHEMA, "cereal_data")


def clean_greenhouse_gas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide greenhouse-gas export unpivoted -> ``clean_data.greenhouse_gas``."""
    df = cleaning.clean_greenhouse_gas(_read(spark, source_dir, T.EMISSION_HISTORY))
    return write_table(df, warehouse.STAGING_SCHEMA, "greenhouse_gas")


def clean_climate_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every annual climate file parsed into long rows -> ``clean_data.climate_indicator``."""
    df = cleaning.clean_climate_indicator(_read(spark, source_dir, T.CLIMATE_FILE_LINES))
    return write_table(df, warehouse.STAGING_SCHEMA, "climate_indicator")


def publish_clean_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four clean datasets as headed CSV under the publish folder, replacing earlier ones; one status row each."""
    return publish_datasets(spark, staging_builders(_staging(spark, source_dir)), publish_root(spark))


def load_staging_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the clean datasets, then load the CSV files by position into typed staging tables.

    The files get a folder of their own, so that a run never loads what another one publishes.
    """
    base = f"{publish_root(spark)}/loads/{uuid.uuid4().hex}"
    status = publish_datasets(spark, staging_builders(_staging(spark, source_dir)), base)
    failed = [r["dataset"] for r in status.where(F.col("status") != "ok").select("dataset").collect()]
    if failed:
        raise RuntimeError(f"publishing failed for {failed}")
    return load_staging(spark, base)


# ---------------------------------------------------------------------------
# Warehouse
# ---------------------------------------------------------------------------

def build_star_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all 14 warehouse tables from the raw inputs and register the views; report row counts."""
    return _build(spark, source_dir)[1]


def _build(spark: SparkSession, source_dir: str) -> tuple[warehouse.Warehouse, DataFrame]:
    wh, report = warehouse.build_star_warehouse(
        spark, _read(spark, source_dir, T.CITY_ROSTER), _read(spark, source_dir, T.CROP_RECORDS),
        _read(spark, source_dir, T.EMISSION_HISTORY), _read(spark, source_dir, T.CLIMATE_FILE_LINES))
    register_views(wh)
    return wh, report


def register_views(wh: warehouse.Warehouse) -> None:
    """Register the analytic views as session views over the warehouse tables."""
    panel = reports.correlations(wh, sort=False)
    create_view(reports.cereal_prod_gas_unit(wh), "cereal_prod_gas_unit")
    create_view(reports.cereal_prod(wh), "cereal_prod")
    create_view(reports.gas_unit(wh), "gas_unit")
    create_view(reports.sum_cereal_gas(wh), "sum_cereal_gas")
    create_view(reports.correlations(wh), "correlations")
    for name, fn in [("barley_coefficients", reports.barley_coefficients),
                     ("maize_coefficients", reports.maize_coefficients),
                     ("wheat_coefficients", reports.wheat_coefficients),
                     ("co2_coefficients", reports.co2_coefficients),
                     ("n2o_coefficients", reports.n2o_coefficients),
                     ("ch4_coefficients", reports.ch4_coefficients),
                     ("coefficients", reports.coefficients)]:
        create_view(fn(panel), name)


def publish_report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse and its report views in the catalog; rows of each view as another session reads them."""
    _build(spark, source_dir)
    return catalog_views.publish_views(spark)


def crop_gas_coefficients_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw inputs -> staging -> warehouse -> views -> the crop-by-gas correlation matrix."""
    wh, _ = _build(spark, source_dir)
    return reports.coefficients(reports.correlations(wh, sort=False))


def dim_element(spark: SparkSession, source_dir: str) -> DataFrame:
    """Element dimension."""
    return warehouse.dim_element(_staging(spark, source_dir).cereal_data)


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country dimension."""
    st = _staging(spark, source_dir)
    return warehouse.dim_country(st.climate_indicator, st.greenhouse_gas, st.cereal_data, st.world_cities)


def dim_cereals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cereal dimension."""
    return warehouse.dim_cereals(_staging(spark, source_dir).cereal_data)


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension."""
    st = _staging(spark, source_dir)
    return warehouse.dim_time(st.climate_indicator, st.greenhouse_gas, st.cereal_data)


def int_climate_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Climate rows of the indicator dimension."""
    return warehouse.int_climate_indicator(_staging(spark, source_dir).climate_indicator)


def int_greenhouse_gas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gas rows of the indicator dimension."""
    return warehouse.int_greenhouse_gas(_staging(spark, source_dir).greenhouse_gas)


def dim_climate_gas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator dimension."""
    st = _staging(spark, source_dir)
    return warehouse.dim_climate_gas(warehouse.int_climate_indicator(st.climate_indicator),
                                     warehouse.int_greenhouse_gas(st.greenhouse_gas))


def int_fact_cereal_agg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop partial fact."""
    return _warehouse(spark, source_dir).int_fact_cereal_agg


def int_fact_climate_agg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator partial fact."""
    return _warehouse(spark, source_dir).int_fact_climate_agg


def fact_cereal_and_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combined fact."""
    return _warehouse(spark, source_dir).fact_cereal_and_climate


def fact_spot_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """All indicator values of Brazil's 2018 Buckwheat production."""
    return warehouse.fact_spot_check(_warehouse(spark, source_dir))


def key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary- and foreign-key violations of the warehouse."""
    return warehouse.key_integrity(_warehouse(spark, source_dir))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def cereal_prod_gas_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop production next to each gas value of the same country and year."""
    return reports.cereal_prod_gas_unit(_warehouse(spark, source_dir))


def cereal_prod(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly crop production per country."""
    return reports.cereal_prod(_warehouse(spark, source_dir))


def gas_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gas values per country-year with crop data."""
    return reports.gas_unit(_warehouse(spark, source_dir))


def sum_cereal_gas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly totals after the crop-by-gas pairing."""
    return reports.sum_cereal_gas(_warehouse(spark, source_dir))


def correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop-and-gas panel per year and country."""
    return reports.correlations(_warehouse(spark, source_dir))


def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.correlations(_warehouse(spark, source_dir), sort=False)


def barley_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct barley-gas correlations."""
    return reports.barley_coefficients(_panel(spark, source_dir))


def maize_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct maize-gas correlations."""
    return reports.maize_coefficients(_panel(spark, source_dir))


def wheat_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct wheat-gas correlations."""
    return reports.wheat_coefficients(_panel(spark, source_dir))


def co2_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop correlations with carbon dioxide."""
    return reports.co2_coefficients(_panel(spark, source_dir))


def n2o_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop correlations with nitrous oxide."""
    return reports.n2o_coefficients(_panel(spark, source_dir))


def ch4_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop correlations with methane."""
    return reports.ch4_coefficients(_panel(spark, source_dir))


def coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop-by-gas correlation matrix."""
    return reports.coefficients(_panel(spark, source_dir))


def cereal_gas_totals_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly totals counting each fact once."""
    return reports.cereal_gas_totals_once(_warehouse(spark, source_dir))


def gas_panel_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop-and-gas panel from the total-including-land-use sector."""
    return reports.gas_panel_by_sector(_warehouse(spark, source_dir))


def crop_climate_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop correlations with national temperature and precipitation."""
    return reports.crop_climate_coefficients(_warehouse(spark, source_dir))


def climate_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """National climate series with anomalies and a ten-year rolling mean."""
    return reports.climate_anomalies(cleaning.clean_climate_indicator(_read(spark, source_dir, T.CLIMATE_FILE_LINES)))


def crop_climate_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop production of the focus countries explained by emissions, rainfall and temperature together."""
    weather = cleaning.weather_wide(_read(spark, source_dir, T.CO2_ANNUAL), _read(spark, source_dir, T.CLIMATE_FILE_LINES))
    return effects.crop_climate_effects(cleaning.clean_cereal(_read(spark, source_dir, T.CROP_RECORDS)), weather)


def crop_yield_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Harvested area, yield and production of every crop, country and year, a missing one computed."""
    return crop_panels.crop_yield_panel(cleaning.clean_cereal(_read(spark, source_dir, T.CROP_RECORDS)))


def dry_year_crop_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop production against its trend, beside the share of each country's land that was unusually dry."""
    return crop_panels.dry_year_crop_production(
        cleaning.clean_cereal(_read(spark, source_dir, T.CROP_RECORDS)),
        precipitation.grid_cells(_read(spark, source_dir, T.GRID_LINES)), _read(spark, source_dir, T.CELL_COUNTRIES))


def crop_production_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-country production trend of each crop."""
    return reports.crop_production_trend(reports.cereal_prod(_warehouse(spark, source_dir)))


# ---------------------------------------------------------------------------
# Older wide tables
# ---------------------------------------------------------------------------

def world_bank_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cereal production series of the four focus countries, long."""
    return cleaning.world_bank_long(_read(spark, source_dir, T.WB_SERIES_WIDE))


def co2_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual CO2 per entity in the long measure layout."""
    return cleaning.co2_long(_read(spark, source_dir, T.CO2_ANNUAL))


def weather_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """CO2, temperature and precipitation per place and year."""
    return cleaning.weather_wide(_read(spark, source_dir, T.CO2_ANNUAL), _read(spark, source_dir, T.CLIMATE_FILE_LINES))


def cereal_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cereal production per country and year, wide."""
    return cleaning.cereal_wide(cleaning.world_bank_long(_read(spark, source_dir, T.WB_SERIES_WIDE)))


def rainfall_source_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rainfall of the development-indicator export against national climate precipitation."""
    export = cleaning.world_bank_long(_read(spark, source_dir, T.WB_SERIES_WIDE), countries=None,
                                      series_code=cleaning.WB_RAIN_SERIES, measure_name="rainfall_mm")
    climate = cleaning.clean_climate_indicator(_read(spark, source_dir, T.CLIMATE_FILE_LINES))
    return cleaning.rainfall_source_comparison(export, climate)


def indicator_metadata_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator metadata with snake-case names."""
    return cleaning.indicator_metadata_clean(_read(spark, source_dir, T.INDICATOR_META))


# ---------------------------------------------------------------------------
# Rainfall archives
# ---------------------------------------------------------------------------

def grid_precip_annual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual totals of every grid cell, 2010-2019."""
    return precipitation.grid_precip_annual(_read(spark, source_dir, T.GRID_LINES))


def grid_precip_monthly_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every grid line as 13 period rows."""
    return precipitation.grid_precip_monthly_long(_read(spark, source_dir, T.GRID_LINES))


def filter_grid_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual totals of two chosen grid cells."""
    return precipitation.filter_grid_points(_read(spark, source_dir, T.GRID_LINES))


def grid_overall_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid lines whose annual total disagrees with the monthly sum."""
    return quality.grid_overall_mismatch(_read(spark, source_dir, T.GRID_LINES))


def grid_yearly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-year grid cell count and annual-total statistics."""
    return precipitation.grid_yearly_summary(_read(spark, source_dir, T.GRID_LINES))


def grid_cell_climatology(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-cell history of annual grid totals."""
    return precipitation.grid_cell_climatology(_read(spark, source_dir, T.GRID_LINES))


def ingest_grid_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the gridded archive as a typed table partitioned by year, rejects to quarantine."""
    ok, bad = precipitation.split_grid_lines(_read(spark, source_dir, T.GRID_LINES))
    write_table(bad, QUALITY_SCHEMA, "grid_lines_rejected")
    return write_table(ok.hint("rebalance", "year"), LANDING_SCHEMA, "grid_cells", partition_by=["year"]).select(*ok.columns)


def station_precip_recent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent station rows of the four focus-country prefixes."""
    return precipitation.station_precip_recent(_read(spark, source_dir, T.STATION_LINES))


def station_year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct years per Indian station."""
    return precipitation.station_year_coverage(
        precipitation.station_precip_recent(_read(spark, source_dir, T.STATION_LINES)))


def _stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return precipitation.split_station_lines(_read(spark, source_dir, T.STATION_LINES))[0]


def ingest_station_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every station line as a typed table partitioned by year, malformed lines to quarantine."""
    ok, bad = precipitation.split_station_lines(_read(spark, source_dir, T.STATION_LINES))
    write_table(bad, QUALITY_SCHEMA, "station_lines_malformed")
    return write_table(ok.hint("rebalance", "year"), LANDING_SCHEMA, "station_records", partition_by=["year"]).select(*ok.columns)


def station_annual_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual precipitation per station and year."""
    return precipitation.station_annual_totals(_stations(spark, source_dir))


def station_grid_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete years of every station beside the nearest grid cell's annual total."""
    return rainfall_places.station_grid_comparison(
        _stations(spark, source_dir), precipitation.grid_cells(_read(spark, source_dir, T.GRID_LINES)))


def station_months_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rainfall of every station without gaps, missing months estimated from the nearest grid cell."""
    return rainfall_places.station_months_filled(
        _stations(spark, source_dir), precipitation.grid_cells(_read(spark, source_dir, T.GRID_LINES)))


def country_rainfall_from_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """National annual rainfall averaged over each country's grid cells."""
    return rainfall_places.country_rainfall_from_grid(
        precipitation.grid_cells(_read(spark, source_dir, T.GRID_LINES)), _read(spark, source_dir, T.CELL_COUNTRIES))


def station_monthly_normals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and calendar month: years reported and rainfall statistics."""
    return precipitation.station_monthly_normals(_stations(spark, source_dir))


def station_conflicting_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station months reported with conflicting valid values."""
    return quality.station_conflicting_months(_stations(spark, source_dir))


def approx_station_precip_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per station prefix."""
    return quality.approx_station_precip_quantiles(_stations(spark, source_dir))


def _station_stream_source(source_dir: str) -> str:
    # A one-character class turns the path into a glob, which the file stream
    # source accepts for a single file as well as for a folder of files.
    path = T.table_path(source_dir, T.STATION_LINES)
    return path[:-1] + "[" + path[-1] + "]"


def _stream_paths(spark: SparkSession, job: str, source_dir: str, output: str) -> streams.StreamPaths:
    """Folders of a stream's latest run, or of a new one.

    A checkpoint records what was written to its output, so one run id names
    both. A run of which either folder is gone is not continued.
    """
    out = f"{warehouse_root(spark)}/streams/{job}/{_source_key(source_dir)}/{output}"
    key = hashlib.md5(f"{source_dir.rstrip('/')}|{out}".encode("utf-8")).hexdigest()[:16]
    checkpoint = f"{checkpoint_root(spark)}/croplens/{job}/{key}/{output}"
    runs = folder_names(spark, out) & folder_names(spark, checkpoint)
    run = max(runs) if runs else f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    return streams.StreamPaths(output=f"{out}/{run}", checkpoint=f"{checkpoint}/{run}")


def station_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming landing of station lines, exactly once across restarts.

    The catalog has the lines as ``landing.station_stream_records`` and the
    malformed ones as ``quality.station_stream_malformed``.
    """
    accepted, quarantine = (_stream_paths(spark, "station_stream_ingest", source_dir, output)
                            for output in ("accepted", "quarantine"))
    ok, bad = streams.station_stream_ingest(spark, _station_stream_source(source_dir), accepted, quarantine)
    register_table(spark, LANDING_SCHEMA, "station_stream_records", accepted.output, columns=ok.schema)
    register_table(spark, QUALITY_SCHEMA, "station_stream_malformed", quarantine.output, columns=bad.schema)
    return ok


def station_stream_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming distinct-year counts per station of the four prefixes."""
    return streams.station_stream_coverage(
        spark, _station_stream_source(source_dir),
        _stream_paths(spark, "station_stream_coverage", source_dir, "pairs"))


def station_stream_coverage_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest counts of a stream that emits a station's distinct-year count whenever it changes."""
    return streams.station_stream_coverage_updates(
        spark, _station_stream_source(source_dir),
        _stream_paths(spark, "station_stream_coverage_updates", source_dir, "changes"))


# ---------------------------------------------------------------------------
# Checks and profiles
# ---------------------------------------------------------------------------

def country_name_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country names spelled differently within or between the raw tables."""
    columns = {T.CITY_ROSTER: "country", T.EMISSION_HISTORY: "country", T.CELL_COUNTRIES: "country",
               T.CROP_RECORDS: "area", T.WB_SERIES_WIDE: "country_name", T.CO2_ANNUAL: "entity"}
    names = {table: _read(spark, source_dir, table).select(F.col(column).alias("country")) for table, column in columns.items()}
    climate = cleaning.clean_climate_indicator(_read(spark, source_dir, T.CLIMATE_FILE_LINES))
    return quality.country_name_audit(names | {T.CLIMATE_FILE_LINES: climate})


def crop_records_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks of the raw crop statistics; flagged rows go to ``quality.crop_records_flagged``."""
    flagged = quality.crop_records_flagged(_read(spark, source_dir, T.CROP_RECORDS))
    written = write_table(flagged, QUALITY_SCHEMA, "crop_records_flagged")
    return quality.crop_records_check_counts(written)


def approx_city_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct cities per country text."""
    return quality.approx_city_counts(_read(spark, source_dir, T.CITY_ROSTER))
