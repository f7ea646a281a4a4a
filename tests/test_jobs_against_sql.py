"""Every job equals its reference SQL (DuckDB over the same raw tables)."""

import os

import pytest

from croplens import jobs
from croplens.plans import cleaning, crop_panels, loading, precipitation, quality, reports, warehouse

from sql_rows import assert_same_rows

CASES = {
    "clean_country_info": cleaning.CLEAN_COUNTRY_INFO_SQL,
    "clean_cereal": cleaning.CLEAN_CEREAL_SQL,
    "clean_greenhouse_gas": cleaning.CLEAN_GREENHOUSE_GAS_SQL,
    "clean_climate_indicator": cleaning.CLEAN_CLIMATE_INDICATOR_SQL,
    "load_staging_tables": loading.LOAD_STAGING_TABLES_SQL,
    "build_star_warehouse": warehouse.BUILD_STAR_WAREHOUSE_SQL,
    "crop_gas_coefficients_end_to_end": reports.COEFFICIENTS_SQL,
    "dim_element": warehouse.DIM_ELEMENT_SQL,
    "dim_country": warehouse.DIM_COUNTRY_SQL,
    "dim_cereals": warehouse.DIM_CEREALS_SQL,
    "dim_time": warehouse.DIM_TIME_SQL,
    "int_climate_indicator": warehouse.INT_CLIMATE_INDICATOR_SQL,
    "int_greenhouse_gas": warehouse.INT_GREENHOUSE_GAS_SQL,
    "dim_climate_gas": warehouse.DIM_CLIMATE_GAS_SQL,
    "int_fact_cereal_agg": warehouse.INT_FACT_CEREAL_AGG_SQL,
    "int_fact_climate_agg": warehouse.INT_FACT_CLIMATE_AGG_SQL,
    "fact_cereal_and_climate": warehouse.FACT_CEREAL_AND_CLIMATE_SQL,
    "fact_spot_check": warehouse.FACT_SPOT_CHECK_SQL,
    "key_integrity": warehouse.KEY_INTEGRITY_SQL,
    "cereal_prod_gas_unit": reports.CEREAL_PROD_GAS_UNIT_SQL,
    "cereal_prod": reports.CEREAL_PROD_SQL,
    "gas_unit": reports.GAS_UNIT_SQL,
    "sum_cereal_gas": reports.SUM_CEREAL_GAS_SQL,
    "correlations": reports.CORRELATIONS_SQL,
    "barley_coefficients": reports.BARLEY_COEFFICIENTS_SQL,
    "maize_coefficients": reports.MAIZE_COEFFICIENTS_SQL,
    "wheat_coefficients": reports.WHEAT_COEFFICIENTS_SQL,
    "co2_coefficients": reports.CO2_COEFFICIENTS_SQL,
    "n2o_coefficients": reports.N2O_COEFFICIENTS_SQL,
    "ch4_coefficients": reports.CH4_COEFFICIENTS_SQL,
    "coefficients": reports.COEFFICIENTS_SQL,
    "cereal_gas_totals_once": reports.CEREAL_GAS_TOTALS_ONCE_SQL,
    "gas_panel_by_sector": reports.GAS_PANEL_BY_SECTOR_SQL,
    "crop_climate_coefficients": reports.CROP_CLIMATE_COEFFICIENTS_SQL,
    "crop_yield_panel": crop_panels.CROP_YIELD_PANEL_SQL,
    "crop_production_trend": reports.CROP_PRODUCTION_TREND_SQL,
    "climate_anomalies": reports.CLIMATE_ANOMALIES_SQL,
    "world_bank_long": cleaning.WORLD_BANK_LONG_SQL,
    "co2_long": cleaning.CO2_LONG_SQL,
    "weather_wide": cleaning.WEATHER_WIDE_SQL,
    "cereal_wide": cleaning.CEREAL_WIDE_SQL,
    "rainfall_source_comparison": cleaning.RAINFALL_SOURCE_COMPARISON_SQL,
    "indicator_metadata_clean": cleaning.INDICATOR_METADATA_CLEAN_SQL,
    "grid_precip_annual": precipitation.GRID_PRECIP_ANNUAL_SQL,
    "grid_precip_monthly_long": precipitation.GRID_PRECIP_MONTHLY_LONG_SQL,
    "filter_grid_points": precipitation.FILTER_GRID_POINTS_SQL,
    "grid_overall_mismatch": precipitation.GRID_OVERALL_MISMATCH_SQL,
    "grid_yearly_summary": precipitation.GRID_YEARLY_SUMMARY_SQL,
    "ingest_grid_archive": precipitation.INGEST_GRID_ARCHIVE_SQL,
    "grid_cell_climatology": precipitation.GRID_CELL_CLIMATOLOGY_SQL,
    "station_precip_recent": precipitation.STATION_PRECIP_RECENT_SQL,
    "station_year_coverage": precipitation.STATION_YEAR_COVERAGE_SQL,
    "ingest_station_archive": precipitation.INGEST_STATION_ARCHIVE_SQL,
    "station_annual_totals": precipitation.STATION_ANNUAL_TOTALS_SQL,
    "station_monthly_normals": precipitation.STATION_MONTHLY_NORMALS_SQL,
    "station_stream_coverage": precipitation.STATION_STREAM_COVERAGE_SQL,
    "station_stream_coverage_updates": precipitation.STATION_STREAM_COVERAGE_SQL,
    "station_stream_ingest": precipitation.INGEST_STATION_ARCHIVE_SQL,
    "country_name_audit": quality.COUNTRY_NAME_AUDIT_SQL,
    "crop_records_checks": quality.CROP_RECORDS_CHECKS_SQL,
    "station_conflicting_months": quality.STATION_CONFLICTING_MONTHS_SQL,
}

# Jobs whose rows come back in a promised order, with the columns of that order.
ORDERED = {
    "world_bank_long": ["location", "year"], "filter_grid_points": ["longitude", "latitude", "year"],
    "station_year_coverage": ["counts", "gcn_identifier"], "cereal_prod_gas_unit": ["gas", "cereal", "country", "year"],
    "cereal_prod": ["country", "cereal", "year"], "gas_unit": ["country", "gas", "year"], "sum_cereal_gas": ["year"],
    "correlations": ["year", "country"], "cereal_gas_totals_once": ["year"], "gas_panel_by_sector": ["year", "country"],
}


def _is_sorted(rows, keys):
    def key(r):
        return tuple((r[k] is None, r[k]) for k in keys)
    return all(key(a) <= key(b) for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    source = os.path.join(data_root, "sf0.001")
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(df, CASES[name], source)
    if name in ORDERED:
        assert _is_sorted(df.collect(), ORDERED[name])


# cereal_wide must fail on these rows: they repeat a series, which makes a duplicate pivot cell.
@pytest.mark.parametrize("name", sorted(n for n in CASES if n != "cereal_wide"))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    source = os.path.join(data_root, "odd")
    assert_same_rows(getattr(jobs, name)(spark, source), CASES[name], source)


def test_publish_reports_every_dataset(spark, sf001):
    rows = {r.dataset: r for r in jobs.publish_clean_datasets(spark, sf001).collect()}
    assert set(rows) == {"cereal_data", "greenhouse_gas", "climate_indicator", "world_cities"}
    assert all(r.status == "ok" for r in rows.values())
    assert rows["cereal_data"].rows == jobs.clean_cereal(spark, sf001).count()


def test_approximate_jobs_are_close(spark, sf001):
    from pyspark.sql import functions as F

    from croplens.sources.tables import read_raw
    cities = read_raw(spark, sf001, "city_roster")
    exact = {r.country: (r.n, r.rows) for r in cities.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count_distinct("city").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for r in jobs.approx_city_counts(spark, sf001).collect():
        n, rows = exact[r.country]
        assert abs(r.approx_cities - n) <= 0.05 * n and r.rows == rows
    stations = jobs.ingest_station_archive(spark, sf001)
    valid = stations.where((F.col("precipitation_value") != -9999) & F.col("qc_flag").isNull())
    for r in jobs.approx_station_precip_quantiles(spark, sf001).collect():
        values = sorted(x.precipitation_value for x in valid.where(F.substring("gcn_identifier", 1, 2) == r.prefix)
                        .select("precipitation_value").collect())
        assert r.n_values == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = -(-q * len(values) // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


def test_published_csv_reads_back_exactly(spark, data_root):
    from croplens.config import publish_root
    from croplens.plans.loading import STAGING_SCHEMAS

    source = os.path.join(data_root, "odd")
    jobs.publish_clean_datasets(spark, source).collect()
    clean = {"cereal_data": jobs.clean_cereal, "greenhouse_gas": jobs.clean_greenhouse_gas,
             "climate_indicator": jobs.clean_climate_indicator, "world_cities": jobs.clean_country_info}
    for name, job in clean.items():
        back = (spark.read.option("header", True).option("escape", '"').schema(STAGING_SCHEMAS[name])
                .csv(f"{publish_root(spark)}/clean/{name}"))
        want = job(spark, source)
        assert sorted(map(str, back.collect())) == sorted(map(str, want.collect())), name


def test_wide_pivots_fail_on_a_duplicate_cell(spark, data_root):
    from pyspark.errors import PySparkException

    # the odd tables repeat a cereal series row for two countries
    with pytest.raises(PySparkException):
        jobs.cereal_wide(spark, os.path.join(data_root, "odd")).collect()
