"""Physical-plan checks: jobs stay in the JVM, avoid pair-producing joins and push work into scans."""

import os

import pytest

from croplens import jobs
from croplens.plans import cleaning, precipitation
from croplens.sources.tables import read_raw

LAZY_JOBS = ["clean_cereal", "dim_country", "int_fact_cereal_agg", "fact_cereal_and_climate", "key_integrity",
             "cereal_prod_gas_unit", "sum_cereal_gas", "coefficients", "cereal_gas_totals_once",
             "gas_panel_by_sector", "crop_production_trend", "weather_wide", "rainfall_source_comparison",
             "grid_precip_monthly_long", "grid_overall_mismatch", "station_annual_totals",
             "station_conflicting_months", "approx_station_precip_quantiles", "crop_records_checks"]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_or_pair_joins(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_filters_and_columns_reach_the_scan(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    plan = _plan(cleaning.clean_country_info(read_raw(spark, source, "city_roster")))
    assert "PushedFilters: [In(country" in plan
    assert "ReadSchema: struct<city:string,country:string,population:bigint>" in plan
    plan = _plan(cleaning.world_bank_long(read_raw(spark, source, "wb_series_wide")))
    assert "EqualTo(series_code,AGR.CRP.CERL.MT)" in plan


def test_station_aggregates_combine_before_the_shuffle(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    stations = precipitation.split_station_lines(read_raw(spark, source, "station_lines"))[0]
    plan = _plan(precipitation.station_annual_totals(stations))
    # totals come from hash aggregates with partial results
    assert "partial_avg" in plan or "partial_sum" in plan
    assert "SortAggregate" not in plan


def test_grid_comparison_reads_the_stations_once(spark, data_root):
    plan = _plan(jobs.station_grid_comparison(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("station_lines.parquet") == 1


def test_crop_fact_is_deduplicated_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.int_fact_cereal_agg(spark, os.path.join(data_root, "sf0.001")))
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
    above, below = plan.split("Exchange hashpartitioning", 1)
    assert "HashAggregate" in above and "HashAggregate" in below
