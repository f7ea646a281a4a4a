"""Report views in the catalog, stated as SQL over the warehouse tables.

Any session of the catalog can read them, and they follow the tables: after a
rebuild or an appended delivery they show the new rows. They hold the same rows as
the functions of the same names in :mod:`croplens.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from croplens.operators.sets import union_all
from croplens.plans.reports import CROPS, GAS_LABELS, GASES
from croplens.plans.warehouse import WAREHOUSE_SCHEMA

_CROP_LIST = ", ".join(f"'{name}'" for name in CROPS)
_GAS_LIST = ", ".join(f"'{name}'" for name in GASES)

_CROP_ROWS = f"""crop_rows AS (
  SELECT country_id, time_id, country_name, data_year, cereal_name, cereal_measure_value
  FROM (SELECT DISTINCT * FROM prod_wh.int_fact_cereal_agg)
  JOIN prod_wh.dim_cereals USING (cereal_id) JOIN prod_wh.dim_element USING (element_id)
  LEFT JOIN prod_wh.dim_country USING (country_id) LEFT JOIN prod_wh.dim_time USING (time_id)
  WHERE cereal_name IN ({_CROP_LIST}) AND element_name = 'Production')"""
_GAS_ROWS = f"""gas_rows AS (
  SELECT country_id, time_id, country_name, data_year, indicator_name, climate_gas_indicator_value
  FROM (SELECT DISTINCT * FROM prod_wh.int_fact_climate_agg) JOIN prod_wh.dim_climate_gas USING (indicator_id)
  LEFT JOIN prod_wh.dim_country USING (country_id) LEFT JOIN prod_wh.dim_time USING (time_id)
  WHERE indicator_name IN ({_GAS_LIST}))"""


def _largest(columns: dict[str, str], name: str, value: str) -> str:
    return ", ".join(f"max(CASE WHEN {name} = '{n}' THEN {value} END) AS {column}" for n, column in columns.items())


def _corr(crop: str, gas: str) -> str:
    """Correlation over rows that have both values; NULL where either is constant."""
    x, y, both = f"double({crop})", f"double({gas})", f"FILTER (WHERE {crop} IS NOT NULL AND {gas} IS NOT NULL)"
    return (f"CASE WHEN min({x}) {both} < max({x}) {both} AND min({y}) {both} < max({y}) {both} THEN greatest(-1D, least(1D, "
            f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))))) END")


def _crop_view(crop: str) -> str:
    return (f"SELECT DISTINCT explode(found) AS {crop}_gases FROM "
            f"(SELECT array({', '.join(_corr(crop, gas) for gas in GASES.values())}) AS found FROM prod_wh.correlations)")


def _gas_view(gas: str) -> str:
    return f"SELECT {', '.join(f'{_corr(crop, gas)} AS {crop}' for crop in CROPS.values())} FROM prod_wh.correlations"


_MATRIX = " UNION ALL ".join(
    f"SELECT '{label}' AS gas, {', '.join(f'{_corr(crop, gas)} AS {crop}' for crop in CROPS.values())} FROM prod_wh.correlations"
    for gas, label in GAS_LABELS.items())

# In order: later views may read earlier ones.
REPORT_VIEWS = {
    "cereal_prod_gas_unit": f"""WITH {_CROP_ROWS}, {_GAS_ROWS}
        SELECT DISTINCT c.data_year AS year, c.country_name AS country, cereal_name AS cereal,
          cereal_measure_value AS cereal_production_tonnes, indicator_name AS gas, climate_gas_indicator_value AS gas_metric_tons
        FROM crop_rows c JOIN gas_rows g USING (country_id, time_id) ORDER BY gas, cereal, country, year""",
    "cereal_prod": f"""WITH {_CROP_ROWS}
        SELECT DISTINCT data_year AS year, country_name AS country, cereal_name AS cereal,
          cereal_measure_value AS cereal_production_tonnes FROM crop_rows ORDER BY country, cereal, year""",
    "gas_unit": f"""WITH {_GAS_ROWS}
        SELECT DISTINCT data_year AS year, country_name AS country, indicator_name AS gas,
          climate_gas_indicator_value AS gas_metric_tons
        FROM gas_rows LEFT SEMI JOIN prod_wh.int_fact_cereal_agg USING (country_id, time_id) ORDER BY country, gas, year""",
    "sum_cereal_gas": f"""WITH {_CROP_ROWS}, {_GAS_ROWS},
        crops AS (SELECT data_year, country_name, sum(cereal_measure_value) AS total, count(*) AS n
          FROM crop_rows GROUP BY data_year, country_name),
        gases AS (SELECT data_year, country_name, sum(climate_gas_indicator_value) AS total, count(*) AS n
          FROM gas_rows GROUP BY data_year, country_name)
        SELECT data_year AS year, CAST(sum(c.total * g.n) AS bigint) AS sum_cereal_production_tonnes,
          CAST(sum(g.total * c.n) AS decimal(34,6)) AS sum_gas_metric_tons
        FROM crops c JOIN gases g USING (data_year, country_name) GROUP BY data_year ORDER BY year""",
    "correlations": f"""WITH {_CROP_ROWS}, {_GAS_ROWS},
        crops AS (SELECT data_year, country_name, {_largest(CROPS, "cereal_name", "cereal_measure_value")}
          FROM crop_rows GROUP BY data_year, country_name),
        gases AS (SELECT data_year, country_name, {_largest(GASES, "indicator_name", "climate_gas_indicator_value")}
          FROM gas_rows GROUP BY data_year, country_name)
        SELECT data_year AS year, country_name AS country, {", ".join([*CROPS.values(), *GASES.values()])}
        FROM crops JOIN gases USING (data_year, country_name) ORDER BY year, country""",
    **{f"{crop}_coefficients": _crop_view(crop) for crop in CROPS.values()},
    "co2_coefficients": _gas_view("carbon_dioxide"),
    "n2o_coefficients": _gas_view("nitrous_oxide"),
    "ch4_coefficients": _gas_view("methane"),
    "coefficients": _MATRIX,
}


def publish_views(spark: SparkSession) -> DataFrame:
    """Create or replace the views; one row (view_name, rows) each, counted by another session."""
    for name, text in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {WAREHOUSE_SCHEMA}.{name} AS {text}")
    reader = spark.newSession()
    rows = union_all([reader.sql(f"SELECT '{WAREHOUSE_SCHEMA}.{name}' AS view_name, count(*) AS rows FROM {WAREHOUSE_SCHEMA}.{name}")
                      for name in REPORT_VIEWS]).collect()
    return spark.createDataFrame(rows, "view_name string, rows bigint")
