"""Analytic views over the warehouse, ending in the crop-by-gas correlation matrix.

"Star rows" are rows of the combined fact joined by key to every dimension
(missing matches give NULL attributes; a key held by two dimension rows yields
the row once per match). "The crops" are Barley, Maize and Wheat with element
Production; "the gases" are Carbon Dioxide, Methane and Nitrous Oxide.

Only the view of crop values beside gas values pairs the two. All others work on
the crop and indicator facts apart and join per country and year, so their size
follows the facts, not the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplens.functions.numbers import guarded_corr
from croplens.operators.aggregates import corr_row, distinct_rows
from croplens.operators.joins import join_star_using
from croplens.operators.projection import project_rename
from croplens.operators.reshape import pivot_conditional_max
from croplens.operators.sets import sort_rows
from croplens.plans.cleaning import CLEAN_CLIMATE_INDICATOR_SQL
from croplens.plans.warehouse import WAREHOUSE_CTES_SQL, Warehouse

# The crops and gases the views report on, with their panel column names.
CROPS = {"Barley": "barley", "Maize": "maize", "Wheat": "wheat"}
CROP_ELEMENT = "Production"
GASES = {"Carbon Dioxide": "carbon_dioxide", "Methane": "methane", "Nitrous Oxide": "nitrous_oxide"}
# Row labels of the coefficient matrix, with a digit zero as the views have always had them.
GAS_LABELS = {"carbon_dioxide": "C02", "methane": "CH4", "nitrous_oxide": "N20"}
# Climate indicators of the crop-by-climate comparison.
CLIMATE_INDICATORS = {"Mean Temperature": "mean_temperature", "Precipitation": "precipitation"}
# Emission sector used by the single-sector panel.
DEFAULT_SECTOR = "Total including LUCF"
# Gas codes of the staging table, by panel column.
GAS_CODES = {"CO2": "carbon_dioxide", "CH4": "methane", "N2O": "nitrous_oxide"}


def _named(fact: DataFrame, wh: Warehouse) -> DataFrame:
    """Fact rows with the names of the dimensions whose keys they hold.

    A key held by two dimension rows yields the row once per match.
    """
    names = (("dim_country", "country_id", "country_name"), ("dim_time", "time_id", "data_year"),
             ("dim_cereals", "cereal_id", "cereal_name"), ("dim_element", "element_id", "element_name"),
             ("dim_climate_gas", "indicator_id", "indicator_name"))
    return join_star_using(fact, [
        (getattr(wh, dim).select(key, name), key) for dim, key, name in names if key in fact.columns])


def star_rows(wh: Warehouse) -> DataFrame:
    """The combined fact with the names of all five dimensions attached."""
    return _named(wh.fact_cereal_and_climate, wh)


def _crop_rows(wh: Warehouse) -> DataFrame:
    """Distinct production facts of the crops, with names."""
    return _named(distinct_rows(wh.int_fact_cereal_agg), wh).where(_is_crop())


def _indicator_rows(wh: Warehouse, indicators: Sequence[str]) -> DataFrame:
    """Distinct facts of the named indicators, with names."""
    return _named(distinct_rows(wh.int_fact_climate_agg), wh).where(_is_gas(indicators))


def _panel(wh: Warehouse, indicators: dict[str, str]) -> DataFrame:
    """Largest value of each crop and indicator per country and year that has some of both."""
    crops = pivot_conditional_max(_crop_rows(wh), ["data_year", "country_name"], [
        (col, "cereal_name", name, "cereal_measure_value") for name, col in CROPS.items()])
    values = pivot_conditional_max(_indicator_rows(wh, tuple(indicators)), ["data_year", "country_name"], [
        (col, "indicator_name", name, "climate_gas_indicator_value") for name, col in indicators.items()])
    return crops.join(values, ["data_year", "country_name"])


def _is_crop(crops: Sequence[str] = tuple(CROPS)) -> F.Column:
    return F.col("cereal_name").isin(list(crops)) & (F.col("element_name") == CROP_ELEMENT)


def _is_gas(gases: Sequence[str] = tuple(GASES)) -> F.Column:
    return F.col("indicator_name").isin(list(gases))


def cereal_prod_gas_unit(wh: Warehouse) -> DataFrame:
    """Production of the crops next to each gas value of the same country and year."""
    rows = star_rows(wh).where(_is_crop() & _is_gas()).select(
        F.col("data_year").alias("year"), F.col("country_name").alias("country"),
        F.col("cereal_name").alias("cereal"), F.col("cereal_measure_value").alias("cereal_production_tonnes"),
        F.col("indicator_name").alias("gas"), F.col("climate_gas_indicator_value").alias("gas_metric_tons"))
    return sort_rows(rows.distinct(), ["gas", "cereal", "country", "year"])


def cereal_prod(wh: Warehouse) -> DataFrame:
    """Yearly production of the crops per country, including years without gas data."""
    rows = _crop_rows(wh).select(
        F.col("data_year").alias("year"), F.col("country_name").alias("country"),
        F.col("cereal_name").alias("cereal"), F.col("cereal_measure_value").alias("cereal_production_tonnes"))
    return sort_rows(rows.distinct(), ["country", "cereal", "year"])


def gas_unit(wh: Warehouse) -> DataFrame:
    """Gas values per country and year, limited to country-years with some crop row."""
    with_crops = wh.int_fact_cereal_agg.select("country_id", "time_id").distinct()
    rows = _indicator_rows(wh, tuple(GASES)).join(with_crops, ["country_id", "time_id"], "left_semi").select(
        F.col("data_year").alias("year"), F.col("country_name").alias("country"),
        F.col("indicator_name").alias("gas"), F.col("climate_gas_indicator_value").alias("gas_metric_tons"))
    return sort_rows(rows.distinct(), ["country", "gas", "year"])


def sum_cereal_gas(wh: Warehouse) -> DataFrame:
    """Yearly totals summed after the crop-by-gas pairing, as the reports have always shown them.

    Each crop value counts once per gas paired with it and each gas value once
    per crop, so both totals are inflated by design; see
    :func:`cereal_gas_totals_once` for totals that count each fact once.
    """
    place = ["data_year", "country_name"]
    crops = _crop_rows(wh).groupBy(*place).agg(
        F.sum("cereal_measure_value").alias("crop_sum"), F.count(F.lit(1)).alias("crop_rows"))
    gases = _indicator_rows(wh, tuple(GASES)).groupBy(*place).agg(
        F.sum("climate_gas_indicator_value").alias("gas_sum"), F.count(F.lit(1)).alias("gas_rows"))
    out = crops.join(gases, place).groupBy(F.col("data_year").alias("year")).agg(
        F.sum(F.col("crop_sum") * F.col("gas_rows")).cast("bigint").alias("sum_cereal_production_tonnes"),
        F.sum(F.col("gas_sum") * F.col("crop_rows")).cast("decimal(34,6)").alias("sum_gas_metric_tons"))
    return sort_rows(out, ["year"])


def correlations(wh: Warehouse, sort: bool = True) -> DataFrame:
    """Wide panel per year and country: crop production beside the three gas values.

    Each column holds the largest value of that crop or gas in the group. A row
    exists only where some star row pairs one of the crops with one of the
    gases.
    """
    panel = project_rename(_panel(wh, GASES), {"data_year": "year", "country_name": "country"})
    return sort_rows(panel, ["year", "country"]) if sort else panel


def _crop_coefficient_set(panel: DataFrame, crop: str) -> DataFrame:
    corr = panel.agg(F.array(*[guarded_corr(crop, g) for g in GASES.values()]).alias("__c"))
    return corr.select(F.explode("__c").alias(f"{crop}_gases")).distinct()


def barley_coefficients(panel: DataFrame) -> DataFrame:
    """Distinct correlations of barley with the three gases, unlabelled (one to three rows)."""
    return _crop_coefficient_set(panel, "barley")


def maize_coefficients(panel: DataFrame) -> DataFrame:
    """Distinct correlations of maize with the three gases, unlabelled (one to three rows)."""
    return _crop_coefficient_set(panel, "maize")


def wheat_coefficients(panel: DataFrame) -> DataFrame:
    """Distinct correlations of wheat with the three gases, unlabelled (one to three rows)."""
    return _crop_coefficient_set(panel, "wheat")


def _gas_coefficients(panel: DataFrame, gas_col: str) -> DataFrame:
    return corr_row(panel, [(c, c, gas_col) for c in CROPS.values()])


def co2_coefficients(panel: DataFrame) -> DataFrame:
    """One row: each crop's correlation with carbon dioxide."""
    return _gas_coefficients(panel, "carbon_dioxide")


def n2o_coefficients(panel: DataFrame) -> DataFrame:
    """One row: each crop's correlation with nitrous oxide."""
    return _gas_coefficients(panel, "nitrous_oxide")


def ch4_coefficients(panel: DataFrame) -> DataFrame:
    """One row: each crop's correlation with methane."""
    return _gas_coefficients(panel, "methane")


def _matrix(panel: DataFrame, rows: dict[str, str], label: str) -> DataFrame:
    """One aggregation of every (row, crop) correlation, then ``stack`` into labelled rows."""
    aggs = [guarded_corr(crop, col).alias(f"{col}__{crop}") for col in rows for crop in CROPS.values()]
    wide = panel.agg(*aggs)
    parts = []
    for col, name in rows.items():
        parts.append(f"'{name}'")
        parts.extend(f"`{col}__{crop}`" for crop in CROPS.values())
    stacked = wide.selectExpr(f"stack({len(rows)}, {', '.join(parts)}) AS ({label}, barley, maize, wheat)")
    return stacked


def coefficients(panel: DataFrame) -> DataFrame:
    """The 3 x 3 crop-by-gas correlation matrix with rows ``C02``, ``CH4``, ``N20``."""
    return _matrix(panel, GAS_LABELS, "gas")


# ---------------------------------------------------------------------------
# Further analyses
# ---------------------------------------------------------------------------

def _named_crop_facts(wh: Warehouse) -> DataFrame:
    """Crop partial-fact rows of the crops, with year and country names.

    Filters go through semi joins on the dimensions, so a dimension key held
    by two rows still counts each fact row once.
    """
    crop_ids = wh.dim_cereals.where(F.col("cereal_name").isin(list(CROPS))).select("cereal_id")
    prod_ids = wh.dim_element.where(F.col("element_name") == CROP_ELEMENT).select("element_id")
    f = (wh.int_fact_cereal_agg.join(crop_ids.distinct(), "cereal_id", "left_semi")
         .join(prod_ids.distinct(), "element_id", "left_semi"))
    names_c = wh.dim_cereals.select("cereal_id", "cereal_name").distinct()
    return _with_names(wh, f).join(names_c, "cereal_id", "left")


def _with_names(wh: Warehouse, f: DataFrame) -> DataFrame:
    dc = wh.dim_country.select("country_id", F.col("country_name").alias("country")).distinct()
    dt = wh.dim_time.select("time_id", F.col("data_year").alias("year")).distinct()
    return f.join(dc, "country_id", "left").join(dt, "time_id", "left")


def cereal_gas_totals_once(wh: Warehouse) -> DataFrame:
    """Yearly crop and gas totals counting each fact row once.

    Uses the same country-years as the inflated totals (those with a row in
    the correlations panel); sums crop production over crop partial-fact rows
    and gas values over indicator partial-fact rows of those country-years.
    """
    eligible = correlations(wh, sort=False).select("year", "country").distinct()
    crops = _named_crop_facts(wh).join(eligible, ["year", "country"], "left_semi")
    gas_ids = wh.dim_climate_gas.where(_is_gas()).select("indicator_id").distinct()
    gases = _with_names(wh, wh.int_fact_climate_agg.join(gas_ids, "indicator_id", "left_semi"))
    gases = gases.join(eligible, ["year", "country"], "left_semi")
    crop_sum = crops.groupBy("year").agg(
        F.sum("cereal_measure_value").cast("bigint").alias("sum_cereal_production_tonnes"))
    gas_sum = gases.groupBy("year").agg(
        F.sum("climate_gas_indicator_value").cast("decimal(34,6)").alias("sum_gas_metric_tons"))
    years = eligible.select("year").distinct()
    out = years.join(crop_sum, "year", "left").join(gas_sum, "year", "left")
    return sort_rows(out, ["year"])


def _crop_panel(wh: Warehouse) -> DataFrame:
    specs = [(col, "cereal_name", name, "cereal_measure_value") for name, col in CROPS.items()]
    return pivot_conditional_max(_named_crop_facts(wh), ["year", "country"], specs)


def gas_panel_by_sector(wh: Warehouse, sector: str = DEFAULT_SECTOR) -> DataFrame:
    """The crop and gas panel with gas values from one emission sector only.

    Mixing sectors lets totals and their parts compete for the same cell; this
    panel takes each gas's largest value within ``sector`` for the country and
    year, matched by exact country name and gas code.
    """
    gas = wh.greenhouse_gas.where((F.col("sector") == sector) & F.col("gas").isin(list(GAS_CODES)))
    specs = [(col, "gas", code, "measure_value") for code, col in GAS_CODES.items()]
    gas_panel = pivot_conditional_max(gas, ["year", "country"], specs)
    panel = _crop_panel(wh).join(gas_panel, ["year", "country"], "inner")
    cols = ["year", "country", *CROPS.values(), *GAS_CODES.values()]
    return sort_rows(panel.select(*cols), ["year", "country"])


def crop_climate_coefficients(wh: Warehouse) -> DataFrame:
    """Correlation of each crop's production with national temperature and precipitation."""
    panel = _panel(wh, CLIMATE_INDICATORS)
    return _matrix(panel, {col: name for name, col in CLIMATE_INDICATORS.items()}, "indicator")


def crop_production_trend(cereal_production: DataFrame) -> DataFrame:
    """Least-squares slope of yearly production against year, per country and crop.

    Reads the distinct (year, country, cereal, production) rows of
    :func:`cereal_prod`; rows without a production value are ignored. The
    slope is NULL when every row has the same year.
    """
    rows = cereal_production.where(F.col("cereal_production_tonnes").isNotNull()).select(
        "country", "cereal", F.col("year").try_cast("int").alias("y"),
        F.col("cereal_production_tonnes").cast("double").alias("p"))
    out = rows.groupBy("country", "cereal").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.min("y").alias("first_year"),
        F.max("y").alias("last_year"),
        F.when(F.min("y") < F.max("y"), F.regr_slope("p", "y")).alias("slope"),
        F.avg("p").alias("mean_production"))
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

def corr_sql(x: str, y: str) -> str:
    """Guarded Pearson correlation in DuckDB SQL (NULL for < 2 rows or a constant side)."""
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2"
            f" AND min({x}) FILTER (WHERE {both}) < max({x}) FILTER (WHERE {both})"
            f" AND min({y}) FILTER (WHERE {both}) < max({y}) FILTER (WHERE {both})"
            f" THEN greatest(-1.0, least(1.0, corr(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)))) END")


VIEW_CTES_SQL = WAREHOUSE_CTES_SQL + """,
star AS (
  SELECT f.*, dc.country_name, dt.data_year, dce.cereal_name, de.element_name, dg.indicator_name
  FROM fact_cereal_and_climate f
  LEFT JOIN dim_country dc ON f.country_id = dc.country_id
  LEFT JOIN dim_time dt ON f.time_id = dt.time_id
  LEFT JOIN dim_cereals dce ON f.cereal_id = dce.cereal_id
  LEFT JOIN dim_element de ON f.element_id = de.element_id
  LEFT JOIN dim_climate_gas dg ON f.indicator_id = dg.indicator_id
),
correlations AS (
  SELECT data_year AS "year", country_name AS country,
         max(cereal_measure_value) FILTER (WHERE cereal_name = 'Barley') AS barley,
         max(cereal_measure_value) FILTER (WHERE cereal_name = 'Maize') AS maize,
         max(cereal_measure_value) FILTER (WHERE cereal_name = 'Wheat') AS wheat,
         max(climate_gas_indicator_value) FILTER (WHERE indicator_name = 'Carbon Dioxide') AS carbon_dioxide,
         max(climate_gas_indicator_value) FILTER (WHERE indicator_name = 'Methane') AS methane,
         max(climate_gas_indicator_value) FILTER (WHERE indicator_name = 'Nitrous Oxide') AS nitrous_oxide
  FROM star
  WHERE cereal_name IN ('Barley', 'Maize', 'Wheat') AND element_name = 'Production'
    AND indicator_name IN ('Carbon Dioxide', 'Methane', 'Nitrous Oxide')
  GROUP BY data_year, country_name
)
"""

_CROPS_WHERE = "cereal_name IN ('Barley', 'Maize', 'Wheat') AND element_name = 'Production'"
_GASES_WHERE = "indicator_name IN ('Carbon Dioxide', 'Methane', 'Nitrous Oxide')"

CEREAL_PROD_GAS_UNIT_SQL = f"""
WITH {VIEW_CTES_SQL}
SELECT DISTINCT data_year AS "year", country_name AS country, cereal_name AS cereal,
       cereal_measure_value AS cereal_production_tonnes, indicator_name AS gas,
       climate_gas_indicator_value AS gas_metric_tons
FROM star WHERE {_CROPS_WHERE} AND {_GASES_WHERE}
ORDER BY gas, cereal, country, "year"
"""

CEREAL_PROD_SQL = f"""
WITH {VIEW_CTES_SQL}
SELECT DISTINCT data_year AS "year", country_name AS country, cereal_name AS cereal,
       cereal_measure_value AS cereal_production_tonnes
FROM star WHERE {_CROPS_WHERE}
ORDER BY country, cereal, "year"
"""

GAS_UNIT_SQL = f"""
WITH {VIEW_CTES_SQL}
SELECT DISTINCT data_year AS "year", country_name AS country, indicator_name AS gas,
       climate_gas_indicator_value AS gas_metric_tons
FROM star WHERE {_GASES_WHERE}
ORDER BY country, gas, "year"
"""

SUM_CEREAL_GAS_SQL = f"""
WITH {VIEW_CTES_SQL}
SELECT data_year AS "year", CAST(sum(cereal_measure_value) AS BIGINT) AS sum_cereal_production_tonnes,
       CAST(sum(climate_gas_indicator_value) AS DECIMAL(34,6)) AS sum_gas_metric_tons
FROM star WHERE {_CROPS_WHERE} AND {_GASES_WHERE}
GROUP BY data_year ORDER BY "year"
"""

CORRELATIONS_SQL = f"WITH {VIEW_CTES_SQL} SELECT * FROM correlations ORDER BY \"year\", country"


def _coefficient_set_sql(crop: str) -> str:
    cs = ", ".join(f"{corr_sql(crop, g)} AS c{i}" for i, g in enumerate(GASES.values()))
    return (f"WITH {VIEW_CTES_SQL} SELECT DISTINCT unnest([c0, c1, c2]) AS {crop}_gases "
            f"FROM (SELECT {cs} FROM correlations)")


BARLEY_COEFFICIENTS_SQL = _coefficient_set_sql("barley")
MAIZE_COEFFICIENTS_SQL = _coefficient_set_sql("maize")
WHEAT_COEFFICIENTS_SQL = _coefficient_set_sql("wheat")


def _gas_coefficients_sql(gas: str) -> str:
    cs = ", ".join(f"{corr_sql(c, gas)} AS {c}" for c in CROPS.values())
    return f"WITH {VIEW_CTES_SQL} SELECT {cs} FROM correlations"


CO2_COEFFICIENTS_SQL = _gas_coefficients_sql("carbon_dioxide")
N2O_COEFFICIENTS_SQL = _gas_coefficients_sql("nitrous_oxide")
CH4_COEFFICIENTS_SQL = _gas_coefficients_sql("methane")

COEFFICIENTS_SQL = f"WITH {VIEW_CTES_SQL} " + " UNION ALL ".join(
    f"SELECT '{label}' AS gas, " + ", ".join(f"{corr_sql(c, col)} AS {c}" for c in CROPS.values())
    + " FROM correlations"
    for col, label in GAS_LABELS.items())

CEREAL_GAS_TOTALS_ONCE_SQL = f"""
WITH {VIEW_CTES_SQL},
eligible AS (SELECT DISTINCT "year", country FROM correlations),
crop_rows AS (
  SELECT dt.data_year AS "year", dc.country_name AS country, f.cereal_measure_value
  FROM int_fact_cereal_agg f
  JOIN dim_country dc ON f.country_id = dc.country_id
  JOIN dim_time dt ON f.time_id = dt.time_id
  WHERE f.cereal_id IN (SELECT cereal_id FROM dim_cereals WHERE cereal_name IN ('Barley', 'Maize', 'Wheat'))
    AND f.element_id IN (SELECT element_id FROM dim_element WHERE element_name = 'Production')
),
gas_rows AS (
  SELECT dt.data_year AS "year", dc.country_name AS country, f.climate_gas_indicator_value
  FROM int_fact_climate_agg f
  JOIN dim_country dc ON f.country_id = dc.country_id
  JOIN dim_time dt ON f.time_id = dt.time_id
  WHERE f.indicator_id IN (SELECT indicator_id FROM dim_climate_gas
                           WHERE indicator_name IN ('Carbon Dioxide', 'Methane', 'Nitrous Oxide'))
)
SELECT y."year",
       (SELECT CAST(sum(cereal_measure_value) AS BIGINT) FROM crop_rows c
         WHERE c."year" = y."year" AND (c."year", c.country) IN (SELECT "year", country FROM eligible))
         AS sum_cereal_production_tonnes,
       (SELECT CAST(sum(climate_gas_indicator_value) AS DECIMAL(34,6)) FROM gas_rows g
         WHERE g."year" = y."year" AND (g."year", g.country) IN (SELECT "year", country FROM eligible))
         AS sum_gas_metric_tons
FROM (SELECT DISTINCT "year" FROM eligible) y
ORDER BY y."year"
"""

GAS_PANEL_BY_SECTOR_SQL = f"""
WITH {VIEW_CTES_SQL},
crop_panel AS (
  SELECT dt.data_year AS "year", dc.country_name AS country,
         max(f.cereal_measure_value) FILTER (WHERE dce.cereal_name = 'Barley') AS barley,
         max(f.cereal_measure_value) FILTER (WHERE dce.cereal_name = 'Maize') AS maize,
         max(f.cereal_measure_value) FILTER (WHERE dce.cereal_name = 'Wheat') AS wheat
  FROM int_fact_cereal_agg f
  JOIN dim_country dc ON f.country_id = dc.country_id
  JOIN dim_time dt ON f.time_id = dt.time_id
  JOIN dim_cereals dce ON f.cereal_id = dce.cereal_id
  WHERE dce.cereal_name IN ('Barley', 'Maize', 'Wheat')
    AND f.element_id IN (SELECT element_id FROM dim_element WHERE element_name = 'Production')
  GROUP BY 1, 2
),
gas_panel AS (
  SELECT "year", country,
         max(measure_value) FILTER (WHERE gas = 'CO2') AS carbon_dioxide,
         max(measure_value) FILTER (WHERE gas = 'CH4') AS methane,
         max(measure_value) FILTER (WHERE gas = 'N2O') AS nitrous_oxide
  FROM greenhouse_gas
  WHERE sector = 'Total including LUCF' AND gas IN ('CO2', 'CH4', 'N2O')
  GROUP BY 1, 2
)
SELECT c."year", c.country, barley, maize, wheat, carbon_dioxide, methane, nitrous_oxide
FROM crop_panel c JOIN gas_panel g ON c."year" = g."year" AND c.country = g.country
ORDER BY c."year", c.country
"""

CROP_CLIMATE_COEFFICIENTS_SQL = f"""
WITH {VIEW_CTES_SQL},
climate_panel AS (
  SELECT data_year, country_name,
         max(cereal_measure_value) FILTER (WHERE cereal_name = 'Barley') AS barley,
         max(cereal_measure_value) FILTER (WHERE cereal_name = 'Maize') AS maize,
         max(cereal_measure_value) FILTER (WHERE cereal_name = 'Wheat') AS wheat,
         max(climate_gas_indicator_value) FILTER (WHERE indicator_name = 'Mean Temperature') AS mean_temperature,
         max(climate_gas_indicator_value) FILTER (WHERE indicator_name = 'Precipitation') AS precipitation
  FROM star
  WHERE {_CROPS_WHERE} AND indicator_name IN ('Mean Temperature', 'Precipitation')
  GROUP BY 1, 2
)
SELECT 'Mean Temperature' AS indicator, {corr_sql('barley', 'mean_temperature')} AS barley,
       {corr_sql('maize', 'mean_temperature')} AS maize, {corr_sql('wheat', 'mean_temperature')} AS wheat
FROM climate_panel
UNION ALL
SELECT 'Precipitation', {corr_sql('barley', 'precipitation')}, {corr_sql('maize', 'precipitation')},
       {corr_sql('wheat', 'precipitation')}
FROM climate_panel
"""

CROP_PRODUCTION_TREND_SQL = f"""
WITH {VIEW_CTES_SQL},
prod AS (
  SELECT DISTINCT data_year AS "year", country_name AS country, cereal_name AS cereal,
         cereal_measure_value AS p
  FROM star WHERE {_CROPS_WHERE}
)
SELECT country, cereal, CAST(count(*) AS BIGINT) AS n_points,
       min(TRY_CAST("year" AS INTEGER)) AS first_year, max(TRY_CAST("year" AS INTEGER)) AS last_year,
       CASE WHEN min(TRY_CAST("year" AS INTEGER)) < max(TRY_CAST("year" AS INTEGER))
            THEN regr_slope(CAST(p AS DOUBLE), CAST(TRY_CAST("year" AS INTEGER) AS DOUBLE)) END AS slope,
       avg(CAST(p AS DOUBLE)) AS mean_production
FROM prod WHERE p IS NOT NULL
GROUP BY country, cereal
"""


def climate_anomalies(climate: DataFrame, window_years: int = 10) -> DataFrame:
    """National climate series with each year's departure from the country's own mean.

    Reads the climate staging table and keeps national rows (country equals
    location). Per country and measure: ``series_mean`` over all years,
    ``anomaly`` = value - series_mean, and ``rolling_mean`` over the
    ``window_years`` years ending at that year (a range on the year, so
    missing years shorten the window instead of reaching further back).
    Windows are partitioned by country and measure, whose size is bounded by
    the years of one series.
    """
    national = climate.where(F.col("country") == F.col("location")).select(
        "country", "measure_name", F.col("year").try_cast("int").alias("year"), "measure_value")
    series = Window.partitionBy("country", "measure_name")
    trailing = series.orderBy("year").rangeBetween(-(window_years - 1), 0)
    value = F.col("measure_value").cast("double")
    mean = F.avg(value).over(series)
    return national.select(
        "country", "measure_name", "year", "measure_value",
        mean.alias("series_mean"),
        (value - mean).alias("anomaly"),
        F.avg(value).over(trailing).alias("rolling_mean"))


def climate_anomalies_sql(window_years: int = 10) -> str:
    """DuckDB SQL for :func:`climate_anomalies` over the raw tables."""
    return f"""
WITH n AS (
  SELECT country, measure_name, TRY_CAST("year" AS INTEGER) AS "year", measure_value
  FROM ({CLEAN_CLIMATE_INDICATOR_SQL}) c WHERE country = location
)
SELECT country, measure_name, "year", measure_value,
       avg(CAST(measure_value AS DOUBLE)) OVER (PARTITION BY country, measure_name) AS series_mean,
       CAST(measure_value AS DOUBLE)
         - avg(CAST(measure_value AS DOUBLE)) OVER (PARTITION BY country, measure_name) AS anomaly,
       avg(CAST(measure_value AS DOUBLE)) OVER (PARTITION BY country, measure_name ORDER BY "year"
         RANGE BETWEEN {window_years - 1} PRECEDING AND CURRENT ROW) AS rolling_mean
FROM n
"""


CLIMATE_ANOMALIES_SQL = climate_anomalies_sql()
