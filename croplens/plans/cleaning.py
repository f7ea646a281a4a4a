"""Cleaning: raw exports into the four staging tables and the long/wide series.

Each function maps raw DataFrames to a clean DataFrame and does no I/O, so
callers decide whether to write, view or chain the result. The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables (registered
under their names); tests compare the two.

Staging tables:

* ``world_cities``      from :func:`clean_country_info`
* ``cereal_data``       from :func:`clean_cereal`
* ``greenhouse_gas``    from :func:`clean_greenhouse_gas`
* ``climate_indicator`` from :func:`clean_climate_indicator`
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.functions.numbers import DECIMAL_MEASURE
from croplens.functions.text import replace_values
from croplens.operators.joins import join_inner
from croplens.operators.projection import filter_in_list, normalize_column_names, project_rename
from croplens.operators.reshape import pivot_strict, unpivot
from croplens.operators.sets import sort_rows, union_by_name
from croplens.sources.lines import CLIMATE_MEASURES, label_climate_measures, parse_annual_series

# The four countries the warehouse reports on.
FOCUS_COUNTRIES = ("Brazil", "China", "India", "United States")
# Country spellings harmonized in the crop statistics.
CEREAL_COUNTRY_ALIASES = {"United States of America": "United States"}
# Code columns whose names have brackets in the exported files.
CEREAL_CODE_COLUMNS = {"area_code_(fao)": "area_code_fao", "item_code_(fao)": "item_code_fao"}
# Identifier columns of the wide greenhouse-gas export; all others are years.
GAS_ID_COLUMNS = ("country", "data_source", "sector", "gas", "unit")
# Identifier columns of the wide development-indicator export.
WB_ID_COLUMNS = ("series_name", "series_code", "country_name", "country_code")
# Series and label of the cereal production indicator.
WB_CEREAL_SERIES = "AGR.CRP.CERL.MT"
WB_CEREAL_MEASURE = "cereal_prod_tons"
# Series of the rainfall indicator.
WB_RAIN_SERIES = "AGR.RAIN.MM"
# Measure label of annual CO2 (with a digit zero, as the series has always been named).
CO2_MEASURE = "annual_c02_emissions"
# Measure labels of the wide weather table, by climate file prefix.
WEATHER_CLIMATE_MEASURES = {"tas_": ("mean_temperature_tons", None), "pr_": ("precipitation_celsius", None)}


def clean_country_info(cities: DataFrame, countries: Sequence[str] = FOCUS_COUNTRIES) -> DataFrame:
    """``world_cities``: distinct city names and total population per focus country.

    Country texts must match exactly. Population is summed over every row,
    repeats included; a country whose populations are all missing gets 0.
    One aggregation with map-side partial results, so a country holding most
    of the rows is combined before the shuffle.
    """
    return (filter_in_list(cities, "country", countries)
            .groupBy("country")
            .agg(F.count_distinct("city").alias("number_of_cities"),
                 F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("total_population")))


CLEAN_COUNTRY_INFO_SQL = """
SELECT country,
       CAST(count(DISTINCT city) AS BIGINT) AS number_of_cities,
       CAST(coalesce(sum(population), 0) AS BIGINT) AS total_population
FROM city_roster
WHERE country IN ('Brazil', 'China', 'India', 'United States')
GROUP BY country
"""


def clean_cereal(crops: DataFrame, aliases: Mapping[str, str] = CEREAL_COUNTRY_ALIASES) -> DataFrame:
    """``cereal_data``: one row per raw crop row, repeats kept, nothing filtered.

    Leaves out the domain, year code and flag columns, renames the FAO codes and
    area, harmonizes the listed country spellings (exact text only) and keeps
    the value as ``decimal(24,6)``. Column names may be those of the exported
    files, such as ``Area Code (FAO)``.
    """
    df = project_rename(normalize_column_names(crops), CEREAL_CODE_COLUMNS)
    return df.select(
        F.col("area_code_fao").cast("string").alias("country_id"),
        replace_values(F.col("area"), aliases).alias("country"),
        F.col("element_code").cast("string").alias("element_code"),
        F.col("element"),
        F.col("item_code_fao").cast("string").alias("item_id"),
        F.col("item"),
        F.col("year").cast("string").alias("year"),
        F.col("unit"),
        F.col("value").cast(DECIMAL_MEASURE).alias("value"),
    )


CLEAN_CEREAL_SQL = """
SELECT CAST(area_code_fao AS VARCHAR) AS country_id,
       CASE WHEN area = 'United States of America' THEN 'United States' ELSE area END AS country,
       CAST(element_code AS VARCHAR) AS element_code,
       element,
       CAST(item_code_fao AS VARCHAR) AS item_id,
       item,
       CAST("year" AS VARCHAR) AS "year",
       unit,
       CAST(value AS DECIMAL(24,6)) AS value
FROM crop_records
"""


def clean_greenhouse_gas(gas_wide: DataFrame, id_columns: Sequence[str] = GAS_ID_COLUMNS) -> DataFrame:
    """``greenhouse_gas``: the wide export unpivoted to one value per row and year column.

    Every column other than the identifiers is a year column named ``yr<YYYY>``,
    whatever the set of years. Missing markers (``N/A``, empty, non-numeric)
    become NULL rows rather than disappearing; ``data_source`` is dropped.
    """
    df = normalize_column_names(gas_wide)
    years = [c for c in df.columns if c not in id_columns]
    keep = [c for c in id_columns if c != "data_source"]
    long = unpivot(df.select(*keep, *years), keep, years, "__col", "__cell", "string")
    return long.select(
        "country", "sector", "gas", "unit",
        F.regexp_replace(F.col("__col"), r"^yr", "").alias("year"),
        F.col("__cell").try_cast(DECIMAL_MEASURE).alias("measure_value"),
    )


def clean_greenhouse_gas_sql(year_columns: Sequence[str]) -> str:
    """DuckDB SQL for :func:`clean_greenhouse_gas`, given the export's year columns.

    A map of column name to cell keeps NULL cells, which DuckDB's ``UNPIVOT``
    would drop.
    """
    cols = ", ".join(f"'{c}': \"{c}\"" for c in year_columns)
    return f"""
SELECT country, sector, gas, unit,
       regexp_replace(k, '^yr', '') AS "year",
       TRY_CAST(v AS DECIMAL(24,6)) AS measure_value
FROM (SELECT country, sector, gas, unit, unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v
      FROM (SELECT country, sector, gas, unit, MAP {{{cols}}} AS m FROM emission_history))
"""


# Year columns of the greenhouse-gas export: yr2019 down to yr1990.
GAS_YEAR_COLUMNS = tuple(f"yr{y}" for y in range(2019, 1989, -1))
CLEAN_GREENHOUSE_GAS_SQL = clean_greenhouse_gas_sql(GAS_YEAR_COLUMNS)


def clean_climate_indicator(lines: DataFrame,
                            labels: Mapping[str, tuple[str, str | None]] = CLIMATE_MEASURES) -> DataFrame:
    """``climate_indicator``: every annual climate file as long rows.

    One row per data line and location, empty cells kept as NULL; the country
    is the file's first location; measure and unit come from the file prefix.
    Fails the job on a file without exactly one header line.
    """
    parsed = label_climate_measures(parse_annual_series(lines), labels)
    return parsed.select("year", "country", "location", "measure_value", "measure_name", "unit")


# DuckDB form of the climate parse, shared by the SQL of several jobs.
CLIMATE_CELLS_SQL = """
WITH hdr AS (
  SELECT file_name, max(line) AS header, count(*) AS n_headers
  FROM climate_file_lines WHERE line_no = 2 GROUP BY file_name
), split AS (
  SELECT d.file_name,
         list_transform(regexp_extract_all(',' || h.header, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                     THEN replace(substr(c, 2, length(c) - 2), '""', '"') ELSE c END) AS hdr,
         list_transform(regexp_extract_all(',' || d.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                     THEN replace(substr(c, 2, length(c) - 2), '""', '"') ELSE c END) AS val
  FROM climate_file_lines d JOIN hdr h USING (file_name)
  WHERE d.line_no > 2 AND trim(d.line) <> ''
), pos AS (
  SELECT file_name, hdr, val, unnest(generate_series(2, len(hdr))) AS i FROM split
)
SELECT file_name, val[1] AS "year", hdr[2] AS country, hdr[i] AS location,
       TRY_CAST(val[i] AS DECIMAL(24,6)) AS measure_value
FROM pos
"""

CLEAN_CLIMATE_INDICATOR_SQL = f"""
SELECT "year", country, location, measure_value,
       CASE WHEN starts_with(file_name, 'tas_') THEN 'Mean Temperature'
            WHEN starts_with(file_name, 'pr_') THEN 'Precipitation' END AS measure_name,
       CASE WHEN starts_with(file_name, 'tas_') THEN 'Tonnes'
            WHEN starts_with(file_name, 'pr_') THEN 'Celcius' END AS unit
FROM ({CLIMATE_CELLS_SQL}) c
"""


def world_bank_long(wb_wide: DataFrame, countries: Sequence[str] | None = FOCUS_COUNTRIES,
                    series_code: str = WB_CEREAL_SERIES, measure_name: str = WB_CEREAL_MEASURE,
                    id_columns: Sequence[str] = WB_ID_COLUMNS) -> DataFrame:
    """One development-indicator series as a long series per country and year.

    Keeps rows of ``series_code`` (and of ``countries`` unless None); every
    column after the identifiers is a year column ``yr<YYYY>``. ``..`` and
    empty cells are NULL. Footer rows carry no series code and never match.
    Ordered by location and year.
    """
    df = normalize_column_names(wb_wide)
    cond = F.col("series_code") == F.lit(series_code)
    if countries is not None:
        cond = cond & F.col("country_name").isin(list(countries))
    years = [c for c in df.columns if c not in id_columns]
    kept = df.where(cond).select("country_name", *years)
    long = unpivot(kept, ["country_name"], years, "__col", "__cell", "string")
    out = long.select(
        F.col("country_name").alias("location"),
        F.regexp_extract(F.col("__col"), r"([0-9]+)", 1).try_cast("int").alias("year"),
        F.col("__cell").try_cast(DECIMAL_MEASURE).alias("measure_value"),
        F.lit(measure_name).alias("measure_name"),
    )
    return sort_rows(out, ["location", "year"])


def world_bank_long_sql(year_columns: Sequence[str], countries: Sequence[str] | None = FOCUS_COUNTRIES,
                        series_code: str = WB_CEREAL_SERIES, measure_name: str = WB_CEREAL_MEASURE) -> str:
    """DuckDB SQL for :func:`world_bank_long`, given the export's year columns."""
    cols = ", ".join(f"'{c}': \"{c}\"" for c in year_columns)
    where = f"series_code = '{series_code}'"
    if countries is not None:
        where += " AND country_name IN (" + ", ".join(f"'{c}'" for c in countries) + ")"
    return f"""
SELECT country_name AS location,
       CAST(regexp_extract(k, '([0-9]+)', 1) AS INTEGER) AS "year",
       TRY_CAST(v AS DECIMAL(24,6)) AS measure_value,
       '{measure_name}' AS measure_name
FROM (SELECT country_name, unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v
      FROM (SELECT country_name, MAP {{{cols}}} AS m FROM wb_series_wide WHERE {where}))
ORDER BY location, "year"
"""


WB_YEAR_COLUMNS = ("yr1990", "yr2000", "yr2011", "yr2012", "yr2013", "yr2014", "yr2015",
                   "yr2016", "yr2017", "yr2018", "yr2019", "yr2020")
WORLD_BANK_LONG_SQL = world_bank_long_sql(WB_YEAR_COLUMNS)


def co2_long(co2: DataFrame, measure_name: str = CO2_MEASURE) -> DataFrame:
    """Annual CO2 per entity in the long measure layout of the climate series.

    Every entity is kept, aggregates included; country and location are both
    the entity. A single-measure unpivot is a projection.
    """
    df = normalize_column_names(co2)
    return df.select(
        F.col("year").cast("int").alias("year"),
        F.col("entity").alias("country"),
        F.col("entity").alias("location"),
        F.lit(measure_name).alias("measure_name"),
        F.col("annual_co2_emissions").cast("double").alias("measure_value"),
    )


CO2_LONG_SQL = """
SELECT CAST("year" AS INTEGER) AS "year", entity AS country, entity AS location,
       'annual_c02_emissions' AS measure_name, CAST(annual_co2_emissions AS DOUBLE) AS measure_value
FROM co2_annual
"""


def weather_wide(co2: DataFrame, climate_lines: DataFrame) -> DataFrame:
    """Annual CO2, temperature and precipitation pivoted to one row per place and year.

    CO2 rows (country = location = entity) meet the national rows of the
    climate file of the same country on the shared (country, location, year)
    key. Two values for one cell fail the job.
    """
    climate = label_climate_measures(parse_annual_series(climate_lines), WEATHER_CLIMATE_MEASURES)
    climate_long = climate.where(F.col("measure_name").isNotNull()).select(
        "country", "location", F.col("year").try_cast("int").alias("year"),
        "measure_name", F.col("measure_value").cast("double").alias("measure_value"))
    long = union_by_name([co2_long(co2), climate_long])
    measures = [CO2_MEASURE, "mean_temperature_tons", "precipitation_celsius"]
    return pivot_strict(long, ["country", "location", "year"], "measure_name", "measure_value", measures)


WEATHER_WIDE_SQL = f"""
WITH long AS (
  SELECT country, location, "year", measure_name, measure_value FROM ({CO2_LONG_SQL})
  UNION ALL
  SELECT country, location, TRY_CAST("year" AS INTEGER) AS "year",
         CASE WHEN starts_with(file_name, 'tas_') THEN 'mean_temperature_tons'
              ELSE 'precipitation_celsius' END AS measure_name,
         CAST(measure_value AS DOUBLE) AS measure_value
  FROM ({CLIMATE_CELLS_SQL}) c
  WHERE starts_with(file_name, 'tas_') OR starts_with(file_name, 'pr_')
)
SELECT country, location, "year",
       max(measure_value) FILTER (WHERE measure_name = 'annual_c02_emissions') AS annual_c02_emissions,
       max(measure_value) FILTER (WHERE measure_name = 'mean_temperature_tons') AS mean_temperature_tons,
       max(measure_value) FILTER (WHERE measure_name = 'precipitation_celsius') AS precipitation_celsius
FROM long
GROUP BY country, location, "year"
"""


def cereal_wide(wb_long: DataFrame) -> DataFrame:
    """Cereal production pivoted to one row per country and year; a duplicate cell fails."""
    return pivot_strict(wb_long, ["location", "year"], "measure_name", "measure_value",
                        [WB_CEREAL_MEASURE])


CEREAL_WIDE_SQL = f"""
SELECT location, "year", max(measure_value) AS cereal_prod_tons
FROM ({WORLD_BANK_LONG_SQL}) w
GROUP BY location, "year"
"""


def indicator_metadata_clean(meta: DataFrame) -> DataFrame:
    """Indicator metadata with snake-case column names; values untouched."""
    return normalize_column_names(meta)


INDICATOR_METADATA_CLEAN_SQL = "SELECT * FROM indicator_meta"


def rainfall_source_comparison(export_long: DataFrame, climate: DataFrame) -> DataFrame:
    """National rainfall of the development-indicator export against climate-file precipitation.

    ``export_long`` is :func:`world_bank_long` of the rainfall series (all
    countries); ``climate`` is the climate staging table, of which national
    precipitation rows are used. Pairs are matched on exact country text and
    year; only pairs with both values present are returned.
    """
    export = export_long.where(F.col("measure_value").isNotNull()).select(
        F.col("location").alias("country"), "year", F.col("measure_value").alias("export_mm"))
    nat = climate.where((F.col("measure_name") == "Precipitation") & (F.col("country") == F.col("location"))
                        & F.col("measure_value").isNotNull()).select(
        "country", F.col("year").try_cast("int").alias("year"), F.col("measure_value").alias("climate_mm"))
    joined = join_inner(export, nat, ["country", "year"])
    return joined.select("country", "year", "export_mm", "climate_mm",
                         (F.col("export_mm") - F.col("climate_mm")).cast("decimal(25,6)").alias("difference"))


RAINFALL_SOURCE_COMPARISON_SQL = f"""
WITH export AS ({world_bank_long_sql(WB_YEAR_COLUMNS, None, WB_RAIN_SERIES, 'rainfall_mm')}),
climate AS ({CLEAN_CLIMATE_INDICATOR_SQL})
SELECT e.location AS country, e."year", e.measure_value AS export_mm, c.measure_value AS climate_mm,
       CAST(e.measure_value - c.measure_value AS DECIMAL(25,6)) AS difference
FROM export e
JOIN climate c ON e.location = c.country AND e."year" = TRY_CAST(c."year" AS INTEGER)
WHERE c.measure_name = 'Precipitation' AND c.country = c.location
  AND e.measure_value IS NOT NULL AND c.measure_value IS NOT NULL
"""
