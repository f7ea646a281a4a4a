"""Data checks and profiles run before or beside the warehouse load.

Checks are grouped aggregations with map-side partial results. Flagged
rows are reported from the aggregated groups (one row per distinct flagged row
with its count), so a key holding a large share of the data is combined before
the shuffle instead of being sent whole to one task. Only station months are
compared as they are, since few of them have more than one record.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplens.plans.cleaning import CLEAN_CLIMATE_INDICATOR_SQL
from croplens.plans.precipitation import valid_station_records
from croplens.plans.precipitation import STATION_RECORDS_SQL
from croplens.sources.lines import GRID_MONTHS, parse_grid_lines

# Units expected in the crop statistics.
EXPECTED_UNITS = ("ha", "hg/ha", "tonnes")
# Key of a crop statistic.
CROP_KEY = ("area_code_fao", "element_code", "item_code_fao", "year")
# Names of the crop checks, in report order.
CROP_CHECKS = ("repeated_row", "conflicting_key", "null_value", "unexpected_unit", "mixed_unit_element")
# Largest allowed gap between a grid line's annual total and its monthly sum.
GRID_TOLERANCE = 0.7


def crop_records_flagged(crops: DataFrame) -> DataFrame:
    """Distinct crop rows flagged by a check, with ``check_name`` first and ``flagged_rows`` last.

    ``flagged_rows`` is how many input rows that distinct row stands for in the
    check, so fully repeated rows are stored once with their count instead of
    being copied out.

    * ``repeated_row``: copies beyond the first of fully identical rows (NULLs equal)
    * ``conflicting_key``: rows whose key occurs with two or more different rows
    * ``null_value``: rows without a value
    * ``unexpected_unit``: rows whose unit is not one of the expected units
    * ``mixed_unit_element``: rows of an element reported in two or more units
    """
    cols = crops.columns
    grouped = crops.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    key_variants = grouped.groupBy(*CROP_KEY).agg(F.count(F.lit(1)).alias("__variants"))
    element_units = grouped.groupBy(F.col("element").alias("__element")).agg(
        F.count_distinct("unit").alias("__units"))
    g = (grouped.join(key_variants, list(CROP_KEY), "left")
         .join(element_units, F.col("element").eqNullSafe(F.col("__element")), "left")
         .select(*cols, "__n", "__variants", "__units"))
    unit_ok = F.col("unit").isin(list(EXPECTED_UNITS))
    counts = {
        "repeated_row": F.col("__n") - 1,
        "conflicting_key": F.when(F.col("__variants") >= 2, F.col("__n")).otherwise(0),
        "null_value": F.when(F.col("value").isNull(), F.col("__n")).otherwise(0),
        "unexpected_unit": F.when(F.coalesce(unit_ok, F.lit(False)), 0).otherwise(F.col("__n")),
        "mixed_unit_element": F.when(F.coalesce(F.col("__units"), F.lit(0)) >= 2, F.col("__n")).otherwise(0),
    }
    per_check = g.select(*cols, F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), expr.alias("n")) for name, expr in counts.items()
    ])).alias("__c")).where(F.col("__c.n") > 0)
    return per_check.select(F.col("__c.check_name").alias("check_name"), *cols,
                            F.col("__c.n").cast("bigint").alias("flagged_rows"))


def crop_records_check_counts(flagged: DataFrame) -> DataFrame:
    """Rows flagged per check, zero counts included, from the flagged rows."""
    names = flagged.sparkSession.createDataFrame([(n,) for n in CROP_CHECKS], "check_name string")
    counts = flagged.groupBy("check_name").agg(F.sum("flagged_rows").cast("bigint").alias("rows"))
    return names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def station_conflicting_months(stations: DataFrame) -> DataFrame:
    """Station months reported with two or more different valid values.

    One pass over the records, which are shuffled once, by station and month,
    so a hot station is spread over its months. Distinct values and sources
    are counted only for months whose smallest and largest value differ.
    """
    month = Window.partitionBy("gcn_identifier", "year_month")
    differing = valid_station_records(stations).withColumns({
        "min_value": F.min("precipitation_value").over(month),
        "max_value": F.max("precipitation_value").over(month)}).where("min_value < max_value")
    return differing.groupBy("gcn_identifier", "year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.count_distinct("precipitation_value").cast("bigint").alias("n_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.count_distinct("source_index").cast("bigint").alias("n_sources"))


def approx_station_precip_quantiles(stations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of valid monthly values per country prefix.

    ``percentile_approx`` keeps a mergeable sketch per partition, so each
    prefix costs a bounded amount of memory however many rows it holds; its
    rank error is at most ``n / accuracy``.
    """
    valid = valid_station_records(stations)
    out = valid.groupBy(F.substring("gcn_identifier", 1, 2).alias("prefix")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
        F.percentile_approx("precipitation_value", [0.5, 0.9], accuracy).alias("__q"))
    return out.select("prefix", "n_values", F.col("__q")[0].cast("bigint").alias("p50"),
                      F.col("__q")[1].cast("bigint").alias("p90"))


def approx_city_counts(cities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct city names (HyperLogLog++) and exact row count per country text."""
    return cities.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.approx_count_distinct("city", rsd).cast("double").alias("approx_cities"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def grid_overall_mismatch(lines: DataFrame, tolerance: float = GRID_TOLERANCE) -> DataFrame:
    """Grid lines whose annual total differs from the monthly sum by more than ``tolerance``.

    Sums and differences are exact: the numbers are read as decimals, not
    binary doubles, so a 0.1 step never turns into 0.0999999.
    """
    parsed = parse_grid_lines(lines, decimal_type="decimal(28,8)").where("__ok")
    month_sum = None
    for m in GRID_MONTHS:
        month_sum = F.col(m) if month_sum is None else month_sum + F.col(m)
    diff = F.col("overall") - month_sum
    return parsed.select(
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
        "year",
        F.col("overall").cast("double").alias("overall"),
        month_sum.cast("double").alias("month_sum"),
        diff.cast("double").alias("difference"),
        F.abs(diff).alias("__abs"),
    ).where(F.col("__abs") > F.lit(tolerance).cast("decimal(28,8)")).drop("__abs")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

STATION_CONFLICTING_MONTHS_SQL = f"""
SELECT gcn_identifier, year_month, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(DISTINCT precipitation_value) AS BIGINT) AS n_values,
       min(precipitation_value) AS min_value, max(precipitation_value) AS max_value,
       CAST(count(DISTINCT source_index) AS BIGINT) AS n_sources
FROM ({STATION_RECORDS_SQL}) r
WHERE precipitation_value <> -9999 AND qc_flag IS NULL
GROUP BY gcn_identifier, year_month
HAVING count(DISTINCT precipitation_value) >= 2
"""

CROP_RECORDS_CHECKS_SQL = """
WITH g AS (
  SELECT *, count(*) AS n FROM crop_records GROUP BY ALL
), k AS (
  SELECT area_code_fao, element_code, item_code_fao, "year", count(*) AS variants FROM g GROUP BY ALL
), e AS (
  SELECT element, count(DISTINCT unit) AS units FROM crop_records GROUP BY element
), c AS (
  SELECT
    coalesce((SELECT sum(n - 1) FROM g), 0) AS repeated_row,
    coalesce((SELECT sum(g.n) FROM g JOIN k USING (area_code_fao, element_code, item_code_fao, "year")
      WHERE k.variants >= 2), 0) AS conflicting_key,
    (SELECT count(*) FROM crop_records WHERE value IS NULL) AS null_value,
    (SELECT count(*) FROM crop_records WHERE unit IS NULL OR unit NOT IN ('ha', 'hg/ha', 'tonnes'))
      AS unexpected_unit,
    (SELECT count(*) FROM crop_records r JOIN e ON r.element IS NOT DISTINCT FROM e.element
      WHERE e.units >= 2) AS mixed_unit_element
)
SELECT check_name, CAST(coalesce(rows, 0) AS BIGINT) AS rows
FROM (UNPIVOT c ON repeated_row, conflicting_key, null_value, unexpected_unit, mixed_unit_element
      INTO NAME check_name VALUE rows)
"""

APPROX_CITY_ROWS_SQL = """
SELECT country, CAST(count(DISTINCT city) AS DOUBLE) AS approx_cities, CAST(count(*) AS BIGINT) AS rows
FROM city_roster WHERE country IS NOT NULL GROUP BY country
"""


# Names that differ in more than letter case and outer spaces, folded.
COUNTRY_SYNONYMS = {"united states of america": "united states"}


def country_name_audit(names: Mapping[str, DataFrame], synonyms: Mapping[str, str] = COUNTRY_SYNONYMS) -> DataFrame:
    """Country texts that joins on exact names would lose: those spelled in two or more ways within or between sources.

    ``names`` gives each source's rows with a column ``country``; NULLs are
    ignored. Texts are folded by lower-casing A-Z and removing outer spaces.
    Rows are counted before they are brought together, so only distinct texts meet.
    """
    counted = reduce(DataFrame.unionByName, (
        rows.where("country is not null").groupBy("country").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(source))
        for source, rows in names.items()))
    folded = F.translate(F.trim("country"), ascii_uppercase, ascii_lowercase)
    for text, name in synonyms.items():
        folded = F.when(folded == text, F.lit(name)).otherwise(folded)
    alike = Window.partitionBy("folded_name")
    return counted.withColumn("folded_name", folded).withColumn(
        "spellings", F.size(F.collect_set("country").over(alike)).cast("bigint")).where("spellings > 1").select(
        "folded_name", "source", "country", "rows", "spellings")


COUNTRY_NAME_AUDIT_SQL = f"""
WITH texts AS (
  SELECT 'city_roster' AS source, country FROM city_roster
  UNION ALL SELECT 'emission_history', country FROM emission_history
  UNION ALL SELECT 'cell_countries', country FROM cell_countries
  UNION ALL SELECT 'crop_records', area FROM crop_records
  UNION ALL SELECT 'wb_series_wide', country_name FROM wb_series_wide
  UNION ALL SELECT 'co2_annual', entity FROM co2_annual
  UNION ALL SELECT 'climate_file_lines', country FROM ({CLEAN_CLIMATE_INDICATOR_SQL}) c
), folded AS (
  SELECT *, translate(trim(country, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS f FROM texts WHERE country IS NOT NULL
), named AS (
  SELECT source, country, CASE WHEN f = 'united states of america' THEN 'united states' ELSE f END AS folded_name FROM folded
), variants AS (
  SELECT folded_name, count(DISTINCT country) AS spellings FROM named GROUP BY folded_name
)
SELECT folded_name, source, country, count(*) AS "rows", spellings
FROM named JOIN variants USING (folded_name) WHERE spellings > 1 GROUP BY ALL
"""
