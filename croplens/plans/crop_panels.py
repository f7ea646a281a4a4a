"""Crop statistics side by side: area, yield and production in fixed units, and production beside dry land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplens.plans.rainfall_places import dry_land_shares
from croplens.plans.reports import CROP_ELEMENT, CROPS

# Column, its element and the factor from each accepted unit.
YIELD_MEASURES = {
    "area_ha": ("Area harvested", {"ha": 1, "1000 ha": 1000}),
    "yield_hg_ha": ("Yield", {"hg/ha": 1}),
    "production_tonnes": (CROP_ELEMENT, {"tonnes": 1, "t": 1}),
}
HECTOGRAMS_PER_TONNE = 10_000


def crop_yield_panel(cereal: DataFrame) -> DataFrame:
    """Area, yield and production per country, item and year; where one is missing, it follows from the other two.

    The largest value counts where several are given. ``computed`` names the
    column that was filled. A value that would take a division by zero stays NULL.
    """
    usable = {name: F.coalesce(*(
        F.when((F.col("element") == element) & (F.col("unit") == unit), (F.col("value") * factor).cast("double"))
        for unit, factor in units.items())) for name, (element, units) in YIELD_MEASURES.items()}
    given = cereal.select("country", "item", F.col("year").cast("int").alias("year"), *(c.alias(name) for name, c in usable.items()))
    panel = given.where(F.coalesce(*YIELD_MEASURES).isNotNull()).groupBy("country", "item", "year").agg(
        *(F.max(name).alias(name) for name in YIELD_MEASURES))
    area, yields, production = map(F.col, YIELD_MEASURES)
    hectograms = production * HECTOGRAMS_PER_TONNE
    # Each is NULL unless both of the others are known.
    derived = dict(zip(YIELD_MEASURES, (F.try_divide(hectograms, yields), F.try_divide(hectograms, area),
                                        area * yields / HECTOGRAMS_PER_TONNE), strict=True))
    filled = F.coalesce(*(F.when(F.col(name).isNull() & value.isNotNull(), F.lit(name)) for name, value in derived.items()))
    return panel.select("country", "item", "year", *(F.coalesce(name, value).alias(name) for name, value in derived.items()),
                        filled.alias("computed"))


CROP_YIELD_PANEL_SQL = """
WITH usable AS (
  SELECT CASE WHEN area = 'United States of America' THEN 'United States' ELSE area END AS country, item, "year",
         max(CASE WHEN element = 'Area harvested' AND unit = 'ha' THEN value
                  WHEN element = 'Area harvested' AND unit = '1000 ha' THEN value * 1000 END) AS a,
         max(CASE WHEN element = 'Yield' AND unit = 'hg/ha' THEN value END) AS y,
         max(CASE WHEN element = 'Production' AND unit IN ('tonnes', 't') THEN value END) AS p
  FROM crop_records GROUP BY ALL
), filled AS (
  SELECT *, CASE WHEN a IS NULL AND y <> 0 THEN p * 10000 / y END AS a2,
         CASE WHEN y IS NULL AND a <> 0 THEN p * 10000 / a END AS y2,
         CASE WHEN p IS NULL THEN a * y / 10000 END AS p2
  FROM usable WHERE coalesce(a, y, p) IS NOT NULL
)
SELECT country, item, CAST("year" AS INTEGER) AS "year", coalesce(a, a2) AS area_ha, coalesce(y, y2) AS yield_hg_ha,
       coalesce(p, p2) AS production_tonnes,
       CASE WHEN a2 IS NOT NULL THEN 'area_ha' WHEN y2 IS NOT NULL THEN 'yield_hg_ha'
            WHEN p2 IS NOT NULL THEN 'production_tonnes' END AS computed
FROM filled
"""


def dry_year_crop_production(cereal: DataFrame, grid: DataFrame, cell_countries: DataFrame) -> DataFrame:
    """Production of each country's main crops, also relative to its straight-line trend, beside the dry share of its land.

    ``expected`` is NULL with a single year of production, ``ratio`` unless ``expected`` is above zero.
    """
    production = (cereal.where((F.col("element") == CROP_ELEMENT) & F.col("item").isin(*CROPS) & F.col("value").isNotNull())
                  .groupBy("country", F.col("item").alias("cereal"), F.col("year").cast("int").alias("year"))
                  .agg(F.max("value").cast("double").alias("production")))
    series = Window.partitionBy("country", "cereal")
    slope = F.regr_slope("production", "year").over(series)
    trend = F.avg("production").over(series) + slope * (F.col("year") - F.avg("year").over(series))
    expected = production.withColumn("expected", F.when(F.count(F.lit(1)).over(series) > 1, trend))
    return expected.join(dry_land_shares(grid, cell_countries), ["country", "year"]).select(
        "country", "cereal", "year", "dry_share", "production", "expected",
        F.when(F.col("expected") > 0, F.col("production") / F.col("expected")).alias("ratio"))
