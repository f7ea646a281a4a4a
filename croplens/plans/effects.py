"""How emissions, rainfall and temperature together relate to crop production: least squares by country and crop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.plans.reports import CROP_ELEMENT, CROPS

FOCUS_COUNTRIES = ("Brazil", "China", "India", "United States")
FIRST_YEAR = 2000
# Columns of the wide weather table by measure; the units in their names are historical.
WEATHER_COLUMNS = {"emissions": "annual_c02_emissions", "precipitation": "precipitation_celsius",
                   "temperature": "mean_temperature_tons"}
# A measure counts as a combination of the others when less than this share of its variance is its own.
INDEPENDENT_SHARE = 1e-9


def least_squares(rows: DataFrame, keys: list[str], target: str, measures: tuple[str, str, str]) -> DataFrame:
    """Per group: n, intercept, one effect per measure and r_squared of the fit with an intercept.

    Only moments are kept per group, so any number of rows combines before the
    shuffle. The fit is NULL with fewer than four rows, a constant target or
    measure, or a measure that the others determine.
    """
    names = (*measures, target)
    moments = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *(F.avg(c).alias(f"mean_{c}") for c in names),
        *(F.stddev_pop(c).alias(f"sd_{c}") for c in names),
        F.least(*((F.min(c) < F.max(c)).cast("int") for c in names)).alias("all_vary"),
        *(F.covar_pop(a, b).alias(f"cov_{a}_{b}") for i, a in enumerate(names) for b in names[i + 1 :]))

    def corr(a: str, b: str) -> F.Column:
        pair = (a, b) if names.index(a) < names.index(b) else (b, a)
        return F.try_divide(F.col("cov_{}_{}".format(*pair)), F.col(f"sd_{a}") * F.col(f"sd_{b}"))

    x, y, z = measures
    between = {"xy": corr(x, y), "xz": corr(x, z), "yz": corr(y, z), **{m: corr(m, target) for m in measures}}
    c = moments.select("*", *(value.alias(f"r_{name}") for name, value in between.items()))
    xy, xz, yz = (F.col(f"r_{pair}") for pair in ("xy", "xz", "yz"))
    tx, ty, tz = (F.col(f"r_{m}") for m in measures)
    own = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    # Effects in standard deviations, by the inverse of the measures' correlations.
    solved = (tx * (1 - yz * yz) + ty * (xz * yz - xy) + tz * (xy * yz - xz),
              tx * (xz * yz - xy) + ty * (1 - xz * xz) + tz * (xy * xz - yz),
              tx * (xy * yz - xz) + ty * (xy * xz - yz) + tz * (1 - xy * xy))
    usable = (F.col("n") >= 4) & (F.col("all_vary") == 1) & (own > INDEPENDENT_SHARE)
    fitted = c.select("*", *(F.when(usable, F.try_divide(s, own)).alias(f"b_{m}") for s, m in zip(solved, measures, strict=True)))
    effect = {m: F.try_divide(F.col(f"b_{m}") * F.col(f"sd_{target}"), F.col(f"sd_{m}")) for m in measures}
    explained = sum((F.col(f"b_{m}") * F.col(f"r_{m}") for m in measures), F.lit(0.0))
    return fitted.select(
        *keys, "n", (F.col(f"mean_{target}") - sum((effect[m] * F.col(f"mean_{m}") for m in measures), F.lit(0.0))).alias("intercept"),
        *(effect[m].alias(f"{m}_effect") for m in measures),
        F.when(explained.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), explained))).alias("r_squared"))


def crop_climate_effects(cereal: DataFrame, weather: DataFrame) -> DataFrame:
    """Production of each focus country's main crops since 2000, fitted on emissions, precipitation and temperature."""
    wanted = (F.col("country").isin(*FOCUS_COUNTRIES) & F.col("item").isin(*CROPS) & (F.col("element") == CROP_ELEMENT)
              & (F.col("year").cast("int") >= FIRST_YEAR))
    production = cereal.where(wanted).groupBy(
        "country", F.col("item").alias("cereal"), F.col("year").cast("int").alias("year")).agg(
        F.max("value").cast("double").alias("production"))
    national = weather.where("country = location").select(
        "country", F.col("year").cast("int").alias("year"),
        *(F.col(c).cast("double").alias(name) for name, c in WEATHER_COLUMNS.items()))
    rows = production.join(national, ["country", "year"]).na.drop()
    return least_squares(rows, ["country", "cereal"], "production", tuple(WEATHER_COLUMNS)).withColumnRenamed("n", "n_years")
