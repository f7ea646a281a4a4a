"""A hand-computed miniature warehouse: one country, element Production, one sector, no climate rows.

    year  Barley Maize Wheat  CO2 CH4 N2O
    2015    -     -     -      7   -   -
    2016    1    30     5     10   1   6
    2017    2    20     5     20   3   4
    2018    3    10     5     30   2   2
    2019    4     -     -      -   -   -
"""

import decimal
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from croplens.plans import reports, warehouse
from croplens.plans.loading import STAGING_SCHEMAS

CROPS = {"Barley": {2016: 1, 2017: 2, 2018: 3, 2019: 4}, "Maize": {2016: 30, 2017: 20, 2018: 10},
         "Wheat": {2016: 5, 2017: 5, 2018: 5}}
GASES = {"CO2": {2015: 7, 2016: 10, 2017: 20, 2018: 30}, "CH4": {2016: 1, 2017: 3, 2018: 2},
         "N2O": {2016: 6, 2017: 4, 2018: 2}}


@pytest.fixture(scope="module")
def mini(spark):
    cereal = [("21", "Brazil", "5510", "Production", str(i), item, str(y), "tonnes", decimal.Decimal(v))
              for i, (item, series) in enumerate(CROPS.items()) for y, v in series.items()]
    gas = [("Brazil", "Agriculture", g, "MtCO₂e", str(y), decimal.Decimal(v))
           for g, series in GASES.items() for y, v in series.items()]
    st = warehouse.Staging(
        cereal_data=spark.createDataFrame(cereal, STAGING_SCHEMAS["cereal_data"]),
        greenhouse_gas=spark.createDataFrame(gas, STAGING_SCHEMAS["greenhouse_gas"]),
        climate_indicator=spark.createDataFrame([], STAGING_SCHEMAS["climate_indicator"]),
        world_cities=spark.createDataFrame([("Brazil", 3, 100)], STAGING_SCHEMAS["world_cities"]),
    )
    return warehouse.assemble(st)


def test_row_counts(mini):
    assert mini.dim_time.count() == 5
    assert mini.int_fact_cereal_agg.count() == 10
    assert mini.int_fact_climate_agg.count() == 10
    assert mini.fact_cereal_and_climate.count() == 28
    assert reports.cereal_prod_gas_unit(mini).count() == 27
    assert reports.cereal_prod(mini).count() == 10
    assert reports.gas_unit(mini).count() == 9
    assert reports.sum_cereal_gas(mini).count() == 3
    assert reports.correlations(mini).count() == 3


def test_inflated_and_once_totals(mini):
    inflated = {r.year: (r.sum_cereal_production_tonnes, float(r.sum_gas_metric_tons))
                for r in reports.sum_cereal_gas(mini).collect()}
    assert inflated == {"2016": (108, 51.0), "2017": (81, 81.0), "2018": (54, 102.0)}
    once = {r.year: (r.sum_cereal_production_tonnes, float(r.sum_gas_metric_tons))
            for r in reports.cereal_gas_totals_once(mini).collect()}
    assert once == {"2016": (36, 17.0), "2017": (27, 27.0), "2018": (18, 34.0)}


def test_coefficient_matrix(mini):
    panel = reports.correlations(mini, sort=False)
    got = {r.gas: (r.barley, r.maize, r.wheat) for r in reports.coefficients(panel).collect()}
    assert got["C02"][0] == pytest.approx(1.0) and got["C02"][1] == pytest.approx(-1.0)
    assert got["CH4"][0] == pytest.approx(0.5) and got["CH4"][1] == pytest.approx(-0.5)
    assert got["N20"][0] == pytest.approx(-1.0) and got["N20"][1] == pytest.approx(1.0)
    assert all(v[2] is None for v in got.values())
    assert reports.wheat_coefficients(panel).collect()[0].wheat_gases is None
    assert reports.wheat_coefficients(panel).count() == 1
    assert reports.barley_coefficients(panel).count() == 3


def test_report_shortcuts_equal_star_forms(mini):
    # cereal_prod equals the same tuples taken from the crop partial fact alone
    names = (mini.int_fact_cereal_agg.join(mini.dim_cereals, "cereal_id").join(mini.dim_time, "time_id")
             .join(mini.dim_country, "country_id").join(mini.dim_element.select("element_id", "element_name"),
                                                        "element_id")
             .where(F.col("cereal_name").isin("Barley", "Maize", "Wheat") & (F.col("element_name") == "Production"))
             .select("data_year", "country_name", "cereal_name", "cereal_measure_value").distinct())
    assert sorted(map(tuple, names.collect())) == sorted(map(tuple, reports.cereal_prod(mini).collect()))
    # the panel equals the crop pivot inner-joined to the gas pivot
    crop = reports._crop_panel(mini)
    gas = (mini.int_fact_climate_agg.join(mini.dim_climate_gas.select("indicator_id", "indicator_name"), "indicator_id")
           .join(mini.dim_time, "time_id").join(mini.dim_country, "country_id")
           .groupBy(F.col("data_year").alias("year"), F.col("country_name").alias("country"))
           .agg(*[F.max(F.when(F.col("indicator_name") == n, F.col("climate_gas_indicator_value"))).alias(c)
                  for n, c in reports.GASES.items()]))
    shortcut = crop.join(gas, ["year", "country"])
    cols = ["year", "country", "barley", "maize", "wheat", "carbon_dioxide", "methane", "nitrous_oxide"]
    assert sorted(map(tuple, shortcut.select(*cols).collect())) == \
        sorted(map(tuple, reports.correlations(mini).select(*cols).collect()))


def test_key_integrity_is_clean(mini):
    rows = warehouse.key_integrity(mini).collect()
    assert len(rows) == 19
    assert all(r.violations == 0 for r in rows)


def test_key_integrity_counts_violations(mini):
    # 2019 is missing from the years; Brazil is there twice, and one country has no key
    nameless = mini.dim_country.withColumn("country_id", F.lit(None).cast("string"))
    broken = replace(mini, dim_time=mini.dim_time.where("data_year <> '2019'"),
                     dim_country=mini.dim_country.union(mini.dim_country).union(nameless))
    found = {(r.kind, r.table_name, r.column_name): r.violations
             for r in warehouse.key_integrity(broken).where("violations > 0").collect()}
    assert found == {("primary", "dim_country", "country_id"): 3, ("foreign", "int_fact_cereal_agg", "time_id"): 1,
                     ("foreign", "fact_cereal_and_climate", "time_id"): 1}


def test_spot_check_and_dimensions(mini):
    rows = {tuple(r)[:6] + (r[6], int(r[7])) for r in warehouse.fact_spot_check(mini, "2016", cereal="Barley").collect()}
    first = ("2016", "Production", "tonnes")
    assert rows == {(*first, "Carbon Dioxide", "CO2", "MtCO₂e", 1, 10), (*first, "Methane", "CH4", "MtCO₂e", 1, 1),
                    (*first, "Nitrous Oxide", "N2O", "MtCO₂e", 1, 6)}
    assert [tuple(r)[1:] for r in mini.dim_country.collect()] == [("Brazil", 3, 100)]
    assert {r.cereal_name for r in mini.dim_cereals.collect()} == {"Barley", "Maize", "Wheat"}


def test_element_with_two_units_duplicates_its_key(spark):
    cereal = [("1", "Brazil", "5419", "Yield", "1", "Barley", "2016", "hg/ha", decimal.Decimal(1)),
              ("1", "Brazil", "5419", "Yield", "1", "Barley", "2017", "1000 ha", decimal.Decimal(2))]
    df = spark.createDataFrame(cereal, STAGING_SCHEMAS["cereal_data"])
    dim = warehouse.dim_element(df).collect()
    assert len(dim) == 2 and dim[0].element_id == dim[1].element_id
    assert {r.unit: r.unit_descr for r in dim} == {"hg/ha": "hectogram per hectar", "1000 ha": None}


def test_sector_panel_uses_one_sector(spark):
    cereal = [("21", "Brazil", "5510", "Production", "1", "Wheat", "2016", "tonnes", decimal.Decimal(5))]
    gas = [("Brazil", "Agriculture", "CO2", "MtCO₂e", "2016", decimal.Decimal(3)),
           ("Brazil", "Energy", "CO2", "MtCO₂e", "2016", decimal.Decimal(9))]
    st = warehouse.Staging(
        cereal_data=spark.createDataFrame(cereal, STAGING_SCHEMAS["cereal_data"]),
        greenhouse_gas=spark.createDataFrame(gas, STAGING_SCHEMAS["greenhouse_gas"]),
        climate_indicator=spark.createDataFrame([], STAGING_SCHEMAS["climate_indicator"]),
        world_cities=spark.createDataFrame([], STAGING_SCHEMAS["world_cities"]),
    )
    wh = warehouse.assemble(st)
    mixed = reports.correlations(wh).first()
    one = reports.gas_panel_by_sector(wh, "Agriculture").first()
    assert (mixed.wheat, float(mixed.carbon_dioxide)) == (5, 9.0)
    assert (one.wheat, float(one.carbon_dioxide)) == (5, 3.0)
    assert reports.gas_panel_by_sector(wh, "Waste").count() == 0
