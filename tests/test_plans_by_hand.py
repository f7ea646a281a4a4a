"""Cleaning, archive and trend results worked out by hand on a few made-up rows."""

from decimal import Decimal

import pytest

from croplens.plans import cleaning, precipitation, quality, reports

LINES = "archive string, member string, line_no long, line string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def station_lines(spark):
    line = "IN041930071,SOME NAME,1.5,2,3,{},{},,{},S,{}"
    cells = [("202001", 100, "", 1), ("202001", 100, "", 1),   # the same record in two archives
             ("202001", 200, "", 2),                           # another source disagrees
             ("202002", 50, "", 1), ("202002", -9999, "", 2), ("202002", 70, "X", 3),  # missing; failed its check
             ("202101", 30, "", 1)]
    return spark.createDataFrame([(f"a{i}", "prcp/IN041930071.csv", i, line.format(*c)) for i, c in enumerate(cells)], LINES)


def test_station_reports(station_lines):
    stations, malformed = precipitation.split_station_lines(station_lines)
    name = "IN041930071"
    assert malformed.count() == 0
    assert _rows(precipitation.station_annual_totals(stations)) == [(name, 2020, 2, 20.0), (name, 2021, 1, 3.0)]
    assert _rows(precipitation.station_monthly_normals(stations)) == [(name, 1, 2, 9.0, 3.0, 15.0), (name, 2, 1, 5.0, 5.0, 5.0)]
    assert _rows(quality.station_conflicting_months(stations)) == [(name, "202001", 3, 2, 100, 200, 2)]
    recent = precipitation.station_precip_recent(station_lines)
    assert _rows(precipitation.station_year_coverage(recent)) == [(name, 2)]


def test_grid_reports(spark):
    months = " 1.0" * 12
    lines = spark.createDataFrame([("a", "v5/precip.2010", 1, f" 78.750 20.750{months} 13.5"),
                                   ("a", "v5/precip.2010", 2, f"104.250 35.250{months} 12.5"),
                                   ("a", "v5/README", 1, "made-up readme")], LINES)
    assert _rows(precipitation.grid_yearly_summary(lines)) == [(2010, 2, 13.0, 12.5, 13.5)]
    assert _rows(quality.grid_overall_mismatch(lines)) == [(78.75, 20.75, 2010, 13.5, 12.0, 1.5)]
    long = precipitation.grid_precip_monthly_long(lines)
    assert long.count() == 26
    assert _rows(long.where("variable = 'overall'")) == [
        (104.25, 35.25, 2010, "overall", 12.5), (78.75, 20.75, 2010, "overall", 13.5)]
    assert [r.moisture_index for r in precipitation.filter_grid_points(lines).collect()] == [13.5, 12.5]


def test_crop_export_with_its_own_header(spark):
    header = ["Domain Code", "Domain", "Area Code (FAO)", "Area", "Element Code", "Element", "Item Code (FAO)", "Item",
              "Year Code", "Year", "Unit", "Value", "Flag", "Flag Description"]
    row = ("QC", "Crops", "231", "United States of America", "5510", "Production", "44", "Barley", "2018", "2018",
           "tonnes", "12.5", "", "Official data")
    crops = spark.createDataFrame([row, row], ", ".join(f"`{c}` string" for c in header))
    want = ("231", "United States", "5510", "Production", "44", "Barley", "2018", "tonnes", Decimal("12.500000"))
    assert _rows(cleaning.clean_cereal(crops)) == [want, want]


def test_city_gas_and_co2_tables(spark):
    cities = spark.createDataFrame([("A", "Brazil", 5), ("A", "Brazil", 5), ("B", "Brazil", None), ("C", "China", None),
                                    ("D", "brazil", 9)], "city string, country string, population long")
    assert _rows(cleaning.clean_country_info(cities)) == [("Brazil", 2, 10), ("China", 1, 0)]
    gas = spark.createDataFrame([("Brazil", "made up", "Energy", "CO2", "MtCO₂e", "1.5", "N/A")],
                                "country string, data_source string, sector string, gas string, unit string, "
                                "yr2019 string, yr2018 string")
    assert _rows(cleaning.clean_greenhouse_gas(gas)) == [
        ("Brazil", "Energy", "CO2", "MtCO₂e", "2018", None), ("Brazil", "Energy", "CO2", "MtCO₂e", "2019", Decimal("1.500000"))]
    co2 = spark.createDataFrame([("World", None, 2001, 2.5)], "entity string, code string, year long, annual_co2_emissions double")
    assert _rows(cleaning.co2_long(co2)) == [(2001, "World", "World", "annual_c02_emissions", 2.5)]


def test_production_trend(spark):
    rows = spark.createDataFrame([("2001", "Brazil", "Maize", 10), ("2003", "Brazil", "Maize", 30), ("2002", "Brazil", "Maize", None),
                                  ("2001", "India", "Wheat", 4)],
                                 "year string, country string, cereal string, cereal_production_tonnes long")
    assert _rows(reports.crop_production_trend(rows)) == [
        ("Brazil", "Maize", 2, 2001, 2003, 10.0, 20.0), ("India", "Wheat", 1, 2001, 2001, None, 4.0)]
