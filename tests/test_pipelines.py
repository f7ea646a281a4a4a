"""Whole-job behaviour: failures reported per dataset, rebuilds that replace, raw files end to end."""

import decimal
import io
import os
import tarfile
import tempfile

from croplens import jobs
from croplens.config import warehouse_root
from croplens.plans import cleaning, precipitation
from croplens.sources import read_tar_members, read_text_lines
from croplens.sources.sinks import publish_datasets, table_location


def test_publish_continues_past_a_failed_dataset(spark):
    base = tempfile.mkdtemp(prefix="publish-")

    def broken():
        raise RuntimeError("made-up failure for the test")

    status = {r.dataset: r for r in publish_datasets(spark, {
        "first": lambda: spark.createDataFrame([("a", 1)], "s string, n int"),
        "broken": broken,
        "last": lambda: spark.createDataFrame([("b", 2), ("c", 3)], "s string, n int"),
    }, base).collect()}
    assert (status["first"].status, status["first"].rows) == ("ok", 1)
    assert (status["broken"].status, status["broken"].rows) == ("failed", None)
    assert (status["last"].status, status["last"].rows) == ("ok", 2)
    assert status["last"].path == f"{base}/clean/last"


def test_build_replaces_leftovers_of_a_stopped_run(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    first = {r.table_name: r.rows for r in jobs.build_star_warehouse(spark, source).collect()}
    # a run stopped midway can leave a table half written; simulate it with junk rows
    spark.range(3).write.mode("overwrite").parquet(table_location(spark, "prod_wh", "dim_time"))
    second = {r.table_name: r.rows for r in jobs.build_star_warehouse(spark, source).collect()}
    assert first == second and len(first) == 14
    assert spark.table("prod_wh.dim_time").count() == first["prod_wh.dim_time"]
    assert warehouse_root(spark) in table_location(spark, "prod_wh", "dim_time")


def _tar(path, members):
    with tarfile.open(path, "w:gz") as tar:
        for name, text in members.items():
            data = text.encode("utf-8")
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def test_grid_archive_files_to_annual_totals(spark):
    folder = tempfile.mkdtemp(prefix="grid-")
    line = "  78.750  20.750" + "    1.0" * 12 + "   13.5\n"
    _tar(os.path.join(folder, "tile000.tar.gz"), {
        "precip_v5/precip.2009": line, "precip_v5/precip.2010": line + "  1.0 2.0\n",
        "precip_v5/README.txt": "made-up readme for the test\n"})
    _tar(os.path.join(folder, "tile001.tar.gz"), {"precip_v5/precip.2019": line.replace("78.750", "104.250")})
    lines = read_tar_members(spark, folder)
    annual = sorted(map(tuple, precipitation.grid_precip_annual(lines).collect()))
    assert annual == [(78.75, 20.75, "precip_v5/precip.2010", "overall", 13.5, "2010"),
                      (104.25, 20.75, "precip_v5/precip.2019", "overall", 13.5, "2019")]
    accepted, rejected = precipitation.split_grid_lines(lines)
    assert accepted.count() == 3 and rejected.count() == 1


def test_climate_text_files_to_staging(spark):
    folder = tempfile.mkdtemp(prefix="climate-")
    with open(os.path.join(folder, "pr_annual_series_1901-2020_BRA.csv"), "w", encoding="utf-8") as fh:
        fh.write('Brazil - made-up precipitation series for the test\n,Brazil,"Porto, Sul"\n2001,900.5,\n2002,950,10\n')
    rows = cleaning.clean_climate_indicator(read_text_lines(spark, folder)).orderBy("year", "location").collect()
    assert [(r.year, r.location, r.measure_value is None, r.measure_name, r.unit) for r in rows] == [
        ("2001", "Brazil", False, "Precipitation", "Celcius"), ("2001", "Porto, Sul", True, "Precipitation", "Celcius"),
        ("2002", "Brazil", False, "Precipitation", "Celcius"), ("2002", "Porto, Sul", False, "Precipitation", "Celcius")]
    assert {r.country for r in rows} == {"Brazil"}
    assert rows[0].measure_value == decimal.Decimal("900.500000")


def test_world_bank_long_reads_markers_and_skips_footers(spark):
    from croplens.plans.cleaning import world_bank_long

    # made-up export rows for the test, with the export's own footer lines
    wide = spark.createDataFrame([
        ("Cereal production", "AGR.CRP.CERL.MT", "Brazil", "BRA", "..", "12.5"),
        ("Cereal production", "AGR.CRP.CERL.MT", "Korea, Rep.", "KOR", "7", ""),
        ("Rainfall", "AGR.RAIN.MM", "Brazil", "BRA", "1", "2"),
        (None, None, None, None, None, None),
        ("Data from database: made-up", None, None, None, None, None),
    ], "series_name string, series_code string, country_name string, country_code string, "
       "yr1990 string, yr2000 string")
    rows = [tuple(r) for r in world_bank_long(wide, countries=None).collect()]
    assert rows == [("Brazil", 1990, None, "cereal_prod_tons"),
                    ("Brazil", 2000, decimal.Decimal("12.500000"), "cereal_prod_tons"),
                    ("Korea, Rep.", 1990, decimal.Decimal("7.000000"), "cereal_prod_tons"),
                    ("Korea, Rep.", 2000, None, "cereal_prod_tons")]
    assert world_bank_long(wide).count() == 2


def test_weather_wide_fails_on_a_repeated_location(spark):
    import pytest
    from pyspark.errors import PySparkException

    from croplens.plans.cleaning import weather_wide

    co2 = spark.createDataFrame([("Brazil", "BRA", 2001, 1.0)], "entity string, code string, year bigint, "
                                "annual_co2_emissions double")
    lines = spark.createDataFrame([
        ("tas_x_BRA.csv", 1, "made-up title"), ("tas_x_BRA.csv", 2, ",Brazil,Vila,Vila"),
        ("tas_x_BRA.csv", 3, "2001,25.0,1.0,2.0")], "file_name string, line_no bigint, line string")
    with pytest.raises(PySparkException):
        weather_wide(co2, lines).collect()
    ok_lines = lines.where("line_no < 2").union(spark.createDataFrame(
        [("tas_x_BRA.csv", 2, ",Brazil,Vila"), ("tas_x_BRA.csv", 3, "2001,25.0,1.0")], lines.schema))
    got = {(r.location, r.year): (r.annual_c02_emissions, r.mean_temperature_tons)
           for r in weather_wide(co2, ok_lines).collect()}
    assert got == {("Brazil", 2001): (1.0, 25.0), ("Vila", 2001): (None, 1.0)}


def test_crop_checks_by_hand(spark):
    from croplens.plans.quality import crop_records_check_counts, crop_records_flagged

    cols = ("domain_code string, domain string, area_code_fao bigint, area string, element_code bigint, "
            "element string, item_code_fao bigint, item string, year_code bigint, year bigint, unit string, "
            "value double, flag string, flag_description string")

    def row(year, unit, value, element="Production", code=5510):
        return ("CRP", "Crops", 21, "Brazil", code, element, 44, "Barley", year, year, unit, value, None, None)

    rows = [row(2001, "tonnes", 1.0), row(2001, "tonnes", 1.0), row(2001, "tonnes", 1.0),  # one row, three times
            row(2002, "tonnes", 2.0), row(2002, "tonnes", 3.0),                          # one key, two rows
            row(2003, "tonnes", None),                                                   # missing value
            row(2004, "t", 4.0)]                                                         # other unit, same element
    flagged = crop_records_flagged(spark.createDataFrame(rows, cols))
    counts = {r.check_name: r.rows for r in crop_records_check_counts(flagged).collect()}
    assert counts == {"repeated_row": 2, "conflicting_key": 2, "null_value": 1, "unexpected_unit": 1,
                      "mixed_unit_element": 7}
