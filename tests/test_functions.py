import numpy as np
import pytest
from pyspark.sql import functions as F

from croplens.functions import (
    csv_cells,
    decode,
    guarded_corr,
    md5_key,
    regex_strip,
    remove_spaces,
    replace_values,
    round_to_long,
    slice_text,
    to_measure_decimal,
    unquote_csv_cell,
)


def test_md5_key_known_answers(spark):
    df = spark.createDataFrame([("2018",), ("Production",), ("Buckwheat",), ("Brazil",), ("Brazil ",)], "t string")
    got = [r[0] for r in df.select(md5_key("t")).collect()]
    assert got[:4] == ["84ddfb34126fc3a48ee38d7044e87276", "756d97bb256b8580d4d71ee0c547804e",
                       "a4b4e5b1b17e841ac1842fc69762210a", "42537f0fb56e31e20ab9c2305752087d"]
    assert got[4] != got[3]


def test_md5_text_agrees_with_md5_key(spark):
    from croplens.functions import md5_text
    texts = ["2018", "MtCO₂e", "Rice, paddy", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(md5_key("t")).collect()] == [md5_text(t) for t in texts]


def test_md5_key_of_integer_hashes_its_text(spark):
    df = spark.createDataFrame([(2018,)], "y int")
    assert df.select(md5_key("y")).first()[0] == "84ddfb34126fc3a48ee38d7044e87276"


def test_decode_has_no_else_and_replace_keeps_unmapped(spark):
    df = spark.createDataFrame([("hg/ha",), ("t",), (None,)], "u string")
    m = {"hg/ha": "hectogram per hectar", "tonnes": "tonnes"}
    rows = df.select(decode("u", m).alias("d"), replace_values("u", m).alias("r")).collect()
    assert [r.d for r in rows] == ["hectogram per hectar", None, None]
    assert [r.r for r in rows] == ["hectogram per hectar", "t", None]


def test_text_helpers(spark):
    df = spark.createDataFrame([("MONTE  ÜRME  ", "1990_[yr1990]", "precip.2010")], "a string, b string, c string")
    r = df.select(remove_spaces("a"), regex_strip("b"), slice_text("c", 7, 11)).first()
    assert tuple(r) == ("MONTEÜRME", "1990", "2010")


def test_csv_cells_honours_quotes_and_empty_fields(spark):
    line = ',India,Campo Été,"St. Arlo, North",,"a ""q"" b"'
    df = spark.createDataFrame([(line,)], "line string")
    cells = df.select(F.transform(csv_cells("line"), unquote_csv_cell).alias("c")).first().c
    assert cells == ["", "India", "Campo Été", "St. Arlo, North", "", 'a "q" b']


def test_measure_decimal_and_rounding(spark):
    df = spark.createDataFrame([("1.5",), ("-2.5",), ("N/A",), ("..",), ("",), (None,), ("3000000000.25",)], "v string")
    rows = df.select(to_measure_decimal("v").alias("d")).select("d", round_to_long("d").alias("r")).collect()
    assert [r.r for r in rows] == [2, -3, None, None, None, None, 3000000000]


def test_guarded_corr(spark):
    # c is constant where x and c are both present; it varies only on a row without x
    rows = [(1.0, 10.0, 5.0), (2.0, 20.0, 5.0), (3.0, 30.0, 5.0), (None, 1.0, 1.0), (4.0, None, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    r = df.agg(guarded_corr("x", "y").alias("xy"), guarded_corr("y", "x").alias("yx"),
               guarded_corr("x", "c").alias("xc"), guarded_corr("y", "c").alias("yc")).first()
    assert r.xy == pytest.approx(1.0)
    assert r.yx == pytest.approx(1.0)
    assert r.xc is None
    assert r.yc == pytest.approx(np.corrcoef([10.0, 20.0, 30.0, 1.0], [5.0, 5.0, 5.0, 1.0])[0, 1])
    one_row = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one_row.agg(guarded_corr("x", "y")).first()[0] is None


def test_guarded_corr_constant_over_partitions_is_null(spark):
    df = spark.createDataFrame([(float(i), 1761.37) for i in range(30)], "x double, y double").repartition(3)
    assert df.agg(guarded_corr("x", "y")).first()[0] is None


def test_climate_anomalies_window_skips_missing_years(spark):
    import decimal

    from croplens.plans.loading import STAGING_SCHEMAS
    from croplens.plans.reports import climate_anomalies

    rows = [(str(y), "Brazil", "Brazil", decimal.Decimal(v), "Precipitation", "Celcius")
            for y, v in ((2000, 10), (2001, 20), (2005, 30))]
    rows.append(("2001", "Brazil", "Vila", decimal.Decimal(99), "Precipitation", "Celcius"))
    climate = spark.createDataFrame(rows, STAGING_SCHEMAS["climate_indicator"])
    got = {r.year: r for r in climate_anomalies(climate, window_years=3).collect()}
    assert set(got) == {2000, 2001, 2005}
    assert got[2005].series_mean == pytest.approx(20.0) and got[2005].anomaly == pytest.approx(10.0)
    # 2005's three-year window (2003-2005) holds only 2005 itself
    assert got[2005].rolling_mean == pytest.approx(30.0)
    assert got[2001].rolling_mean == pytest.approx(15.0)
