"""Crop panels, filled station months, exported files and changed counts, against plain versions on small rows."""

import math
import os
import tempfile
from decimal import Decimal

import numpy as np
import pytest

from croplens.plans.crop_panels import crop_yield_panel, dry_year_crop_production
from croplens.plans.loading import clean_cereal_files
from croplens.plans.quality import country_name_audit
from croplens.streaming.stations import StreamPaths, station_stream_coverage_updates
from test_streaming import SCHEMA, _batches, _line

CEREAL = "country string, item string, year string, element string, unit string, value decimal(24,6)"


def test_missing_measure_follows_from_the_others(spark):
    def given(item, **values):
        units = {"area": ("Area harvested", "1000 ha"), "yields": ("Yield", "hg/ha"), "production": ("Production", "t")}
        return [("A", item, "2001", *units[name], Decimal(v)) for name, v in values.items()]
    rows = [*given("area", yields=5000, production=20), *given("yield", area=2, production=20), *given("production", area=2, yields=5000),
            *given("all", area=2, yields=5000, production=7), *given("one", area=2), *given("zero", yields=0, production=3),
            ("A", "one", "2001", "Area harvested", "ha", Decimal(2500)), ("A", "other", "2001", "Yield", "kg", Decimal(1)),
            ("A", "nothing", "2001", "Yield", "hg/ha", None)]
    got = {r.item: tuple(r)[3:] for r in crop_yield_panel(spark.createDataFrame(rows * 2, CEREAL)).collect()}
    assert got == {"area": (40.0, 5000.0, 20.0, "area_ha"), "yield": (2000.0, 100.0, 20.0, "yield_hg_ha"),
                   "production": (2000.0, 5000.0, 1000.0, "production_tonnes"), "all": (2000.0, 5000.0, 7.0, None),
                   "one": (2500.0, None, None, None), "zero": (None, 0.0, 3.0, None)}


def test_production_beside_dry_land(spark):
    chooser = np.random.Generator(np.random.PCG64(3))
    cells = {(0.25, 0.25): 20, (0.25, 60.25): 9, (5.25, 30.25): 10}
    totals = {(cell, 2000 + i): float(chooser.integers(1, 30)) for cell, n in cells.items() for i in range(n)}
    grid = spark.createDataFrame([(*cell, year, v) for (cell, year), v in totals.items() for _ in range(3)],
                                 "longitude double, latitude double, year int, overall double")
    places = spark.createDataFrame([(*cell, "A") for cell in cells] * 2, "longitude double, latitude double, country string")
    crops = {year: float(chooser.integers(0, 99)) for year in range(1995, 2015)}
    rows = [("A", "Wheat", str(y), "Production", "tonnes", Decimal(v)) for y, v in crops.items()]
    rows += [("A", "Maize", "2003", "Production", "t", Decimal(4)), ("A", "Rice", "2003", "Production", "t", Decimal(4)),
             ("B", "Maize", "2003", "Production", "t", Decimal(4))]
    found = dry_year_crop_production(spark.createDataFrame(rows, CEREAL), grid, places).collect()
    got = {(r.cereal, r.year): r for r in found}
    assert set(got) == {("Maize", 2003)} | {("Wheat", y) for y in range(2000, 2015)} and len(found) == 16
    slope, start = np.polyfit(list(crops), list(crops.values()), 1)
    for year in range(2000, 2015):
        known = [c for c in cells if (c, year) in totals]
        own = {c: [v for (cell, _), v in totals.items() if cell == c] for c in known}
        dry = [c for c in known if 10 * sum(v <= totals[c, year] for v in own[c]) <= len(own[c])]
        share = sum(math.cos(math.radians(c[1])) for c in dry) / sum(math.cos(math.radians(c[1])) for c in known)
        row, expected = got["Wheat", year], start + slope * year
        assert (row.dry_share, row.production, row.expected) == pytest.approx((share, crops[year], expected))
        assert row.ratio == pytest.approx(crops[year] / expected)
    assert (got["Maize", 2003].expected, got["Maize", 2003].ratio) == (None, None)


def test_exported_files_may_order_their_columns_freely(spark):
    folder = tempfile.mkdtemp(prefix="exports [a] b-")

    def put(name, text):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    put("one.csv", 'Domain,Area Code (FAO),Area,Element Code,Element,Item Code (FAO),Item,Year,Unit,Value\n'
                   'QC,231,United States of America,5510,Production,15," Wheat, ""hard""\nred ",2001,tonnes,1.5E3\n')
    put("two.csv", '\ufeffVALUE,UNIT,YEAR,ITEM,ITEM CODE (FAO),ELEMENT,ELEMENT CODE,AREA,AREA CODE (FAO)\r\n,t,2002,Rye,71,Yield,5419,"",9\r\n')
    put("empty.csv", "")
    got = sorted(map(tuple, clean_cereal_files(spark, [folder.replace("[", "\\[").replace("]", "\\]")]).collect()))
    assert got == [("231", "United States", "5510", "Production", "15", ' Wheat, "hard"\nred ', "2001", "tonnes", Decimal("1500.000000")),
                   ("9", "", "5419", "Yield", "71", "Rye", "2002", "t", None)]
    # Made-up damage: a record that lost its last field.
    put("two.csv", "Unit,Value,Year,Item,Item Code (FAO),Element,Element Code,Area,Area Code (FAO)\nt,1,2002,Rye,71,Yield,5419,Peru\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        clean_cereal_files(spark, [folder.replace("[", "\\[").replace("]", "\\]")]).collect()
    put("three.csv", "Area,Value\nBrazil,3\n")
    with pytest.raises(ValueError, match="three.csv"):
        clean_cereal_files(spark, [folder.replace("[", "\\[").replace("]", "\\]")])


def test_repeated_rows_change_only_their_count(spark):
    def audit(times):
        names = {"a": ["Peru", " peru", None, "Chile", "United States"], "b": ["Peru", "Chile", "United States of America"]}
        found = country_name_audit({s: spark.createDataFrame([(n,) for n in texts] * times, "country string") for s, texts in names.items()})
        return {(r.source, r.country): (r.folded_name, r.rows, r.spellings) for r in found.collect()}
    assert audit(1) == {("a", "Peru"): ("peru", 1, 2), ("a", " peru"): ("peru", 1, 2), ("b", "Peru"): ("peru", 1, 2),
                        ("a", "United States"): ("united states", 1, 2), ("b", "United States of America"): ("united states", 1, 2)}
    assert audit(3) == {k: (name, 3 * n, spellings) for k, (name, n, spellings) in audit(1).items()}


def test_only_changed_counts_are_emitted(spark):
    root = tempfile.mkdtemp(prefix="changes-")
    source, paths = os.path.join(root, "source"), StreamPaths(os.path.join(root, "changes"), os.path.join(root, "checkpoint"))
    first, second = _batches()
    member = "stn_monthly/prcp/IN041930071.csv"
    again = [("b2", member, 1, _line("IN041930071", "201609", 5)), first[0]]

    def arrive(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        latest = station_stream_coverage_updates(spark, source, paths)
        return dict(map(tuple, latest.collect())), spark.read.parquet(paths.output).count()
    assert arrive(first) == ({"IN041930071": 5}, 1)
    assert arrive(second) == ({"IN041930071": 5, "BR000000001": 3}, 2)
    assert arrive(again) == ({"IN041930071": 5, "BR000000001": 3}, 2)
    assert arrive([("b3", member, 1, _line("IN041930071", "202209", 5))]) == ({"IN041930071": 6, "BR000000001": 3}, 3)
