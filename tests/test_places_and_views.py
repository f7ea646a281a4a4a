"""Nearest cells, rainfall by country, catalog views, appended deliveries and least squares, against plain versions."""

import math
import os
import random
from collections import Counter
from dataclasses import fields
from decimal import Decimal

import numpy as np
import pytest

from croplens import jobs
from croplens.plans import deliveries, warehouse
from croplens.plans.catalog_views import REPORT_VIEWS, publish_views
from croplens.plans.effects import least_squares
from croplens.sources import tables as T


def rows_of(df):
    """Counted rows, with numbers rounded."""
    return Counter(tuple(round(float(v), 6) if isinstance(v, (float, Decimal)) else v for v in r) for r in df.collect())


def _distance(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = a, b
    apart = abs(lon_a - lon_b)
    apart = math.radians(min(apart, 360 - apart)) / 2
    up = math.radians(lat_a - lat_b) / 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(
        math.sin(up) ** 2 + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b)) * math.sin(apart) ** 2)))


def test_least_squares_equal_numpy(spark):
    chooser = np.random.Generator(np.random.PCG64(5))
    rows, want = [], {}
    for group, n in enumerate((4, 5, 21, 300)):
        x = chooser.normal(size=(n, 3)) * [1e9, 300, 2] + [5e10, 900, 20]
        y = x @ [2e-3, 1e4, -3e6] + 1e8 * chooser.normal(size=n)
        rows += [(group, *map(float, values), float(t)) for values, t in zip(x, y, strict=True)]
        scaled = np.column_stack([np.ones(n), (x - x.mean(0)) / x.std(0)])
        b = np.linalg.lstsq(scaled, y, rcond=None)[0]
        effects = b[1:] / x.std(0)
        want[group] = [b[0] - effects @ x.mean(0), *effects, 1 - ((y - scaled @ b) ** 2).sum() / ((y - y.mean()) ** 2).sum()]
    rows += [(7, 1.0 * i, 2.0, 1.0 * i * i, 3.0 * i) for i in range(9)]
    rows += [(8, 1.0 * i, 3.0 * i * i, 2.0 * i - 3.0 * i * i, 3.0 + i % 2) for i in range(9)]
    rows += [(9, 1.0 * i, 1.0 * i * i, 1.0 * i**3, 3.0) for i in range(9)] + [(10, 1.0, 2.0, 3.0, 4.0)]
    table = spark.createDataFrame(rows, "g int, a double, b double, c double, y double")
    got = {r.g: r for r in least_squares(table, ["g"], "y", ("a", "b", "c")).collect()}
    for group, values in want.items():
        assert list(got[group])[2:] == pytest.approx(values, rel=1e-5)
    assert all(list(got[g])[2:] == [None] * 5 for g in (7, 8, 9, 10)) and got[10].n == 1


def _build(spark, source, crops):
    return warehouse.build_star_warehouse(spark, T.read_raw(spark, source, T.CITY_ROSTER), crops, T.read_raw(
        spark, source, T.EMISSION_HISTORY), T.read_raw(spark, source, T.CLIMATE_FILE_LINES))[0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_appended_years_and_views_equal_a_full_build(spark, data_root, folder, monkeypatch):
    source = os.path.join(data_root, folder)
    crops = T.read_raw(spark, source, T.CROP_RECORDS)
    names = [f.name for f in fields(warehouse.Warehouse)]
    full = _build(spark, source, crops)
    want = {name: rows_of(getattr(full, name)) for name in names}
    _build(spark, source, crops.where("year < 2015"))
    publish_views(spark)
    delivery = crops.where("year >= 2015")
    # The first attempt stops before the last fact.
    monkeypatch.setattr(deliveries.warehouse, "fact_cereal_and_climate", None)
    with pytest.raises(TypeError):
        deliveries.append_crops(spark, delivery)
    monkeypatch.undo()
    for _ in range(2):
        after = deliveries.append_crops(spark, delivery)
        assert [name for name in names if rows_of(getattr(after, name)) != want[name]] == []
    other = spark.newSession()
    for name in REPORT_VIEWS:
        assert rows_of(other.table(f"prod_wh.{name}")) == rows_of(getattr(jobs, name)(spark, source)), name
    assert {r.view_name: r.rows for r in publish_views(spark).collect()}.keys() == {f"prod_wh.{n}" for n in REPORT_VIEWS}
