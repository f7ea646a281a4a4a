import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from croplens.operators import (
    filter_coordinates,
    filter_recent_years,
    normalize_column_names,
    pivot_conditional_max,
    pivot_strict,
    project_columns,
    sort_rows,
    union_by_name,
    union_distinct,
    unpivot,
)


def test_unpivot_keeps_nulls_and_multiplies_rows(spark):
    df = spark.createDataFrame([("a", "1", None), ("a", "1", None), ("b", None, "N/A")], "k string, y1 string, y2 string")
    long = unpivot(df, ["k"], None, "col", "cell")
    assert long.count() == 3 * 2
    assert long.where(F.col("cell").isNull()).count() == 3


def test_pivot_strict_undoes_unpivot(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("b", 3.0, 4.0)], "k string, x double, y double")
    long = unpivot(df, ["k"], ["x", "y"], "m", "v", "double")
    wide = pivot_strict(long, ["k"], "m", "v", ["x", "y"])
    assert sorted(map(tuple, wide.collect())) == sorted(map(tuple, df.collect()))


def test_pivot_strict_fails_on_duplicate_cell(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 2.0)], "k string, m string, v double")
    with pytest.raises(PySparkException):
        pivot_strict(df, ["k"], "m", "v", ["x"]).collect()


def test_pivot_conditional_max(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "x", 5), ("a", "y", 2), ("b", "y", None)],
                               "k string, m string, v int")
    out = pivot_conditional_max(df, ["k"], [("x", "m", "x", "v"), ("y", "m", "y", "v")])
    assert sorted(map(tuple, out.collect())) == [("a", 5, 2), ("b", None, None)]


def test_project_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert project_columns(df, drop=["b"]).columns == ["a"]
    with pytest.raises(ValueError):
        project_columns(df, drop=["c"])


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Area Code (FAO)` int, `License Type` int")
    assert normalize_column_names(df).columns == ["area_code_(fao)", "license_type"]


def test_filter_recent_years_is_inclusive(spark):
    df = spark.createDataFrame([(y,) for y in (2013, 2014, 2026, 2027)], "year int")
    got = [r.year for r in filter_recent_years(df, "year", 2026).collect()]
    assert sorted(got) == [2014, 2026]


def test_filter_coordinates_exact(spark):
    df = spark.createDataFrame([(78.75, 20.75), (78.75, 20.25), (104.25, 35.25)], "longitude double, latitude double")
    got = filter_coordinates(df, [(78.75, 20.75), (104.25, 35.25)]).count()
    assert got == 2


def test_unions_and_sort(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "s string, n int")
    c = spark.createDataFrame([(None,)], "n int")
    assert union_by_name([a, b]).count() == 3
    assert union_distinct([a.select("n"), b.select("n")]).count() == 2
    rows = sort_rows(union_by_name([a, b, c]), ["n"]).collect()
    assert [r.n for r in rows] == [1, 2, 2, None]


def test_key_lookup_does_not_multiply_rows(spark):
    from croplens.operators import join_key_lookup
    facts = spark.createDataFrame([("Yield", 1), ("Yield", 2), ("Other", 3), (None, 4)], "element string, v int")
    # one element held twice with two units, as an element dimension may hold it
    dim = spark.createDataFrame([("k1", "Yield", "hg/ha"), ("k1", "Yield", "t")], "element_id string, element_name string, unit string")
    out = join_key_lookup(facts, [(dim, "element_name", "element", "element_id")]).collect()
    assert sorted((r.v, r.element_id) for r in out) == [(1, "k1"), (2, "k1"), (3, None), (4, None)]


def test_star_join_yields_a_row_per_dimension_match(spark):
    from croplens.operators import join_star_using
    fact = spark.createDataFrame([("k1", 10), ("k2", 20), (None, 30)], "element_id string, v int")
    dim = spark.createDataFrame([("k1", "Yield"), ("k1", "Yield")], "element_id string, element_name string")
    out = join_star_using(fact, [(dim, "element_id")]).collect()
    assert sorted((r.v, r.element_name) for r in out) == [(10, "Yield"), (10, "Yield"), (20, None), (30, None)]


def test_fact_to_fact_join_ignores_null_keys(spark):
    from croplens.operators import join_fact_to_fact
    left = spark.createDataFrame([("c", "t", 1), (None, "t", 2)], "country_id string, time_id string, a int")
    right = spark.createDataFrame([("c", "t", 5), ("c", "t", 6), (None, "t", 7)], "country_id string, time_id string, b int")
    out = join_fact_to_fact(left, right, ["country_id", "time_id"]).collect()
    assert sorted((r.a, r.b) for r in out) == [(1, 5), (1, 6), (2, None)]


def test_aggregates(spark):
    from croplens.operators import agg_count_distinct, agg_sum, corr_row, distinct_rows
    df = spark.createDataFrame([("a", "x", None), ("a", "x", None), ("a", None, 2), ("b", "y", 3)],
                               "k string, city string, pop int")
    assert sorted(map(tuple, agg_count_distinct(df, ["k"], "city", "n").collect())) == [("a", 1), ("b", 1)]
    assert sorted(map(tuple, agg_sum(df.where("k = 'a' and pop is null"), ["k"], ["pop"], zero_if_empty=True)
                      .collect())) == [("a", 0)]
    assert distinct_rows(df).count() == 3
    pts = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0)], "x double, y double")
    r = corr_row(pts, [("xy", "x", "y"), ("xx", "x", "x")]).first()
    assert r.xy == pytest.approx(0.9933992677987828) and r.xx == pytest.approx(1.0)
