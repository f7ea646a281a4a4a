"""Property tests: exact round trips and results that do not depend on partitioning."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from croplens.operators import pivot_strict, unpivot
from croplens.plans import cleaning, precipitation
from croplens.sources import parse_lines_by_position, write_csv
from croplens.sources.tables import read_raw

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Field text without line breaks (the loader is line based); quotes, commas and spaces included.
FIELD = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=["Cs"]),
                                     max_size=12))


@SLOW
@given(rows=st.lists(st.tuples(FIELD, FIELD, st.one_of(st.none(), st.integers(-2**40, 2**40))), min_size=1, max_size=8))
def test_csv_write_then_load_is_exact(spark, rows):
    schema = StructType([StructField("a", StringType()), StructField("b", StringType()),
                         StructField("n", LongType())])
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="prop-csv-"), "out")
    write_csv(df, path)
    parsed = parse_lines_by_position(spark.read.text(path).select(F.col("value").alias("line")), schema)
    ok = parsed.where("__ok").select("a", "b", "n")
    assert sorted(map(repr, ok.collect())) == sorted(map(repr, df.collect()))


@SLOW
@given(cells=st.lists(st.tuples(st.sampled_from("abcdef"), st.one_of(st.none(), st.floats(-1e6, 1e6)),
                                st.one_of(st.none(), st.floats(-1e6, 1e6))), min_size=1, max_size=6,
                      unique_by=lambda t: t[0]))
def test_pivot_undoes_unpivot(spark, cells):
    df = spark.createDataFrame(cells, "k string, x double, y double")
    long = unpivot(df, ["k"], ["x", "y"], "m", "v", "double")
    assert long.count() == 2 * len(cells)
    back = pivot_strict(long, ["k"], "m", "v", ["x", "y"]).select("k", "x", "y")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    stations = read_raw(spark, source, "station_lines")
    cities = read_raw(spark, source, "city_roster")
    for job, frame in ((lambda d: precipitation.station_annual_totals(precipitation.split_station_lines(d)[0]),
                        stations),
                       (cleaning.clean_country_info, cities)):
        one = sorted(map(tuple, job(frame.coalesce(1)).collect()))
        many = sorted(map(tuple, job(frame.repartition(7)).collect()))
        # floating-point sums may differ in the last bit with the order of addition
        assert [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in one] == \
            [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in many]
