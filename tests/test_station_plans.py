"""Plans of the station jobs: what keeps their time in proportion to the archive."""

from croplens.plans.precipitation import (
    split_station_lines,
    station_annual_totals,
    station_annual_totals_by_place,
    valid_station_records,
)
from croplens.plans.quality import station_conflicting_months

LINES = "archive string, member string, line_no long, line string"


def test_parsing_is_short_enough_to_be_compiled(spark):
    """The JVM interprets methods of more than 8,000 bytes, which made parsing several times slower."""
    stages = valid_station_records(split_station_lines(spark.createDataFrame([], LINES))[0])._jdf.queryExecution().debug().codegenToSeq()
    assert stages.size() > 0
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) <= 8000


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _stations(spark, *lines):
    return split_station_lines(spark.createDataFrame([(f"a{i}", "prcp/US000000001.csv", i, line) for i, line in enumerate(lines)], LINES))[0]


def test_annual_totals_shuffle_and_sort_the_records_once(spark):
    plan = _plan(station_annual_totals(_stations(spark)))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_annual_totals_of_odd_records(spark):
    """Made-up lines: repeats, equal values that are no repeats, no station, no name, a 13th month."""
    stations = _stations(
        spark, "A,N, 0.0,1,2,200001,10,,,S,1", "A,N,-0.0,1,2,200001,10,,,S,1", "A,N  ,0,1,2,200001, 10,,,S,1",  # one record
        "A,N,0,1,2,200001,10,,,S,2", "A,,0,1,2,200001,40,,,S,1", "A,,0,1,2,200001,40,,,S,1",                   # two others
        "A,N,,,,200013,7,,,,", "A,N,,,,200013,7,,,,", "A,N,,,,200101,-9999,,,,", "A,N,,,,200101,5,,X,,",
        ",N,0,1,2,200001,3,,,S,1", ",N,0,1,2,200001,3,,,S,1", ",M,0,1,2,200002,5,,,S,1")
    assert {tuple(r) for r in station_annual_totals(stations).collect()} == {("A", 2000, 2, 2.7), (None, 2000, 2, 0.8)}


def test_totals_by_place_shuffle_the_records_once(spark):
    plan = _plan(station_annual_totals_by_place(_stations(spark)))
    # The other shuffle brings each station's annual totals together.
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 2)


def test_totals_by_place_of_odd_records(spark):
    """Made-up lines: repeats, several positions, half a position, no position, no station."""
    stations = _stations(
        spark, "A,N,5,1,2,200001,10,,,S,1", "A,N,5,1,2,200001,10,,,S,1", "A,N,3,9,2,200001,40,,,S,1", "A,N,3,8,2,200102,7,,,S,1",
        "A,N,1,,2,200102,7,,,S,1", "B,N,,1,2,200001,10,,,S,1", ",N,0,1,2,200001,3,,,S,1", ",,,,,200001,3,,,S,1")
    found = {(r.gcn_identifier, r.year, r.months_reported, r.total_mm, r.place) for r in station_annual_totals_by_place(stations).collect()}
    assert found == {("A", 2000, 1, 2.5, (3.0, 8.0)), ("A", 2001, 1, 0.7, (3.0, 8.0)), ("B", 2000, 1, 1.0, None), (None, 2000, 1, 0.3, (0.0, 1.0))}


def test_conflicting_months_shuffle_all_records_once(spark):
    # A plan is printed from its result down: below the window are the steps before months are compared.
    assert _plan(station_conflicting_months(_stations(spark))).split("Window [")[1].count("Exchange") == 1


def test_conflicting_months_of_odd_records(spark):
    """Made-up lines: repeats, one value from several sources, no source, no station, missing and failed values."""
    stations = _stations(
        spark, "A,N,5,1,2,200001,10,,,S,1", "A,N,5,1,2,200001,10,,,S,1", "A,N,5,1,2,200001,10,,,S,", "A,N,5,1,2,200001,-3,,,S,2",
        "A,N,5,1,2,200001,40,,,S,2", "A,N,5,1,2,200002,10,,,S,1", "A,N,5,1,2,200002,10,,,S,2", "A,N,5,1,2,200002,-9999,,,S,3",
        "A,N,5,1,2,200002,11,,X,S,3", ",N,5,1,2,200001,1,,,S,", ",N,5,1,2,200001,2,,,S,", "B,N,5,1,2,200001,2,,,S,1")
    assert {tuple(r) for r in station_conflicting_months(stations).collect()} == {("A", "200001", 5, 3, -3, 40, 2), (None, "200001", 2, 2, 1, 2, 0)}
