"""Jobs that run at the same time, and raw data that changes between jobs."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from croplens import jobs
from croplens.sources.lines import parse_annual_series, parse_station_lines
from croplens.sources.sinks import write_table


def test_builds_and_a_cleaning_job_at_once(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    work = [jobs.build_star_warehouse, jobs.clean_cereal, jobs.build_star_warehouse, jobs.clean_cereal]
    with ThreadPoolExecutor(len(work)) as pool:
        first, cereal, second, again = pool.map(lambda job: sorted(job(spark, source).collect(), key=str), work)
    assert first == second and cereal == again
    assert dict(map(tuple, first))["clean_data.cereal_data"] == len(cereal)


def test_new_raw_file_is_seen_by_the_next_job(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("city_roster", "emission_history", "climate_file_lines"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path)
    folder = tmp_path / "crop_records.parquet"
    folder.mkdir()
    crops = pq.read_table(f"{source}/crop_records.parquet")
    pq.write_table(crops.slice(0, 50), folder / "a.parquet")
    before = jobs.int_fact_cereal_agg(spark, str(tmp_path)).count()
    pq.write_table(crops.slice(50, 500), folder / "b.parquet")
    assert jobs.int_fact_cereal_agg(spark, str(tmp_path)).count() > before


def test_append_goes_by_position(spark):
    write_table(spark.createDataFrame([(1, "a")], "n int, t string"), "append_test", "rows")
    rows = write_table(spark.createDataFrame([(2, "b")], "m int, u string"), "append_test", "rows", mode="append")
    assert sorted(map(tuple, rows.collect())) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("lines", [
    ["title", "1990,1.0", "1991,2.0"], ["title", ",Brazil", ",Brazil", "1990,1.0"], ["title"], [",Brazil", "1990,1"]])
def test_climate_file_needs_one_header_in_place(spark, lines):
    rows = spark.createDataFrame([("tas_x.csv", i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no long, line string")
    with pytest.raises(PySparkException, match="exactly one header line"):
        parse_annual_series(rows).collect()


def test_station_numbers_are_judged_by_conversion(spark):
    line = "IN041930071,NAME,  1.5,2,3,200001,{},,,S,7"
    values = {"12": (True, 12), "1.0e1": (True, 10), "": (True, None), "9" * 20: (False, None), "x": (False, None)}
    rows = spark.createDataFrame([("a", "m", i, line.format(v)) for i, v in enumerate(values)],
                                 "archive string, member string, line_no long, line string")
    got = parse_station_lines(rows).orderBy("line_no").select("__ok", "precipitation_value").collect()
    assert [tuple(r) for r in got] == list(values.values())


@pytest.mark.parametrize("lost", ["output", "checkpoint"])
def test_stream_starts_afresh_without_output_or_checkpoint(spark, data_root, lost):
    from croplens.jobs import _stream_paths

    source = os.path.join(data_root, "sf0.001")
    rows = jobs.station_stream_ingest(spark, source).count()
    assert spark.table("landing.station_stream_records").count() == rows
    paths = _stream_paths(spark, "station_stream_ingest", source, "accepted")
    assert jobs.station_stream_ingest(spark, source).count() == rows
    folder = getattr(paths, lost).removeprefix("file:")
    os.rename(folder, os.path.join(os.path.dirname(os.path.dirname(folder)), f"lost-{os.path.basename(folder)}"))
    assert jobs.station_stream_ingest(spark, source).count() == rows
