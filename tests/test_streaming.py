"""Streaming jobs: restart and replay must neither lose nor double-count lines."""

import os
import tempfile

from croplens.plans import precipitation
from croplens.streaming.stations import StreamPaths, station_stream_coverage, station_stream_ingest

SCHEMA = "archive string, member string, line_no bigint, line string"


def _line(station, ym, value, source=4):
    return f"{station},NOVA CEDRO   , -113.4207,  -1.2645,  115.2,{ym},{value:>6}, , ,G,{source:>3}"


def _batches():
    m = "stn_monthly/prcp/{}.csv"
    first = [("b0", m.format("IN041930071"), i, _line("IN041930071", f"20{15 + i:02d}01", 10 * i)) for i in range(1, 6)]
    first.append(("b0", m.format("IN041930071"), 6, "IN041930071,NOVA"))
    first.append(("b0", m.format("IN041930071"), 1, _line("IN041930071", "201601", 10)))
    second = [("b1", m.format("BR000000001"), i, _line("BR000000001", f"20{20 + i:02d}06", i)) for i in range(1, 4)]
    second.append(("b1", m.format("IN041930071"), 7, _line("IN041930071", "201601", 99)))
    second.append(("b1", m.format("FR000000002"), 1, _line("FR000000002", "202001", 1)))
    return first, second


def test_restart_gives_batch_result(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(root, "source")
    first, second = _batches()
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    acc = StreamPaths(os.path.join(root, "accepted"), os.path.join(root, "ck_accepted"))
    quar = StreamPaths(os.path.join(root, "quarantine"), os.path.join(root, "ck_quarantine"))
    pairs = StreamPaths(os.path.join(root, "pairs"), os.path.join(root, "ck_pairs"))
    station_stream_ingest(spark, source, acc, quar)
    station_stream_coverage(spark, source, pairs)
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    ok, bad = station_stream_ingest(spark, source, acc, quar)
    # a rerun with nothing new adds nothing
    ok, bad = station_stream_ingest(spark, source, acc, quar)
    coverage = station_stream_coverage(spark, source, pairs)
    coverage = station_stream_coverage(spark, source, pairs)

    all_lines = spark.createDataFrame(first + second, SCHEMA)
    want_ok, want_bad = precipitation.split_station_lines(all_lines)
    assert sorted(map(tuple, ok.collect())) == sorted(map(tuple, want_ok.collect()))
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, want_bad.collect()))
    want_cov = precipitation.station_year_coverage(precipitation.station_precip_recent(all_lines), id_pattern=None)
    assert sorted(map(tuple, coverage.collect())) == sorted(map(tuple, want_cov.collect()))
    assert ok.count() == 11
