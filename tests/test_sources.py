import decimal
import io
import os
import tarfile
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from croplens.sources import (
    parse_annual_series,
    parse_grid_lines,
    parse_lines_by_position,
    parse_station_lines,
    read_tar_members,
    read_text_lines,
    write_csv,
)
from croplens.sources.lines import station_member_lines

CLIMATE_LINES = [
    ("tas_annual_series_1901-2020_BRA.csv", 1, "Brazil - annual mean temperature"),
    ("tas_annual_series_1901-2020_BRA.csv", 2, ',Brazil,Vila Ávila,"St. Arlo, North",China'),
    ("tas_annual_series_1901-2020_BRA.csv", 3, "2001,25.1,,24.0,3.5"),
    ("tas_annual_series_1901-2020_BRA.csv", 4, "2002,25.3,22.2,24.1,3.6"),
    ("tas_annual_series_1901-2020_BRA.csv", 5, ""),
    ("pr_annual_series_1901-2020_IND.csv", 1, "India - annual precipitation"),
    ("pr_annual_series_1901-2020_IND.csv", 2, ",India"),
    ("pr_annual_series_1901-2020_IND.csv", 3, "2001,900.5"),
]


def test_parse_annual_series(spark):
    lines = spark.createDataFrame(CLIMATE_LINES, "file_name string, line_no bigint, line string")
    rows = {(r.file_name[:3], r.year, r.location): r for r in parse_annual_series(lines).collect()}
    assert len(rows) == 4 * 2 + 1
    assert rows[("tas", "2001", "Vila Ávila")].measure_value is None
    assert rows[("tas", "2001", "St. Arlo, North")].country == "Brazil"
    assert float(rows[("tas", "2002", "China")].measure_value) == 3.6
    assert rows[("pr_", "2001", "India")].country == "India"


def test_parse_annual_series_fails_without_header(spark):
    bad = [("pr_x.csv", 1, "title"), ("pr_x.csv", 3, "2001,1.0")]
    lines = spark.createDataFrame(bad, "file_name string, line_no bigint, line string")
    with pytest.raises(PySparkException):
        parse_annual_series(lines).collect()


def test_parse_grid_lines(spark):
    rows = [
        ("t0", "precip_v5/", 0, None),
        ("t0", "precip_v5/README.txt", 1, "Monthly terrestrial precipitation"),
        ("t0", "precip_v5/precip.2010", 1, "  106.750   2.750" + "    10.0" * 12 + "   120.0"),
        ("t0", "precip_v5/precip.2010", 2, "  106.750   2.750    10.0"),
        ("t0", "precip_v5/precip.2010x", 1, "  1 2" + " 3" * 13),
    ]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no bigint, line string")
    out = parse_grid_lines(lines).collect()
    assert [(r.line_no, r["__ok"]) for r in out] == [(1, True), (2, False)]
    assert out[0].year == 2010 and out[0].overall == 120.0 and out[0].longitude == 106.75


STATION = "stn_monthly/prcp/IN041930071.csv"


def test_parse_station_lines(spark):
    rows = [
        ("b0", STATION, 1, "IN041930071,NOVA  CEDRO      , -113.4207,  -1.2645,  115.2,201803,   778, , ,G,  4"),
        ("b0", STATION, 2, "IN041930071,NOVA  CEDRO      , -113.4207,  -1.2645,  115.2,201805, -9999,T,X, ,  4"),
        ("b0", STATION, 3, "IN041930071,NOVA"),
        ("b0", STATION, 4, "IN041930071,NOVA  CEDRO      , abc,  -1.2645,  115.2,201803,   778, , ,G,  4"),
        ("b0", STATION, 5, "IN041930071,NOVA  CEDRO      , -113.4207,  -1.2645,  115.2,2018-3,   778, , ,G,  4"),
        ("b0", "stn_monthly/INVENTORY/station-list.csv", 1, "IN041930071,NOVA, 1.0, 2.0"),
    ]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no bigint, line string")
    out = parse_station_lines(station_member_lines(lines)).orderBy("line_no").collect()
    assert [r["__ok"] for r in out] == [True, True, False, False, False]
    first = out[0]
    assert first.station_name == "NOVA  CEDRO" and first.measurement_flag is None and first.qc_flag is None
    assert first.precipitation_value == 778 and first.source_index == 4 and first.year == 2018
    assert out[1].qc_flag == "X" and out[1].source_flag is None
    nospace = parse_station_lines(station_member_lines(lines, ["IN"]), station_name="nospace").first()
    assert nospace.station_name == "NOVACEDRO"


def _tar_bytes(members):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        d = tarfile.TarInfo("precip_v5")
        d.type = tarfile.DIRTYPE
        tar.addfile(d)
        for name, text in members.items():
            data = text.encode("utf-8")
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_read_tar_members_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="tars-")
    for i in range(2):
        members = {f"precip_v5/precip.{2010 + i}": f" 1.0 2.0\n 3.0 4.{i}\n", "precip_v5/README.txt": "readme\n"}
        with open(os.path.join(folder, f"tile{i}.tar.gz"), "wb") as fh:
            fh.write(_tar_bytes(members))
    lines = read_tar_members(spark, folder).collect()
    data = sorted((r.archive, r.member, r.line_no, r.line) for r in lines if r.member.endswith(("2010", "2011")))
    assert data == [("tile0.tar.gz", "precip_v5/precip.2010", 1, " 1.0 2.0"),
                    ("tile0.tar.gz", "precip_v5/precip.2010", 2, " 3.0 4.0"),
                    ("tile1.tar.gz", "precip_v5/precip.2011", 1, " 1.0 2.0"),
                    ("tile1.tar.gz", "precip_v5/precip.2011", 2, " 3.0 4.1")]
    dirs = [r for r in lines if r.member == "precip_v5/"]
    assert len(dirs) == 2 and all(r.line_no == 0 and r.line is None for r in dirs)
    only = read_tar_members(spark, folder, member_pattern=r"^precip\.\d{4}$").collect()
    assert len(only) == 4


def test_read_text_lines(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "pr_annual_series_1901-2020_BRA.csv"), "w", encoding="utf-8") as fh:
        fh.write("title\r\n,Brazil\r\n2001,1.5\r\n")
    rows = read_text_lines(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "title"), (2, ",Brazil"), (3, "2001,1.5")]


def test_csv_round_trip_and_load_by_position(spark):
    schema = StructType([StructField("country", StringType()), StructField("item", StringType()),
                         StructField("n", LongType()), StructField("v", DecimalType(24, 6))])
    rows = [("Brazil ", "Rice, paddy", 1, None), ("", 'say "hi"', None, 2.5), (None, " x", 3, -1)]
    df = spark.createDataFrame([(a, b, c, None if d is None else decimal.Decimal(str(d)))
                                for a, b, c, d in rows], schema)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    write_csv(df, path)
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    parsed = parse_lines_by_position(lines, schema)
    ok = parsed.where("__ok").select(*schema.fieldNames())
    assert sorted(map(str, ok.collect())) == sorted(map(str, df.collect()))
    rejected = [r.line for r in parsed.where(~F.col("__ok")).collect()]
    assert rejected == ["country,item,n,v"] * len(rejected) and len(rejected) >= 1
