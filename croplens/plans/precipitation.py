"""Rainfall archives: gridded monthly precipitation and station monthly records.

Both archives arrive as member lines ``(archive, member, line_no, line)``.
Parsing is a narrow map (see :mod:`croplens.sources.lines`); member and year
filters are applied before parsing so unused members are never split.
The station archive has one very hot station (about a tenth of all lines);
rows are grouped and shuffled by keys that include the month or year, so the
hot station is spread over many groups instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from croplens.operators.aggregates import agg_count_distinct
from croplens.operators.projection import filter_coordinates, filter_recent_years, filter_regex
from croplens.operators.reshape import unpivot
from croplens.operators.sets import sort_rows
from croplens.sources.lines import (
    GRID_COLUMNS,
    STATION_FIELDS,
    parse_grid_lines,
    parse_station_lines,
    station_member_lines,
)

# Annual-total years extracted from the gridded archive.
GRID_YEARS = (2010, 2019)
# Two grid cells (longitude, latitude) inspected on a map.
GRID_POINTS = ((78.75, 20.75), (104.25, 35.25))
# Station prefixes of the four focus countries (China is CH).
STATION_PREFIXES = ("CH", "BR", "IN", "US")
# Reference year of the recent-station window and its length in years.
AS_OF_YEAR = 2026
RECENT_YEARS = 13
# Indian station identifiers: 'IN' followed by nine digits.
INDIAN_STATION = r"IN[0-9]{9}"
# Missing precipitation marker of the station archive.
MISSING_PRECIP = -9999
# What a monthly value belongs to.
STATION_MONTH = ("gcn_identifier", "year", "year_month")


# ---------------------------------------------------------------------------
# Gridded archive
# ---------------------------------------------------------------------------

def grid_cells(lines: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Well-formed grid lines as typed cells (optionally limited to a year range)."""
    parsed = parse_grid_lines(lines)
    if years is not None:
        parsed = parsed.where(F.col("year").between(years[0], years[1]))
    return parsed.where("__ok")


def grid_precip_annual(lines: DataFrame, years: tuple[int, int] = GRID_YEARS) -> DataFrame:
    """Each cell's annual total (as read, never the monthly sum) for the given years."""
    cells = grid_cells(lines, years)
    return cells.select(
        "longitude", "latitude", F.col("member").alias("filename"), F.lit("overall").alias("variable"),
        F.col("overall").alias("moisture_index"), F.col("year").cast("string").alias("year"))


def grid_precip_monthly_long(lines: DataFrame) -> DataFrame:
    """Every grid line of every year as 13 rows: twelve months and the annual total."""
    cells = grid_cells(lines).select("longitude", "latitude", "year", *GRID_COLUMNS[2:])
    return unpivot(cells, ["longitude", "latitude", "year"], GRID_COLUMNS[2:], "variable", "value", "double")


def filter_grid_points(lines: DataFrame, points: Sequence[tuple[float, float]] = GRID_POINTS,
                       years: tuple[int, int] = GRID_YEARS) -> DataFrame:
    """Annual totals of chosen cells, matched on exact coordinates."""
    return sort_rows(filter_coordinates(grid_precip_annual(lines, years), points),
                     ["longitude", "latitude", "year"])


def grid_yearly_summary(lines: DataFrame) -> DataFrame:
    """Per year: number of cells and mean, smallest and largest annual total (unweighted)."""
    return grid_cells(lines).groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cells"),
        F.avg("overall").alias("mean_overall"),
        F.min("overall").alias("min_overall"),
        F.max("overall").alias("max_overall"))


def split_grid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All lines of yearly members as (accepted typed rows, rejected lines)."""
    parsed = parse_grid_lines(lines)
    accepted = parsed.where("__ok").select("archive", "member", "line_no", "year", *GRID_COLUMNS)
    rejected = parsed.where(~F.col("__ok")).select("archive", "member", "line_no", "year", "line")
    return accepted, rejected


# ---------------------------------------------------------------------------
# Station archive
# ---------------------------------------------------------------------------

def station_precip_recent(lines: DataFrame, prefixes: Sequence[str] = STATION_PREFIXES,
                          as_of_year: int | None = AS_OF_YEAR, n_years: int = RECENT_YEARS) -> DataFrame:
    """Station rows of the given country prefixes for the ``n_years`` up to ``as_of_year``.

    Members are chosen by the prefix of their base name; malformed lines give
    no row; station names lose every space; flags and -9999 are kept.
    ``as_of_year=None`` uses the current year.
    """
    parsed = parse_station_lines(station_member_lines(lines, prefixes), station_name="nospace")
    kept = filter_recent_years(parsed.where("__ok"), "year", as_of_year, n_years)
    return kept.select(*STATION_FIELDS, "year")


def station_year_coverage(recent: DataFrame, id_pattern: str | None = INDIAN_STATION) -> DataFrame:
    """Distinct years with records per station (Indian stations by default), fewest first."""
    rows = recent if id_pattern is None else filter_regex(recent, "gcn_identifier", id_pattern)
    out = agg_count_distinct(rows, ["gcn_identifier"], "year", "counts")
    return sort_rows(out, ["counts", "gcn_identifier"])


def split_station_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Station-member lines as (accepted typed rows, malformed lines).

    Station members have base names of two capital letters, nine digits and
    ``.csv``; other members (such as the inventory list) are ignored.
    """
    parsed = parse_station_lines(station_member_lines(lines), station_name="rtrim")
    accepted = parsed.where("__ok").select("archive", "member", "line_no", *STATION_FIELDS, "year")
    rejected = parsed.where(~F.col("__ok")).select("archive", "member", "line_no", "line")
    return accepted, rejected


def valid_station_records(stations: DataFrame) -> DataFrame:
    """Records with a reported value that passed quality control."""
    return stations.where((F.col("precipitation_value") != MISSING_PRECIP) & F.col("qc_flag").isNull())


def _distinct_station_records(stations: DataFrame, by_year: bool = False) -> DataFrame:
    """Valid records without exact repeats.

    With ``by_year`` each station's year is in one partition and sorted by month and name, so that monthly and
    annual values need no other shuffle or sort. Repeats are then dropped as sorted neighbours, since a hash
    aggregation by all fields would hold a partition's records twice.
    """
    records = valid_station_records(stations).select(*STATION_FIELDS, "year")
    if not by_year:
        return records.distinct()
    repeats = Window.partitionBy(*STATION_MONTH, *(c for c in records.columns if c not in STATION_MONTH)).orderBy("year_month")
    return records.repartition("gcn_identifier", "year").withColumn("__copy", F.row_number().over(repeats)).where(
        "__copy = 1").drop("__copy")


def _monthly_values(records: DataFrame, *more: Column, by_year: bool = False) -> DataFrame:
    """One row per station and month; records that lie ``by_year`` are read in their order, without ``more`` aggregates."""
    value = F.avg("precipitation_value")
    if not by_year:
        return records.groupBy(*STATION_MONTH).agg(value.alias("monthly_value"), *more)
    month = Window.partitionBy(*STATION_MONTH).orderBy("station_name")
    whole = month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return records.select(*STATION_MONTH, value.over(whole).alias("monthly_value"), F.row_number().over(month).alias("__record")).where(
        "__record = 1").drop("__record")


def _annual_totals(monthly: DataFrame, *more: Column) -> DataFrame:
    return monthly.groupBy("gcn_identifier", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("months_reported"),
        (F.sum("monthly_value") / F.lit(10.0)).alias("total_mm"), *more)


def station_monthly_values(stations: DataFrame, by_year: bool = False) -> DataFrame:
    """One value per station and month (tenths of mm): the mean of its valid, de-duplicated records.

    Exact repeats (all parsed fields equal, wherever they were archived) count
    once; a month reported by several sources takes the mean of their values.
    With ``by_year`` all months of a station's year are in one partition.
    """
    return _monthly_values(_distinct_station_records(stations, by_year), by_year=by_year)


def station_monthly_normals(stations: DataFrame) -> DataFrame:
    """Per station and calendar month: years reported and mean, smallest and largest rainfall (mm).

    Built on :func:`station_monthly_values`, so repeats and multiple sources
    are resolved the same way as for the annual totals.
    """
    monthly = station_monthly_values(stations).withColumn(
        "month", F.substring("year_month", 5, 2).try_cast("int"))
    mm = F.col("monthly_value") / F.lit(10.0)
    return monthly.groupBy("gcn_identifier", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_years"),
        F.avg(mm).alias("mean_mm"),
        F.min(mm).alias("min_mm"),
        F.max(mm).alias("max_mm"))


def station_annual_totals(stations: DataFrame) -> DataFrame:
    """Annual precipitation (mm) per station and year from valid monthly records.

    Exact repeats (all parsed fields equal, wherever they were archived) count
    once; a month reported by several sources takes the mean of their values.
    """
    return _annual_totals(station_monthly_values(stations, by_year=True))


def station_annual_totals_by_place(stations: DataFrame) -> DataFrame:
    """:func:`station_annual_totals` with each station's ``place``, from one pass over the records.

    That is the smallest longitude and then latitude of all its valid records, NULL if none has both.
    """
    position = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), F.struct("longitude", "latitude"))
    # A struct's minimum needs sorted rows; these are, for both steps.
    records = _distinct_station_records(stations, by_year=True)
    years = _annual_totals(_monthly_values(records, F.min(position).alias("place")), F.min("place").alias("place"))
    return years.withColumn("place", F.min("place").over(Window.partitionBy("gcn_identifier")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INT = r"^[+-]?[0-9]+$"

GRID_PARSED_SQL = rf"""
WITH m AS (
  SELECT archive, member, line_no, line, regexp_extract(member, '([^/]*)$', 1) AS base FROM grid_lines
), g AS (
  SELECT archive, member, line_no, line, CAST(substr(base, 8, 4) AS INTEGER) AS "year",
         string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
  FROM m WHERE regexp_matches(base, '^precip\.[0-9]{{4}}$')
)
SELECT *, coalesce(len(tok) = 15
                   AND list_aggregate(list_transform(tok, lambda t: regexp_matches(t, '{_DEC}')), 'bool_and'),
                   false) AS ok
FROM g
"""

GRID_PRECIP_ANNUAL_SQL = f"""
SELECT TRY_CAST(tok[1] AS DOUBLE) AS longitude, TRY_CAST(tok[2] AS DOUBLE) AS latitude,
       member AS filename, 'overall' AS variable, TRY_CAST(tok[15] AS DOUBLE) AS moisture_index,
       CAST("year" AS VARCHAR) AS "year"
FROM ({GRID_PARSED_SQL}) p WHERE ok AND "year" BETWEEN 2010 AND 2019
"""

GRID_PRECIP_MONTHLY_LONG_SQL = f"""
SELECT longitude, latitude, "year", unnest(names) AS variable, unnest(vals) AS value
FROM (SELECT TRY_CAST(tok[1] AS DOUBLE) AS longitude, TRY_CAST(tok[2] AS DOUBLE) AS latitude, "year",
             ['jan','feb','march','april','may','june','july','august','september','october','november',
              'december','overall'] AS names,
             list_transform(tok[3:15], lambda t: TRY_CAST(t AS DOUBLE)) AS vals
      FROM ({GRID_PARSED_SQL}) p WHERE ok)
"""

FILTER_GRID_POINTS_SQL = f"""
SELECT * FROM ({GRID_PRECIP_ANNUAL_SQL}) a
WHERE (longitude = 78.75 AND latitude = 20.75) OR (longitude = 104.25 AND latitude = 35.25)
ORDER BY longitude, latitude, "year"
"""

GRID_YEARLY_SUMMARY_SQL = f"""
SELECT "year", CAST(count(*) AS BIGINT) AS n_cells, avg(o) AS mean_overall, min(o) AS min_overall,
       max(o) AS max_overall
FROM (SELECT "year", TRY_CAST(tok[15] AS DOUBLE) AS o FROM ({GRID_PARSED_SQL}) p WHERE ok)
GROUP BY "year"
"""

GRID_OVERALL_MISMATCH_SQL = f"""
SELECT CAST(lon AS DOUBLE) AS longitude, CAST(lat AS DOUBLE) AS latitude, "year",
       CAST(overall AS DOUBLE) AS overall, CAST(month_sum AS DOUBLE) AS month_sum,
       CAST(overall - month_sum AS DOUBLE) AS difference
FROM (SELECT "year", CAST(tok[1] AS DECIMAL(28,8)) AS lon, CAST(tok[2] AS DECIMAL(28,8)) AS lat,
             CAST(tok[15] AS DECIMAL(28,8)) AS overall,
             CAST(list_sum(list_transform(tok[3:14], lambda t: CAST(t AS DECIMAL(28,8)))) AS DECIMAL(38,8))
               AS month_sum
      FROM ({GRID_PARSED_SQL}) p WHERE ok)
WHERE abs(overall - month_sum) > 0.7
"""

STATION_PARSED_SQL = rf"""
WITH s AS (
  SELECT archive, member, line_no, line, regexp_extract(member, '([^/]*)$', 1) AS base,
         list_transform(string_split(line, ','), lambda x: nullif(ltrim(x, ' '), '')) AS f
  FROM station_lines
), t AS (
  SELECT *, len(f) = 11 AS cnt_ok,
         rtrim(f[3], ' ') AS lon_t, rtrim(f[4], ' ') AS lat_t, rtrim(f[5], ' ') AS elev_t,
         rtrim(f[7], ' ') AS prcp_t, rtrim(f[11], ' ') AS src_t
  FROM s
)
SELECT archive, member, line_no, line, base,
       CASE WHEN cnt_ok THEN f[1] END AS gcn_identifier,
       CASE WHEN cnt_ok THEN f[2] END AS raw_name,
       CASE WHEN cnt_ok THEN TRY_CAST(lon_t AS DOUBLE) END AS longitude,
       CASE WHEN cnt_ok THEN TRY_CAST(lat_t AS DOUBLE) END AS latitude,
       CASE WHEN cnt_ok THEN TRY_CAST(elev_t AS DOUBLE) END AS elevation_meters,
       CASE WHEN cnt_ok THEN f[6] END AS year_month,
       CASE WHEN cnt_ok THEN TRY_CAST(prcp_t AS BIGINT) END AS precipitation_value,
       CASE WHEN cnt_ok THEN f[8] END AS measurement_flag,
       CASE WHEN cnt_ok THEN f[9] END AS qc_flag,
       CASE WHEN cnt_ok THEN f[10] END AS source_flag,
       CASE WHEN cnt_ok THEN TRY_CAST(src_t AS BIGINT) END AS source_index,
       CASE WHEN cnt_ok THEN TRY_CAST(substr(f[6], 1, 4) AS INTEGER) END AS "year",
       coalesce(cnt_ok
         AND (lon_t IS NULL OR regexp_matches(lon_t, '{_DEC}'))
         AND (lat_t IS NULL OR regexp_matches(lat_t, '{_DEC}'))
         AND (elev_t IS NULL OR regexp_matches(elev_t, '{_DEC}'))
         AND (prcp_t IS NULL OR regexp_matches(prcp_t, '{_INT}'))
         AND (src_t IS NULL OR regexp_matches(src_t, '{_INT}'))
         AND coalesce(regexp_matches(f[6], '^[0-9]{{6}}$'), false), false) AS ok
FROM t
"""

_STATION_COLS = ("gcn_identifier, {name} AS station_name, longitude, latitude, elevation_meters, year_month, "
                 "precipitation_value, measurement_flag, qc_flag, source_flag, source_index, \"year\"")

STATION_PRECIP_RECENT_SQL = f"""
SELECT {_STATION_COLS.format(name="replace(raw_name, ' ', '')")}
FROM ({STATION_PARSED_SQL}) p
WHERE (starts_with(base, 'CH') OR starts_with(base, 'BR') OR starts_with(base, 'IN') OR starts_with(base, 'US'))
  AND ok AND "year" BETWEEN 2014 AND 2026
"""

def station_year_coverage_sql(id_pattern: str | None = INDIAN_STATION) -> str:
    """DuckDB SQL for :func:`station_year_coverage` over the recent station rows."""
    where = f"WHERE regexp_matches(gcn_identifier, '{id_pattern}')" if id_pattern else ""
    return f"""
SELECT gcn_identifier, CAST(count(DISTINCT "year") AS BIGINT) AS counts
FROM ({STATION_PRECIP_RECENT_SQL}) r
{where}
GROUP BY gcn_identifier ORDER BY counts, gcn_identifier
"""


STATION_YEAR_COVERAGE_SQL = station_year_coverage_sql()
STATION_STREAM_COVERAGE_SQL = station_year_coverage_sql(None)

STATION_RECORDS_SQL = f"""
SELECT archive, member, line_no, {_STATION_COLS.format(name="rtrim(raw_name, ' ')")}
FROM ({STATION_PARSED_SQL}) p
WHERE regexp_matches(base, '^[A-Z]{{2}}[0-9]{{9}}\\.csv$') AND ok
"""

INGEST_STATION_ARCHIVE_SQL = STATION_RECORDS_SQL

STATION_ANNUAL_TOTALS_SQL = f"""
WITH v AS (
  SELECT DISTINCT gcn_identifier, station_name, longitude, latitude, elevation_meters, year_month,
         precipitation_value, measurement_flag, qc_flag, source_flag, source_index, "year"
  FROM ({STATION_RECORDS_SQL}) r
  WHERE precipitation_value <> -9999 AND qc_flag IS NULL
), m AS (
  SELECT gcn_identifier, "year", year_month, avg(precipitation_value) AS mv FROM v GROUP BY ALL
)
SELECT gcn_identifier, "year", CAST(count(*) AS BIGINT) AS months_reported, sum(mv) / 10.0 AS total_mm
FROM m GROUP BY gcn_identifier, "year"
"""

GRID_ACCEPTED_SQL = f"""
SELECT archive, member, line_no, "year",
       {", ".join(f"TRY_CAST(tok[{i + 1}] AS DOUBLE) AS {c}" for i, c in enumerate(GRID_COLUMNS))}
FROM ({GRID_PARSED_SQL}) p WHERE ok
"""
INGEST_GRID_ARCHIVE_SQL = GRID_ACCEPTED_SQL


def grid_cell_climatology(lines: DataFrame) -> DataFrame:
    """Per grid cell: years on record and mean, spread, smallest and largest annual total.

    A cell's own history is the yardstick for a suspicious year; the
    aggregation is keyed by cell, so partial results are combined map-side.
    """
    return grid_cells(lines).groupBy("longitude", "latitude").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("overall").alias("mean_overall"),
        F.stddev_samp("overall").alias("stddev_overall"),
        F.min("overall").alias("min_overall"),
        F.max("overall").alias("max_overall"))


GRID_CELL_CLIMATOLOGY_SQL = f"""
SELECT lon AS longitude, lat AS latitude, CAST(count(*) AS BIGINT) AS n_years, min("year") AS first_year,
       max("year") AS last_year, avg(o) AS mean_overall, stddev_samp(o) AS stddev_overall,
       min(o) AS min_overall, max(o) AS max_overall
FROM (SELECT TRY_CAST(tok[1] AS DOUBLE) AS lon, TRY_CAST(tok[2] AS DOUBLE) AS lat, "year",
             TRY_CAST(tok[15] AS DOUBLE) AS o
      FROM ({GRID_PARSED_SQL}) p WHERE ok)
GROUP BY lon, lat
"""


STATION_MONTHLY_NORMALS_SQL = f"""
WITH v AS (
  SELECT DISTINCT gcn_identifier, station_name, longitude, latitude, elevation_meters, year_month,
         precipitation_value, measurement_flag, qc_flag, source_flag, source_index, "year"
  FROM ({STATION_RECORDS_SQL}) r
  WHERE precipitation_value <> -9999 AND qc_flag IS NULL
), m AS (
  SELECT gcn_identifier, "year", year_month, avg(precipitation_value) / 10.0 AS mm FROM v GROUP BY ALL
)
SELECT gcn_identifier, CAST(substr(year_month, 5, 2) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS n_years,
       avg(mm) AS mean_mm, min(mm) AS min_mm, max(mm) AS max_mm
FROM m GROUP BY gcn_identifier, month
"""
