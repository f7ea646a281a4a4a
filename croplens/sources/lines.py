"""Parsers for inputs that arrive as text lines.

Each raw file is held as rows of ``(file or member, line_no, line)``; these
functions turn the lines into typed columns with Spark expressions only
(``split``, ``regexp_extract_all``, ``transform``, ``try_cast``), so parsing is
a narrow, code-generated map over the lines and scales with the number of
partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplens.functions.numbers import DECIMAL_MEASURE
from croplens.functions.text import csv_cells, unquote_csv_cell

# Number formats accepted by the line parsers.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# ---------------------------------------------------------------------------
# Annual climate series: title line, header of locations, then one line per year
# ---------------------------------------------------------------------------

# Measure labels by file-name prefix, spelled as the warehouse expects them
# (temperature is labelled 'Tonnes' and precipitation 'Celcius' upstream).
CLIMATE_MEASURES = {
    "tas_": ("Mean Temperature", "Tonnes"),
    "pr_": ("Precipitation", "Celcius"),
}


def _label_by_prefix(file_name: Column, labels: Mapping[str, str]) -> Column:
    out = None
    for prefix, label in labels.items():
        hit = file_name.startswith(prefix)
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def _cells(line: Column) -> Column:
    return F.transform(csv_cells(line), unquote_csv_cell)


def parse_annual_series(lines: DataFrame, header_line_no: int = 2) -> DataFrame:
    """Parse annual climate CSV files held as ``(file_name, line_no, line)`` rows.

    Line ``header_line_no`` of each file is its header: an empty first cell,
    then one location per column, the first location being the country. The
    lines before it (a free-text title) are ignored; every later non-blank line
    is a year followed by one value per location.

    Returns one row per data line and location with ``file_name, year, country,
    location, measure_value`` (``decimal(24,6)``, NULL for an empty cell).

    The header rows (one per file) are joined to the data lines on the file
    name, and each data line is zipped with its header's locations; no
    per-cell shuffle is needed. A file fails the job, also one without data,
    unless exactly one of its lines has an empty first cell and that is line
    ``header_line_no``.
    """
    # Only header lines have no first cell; collect_list keeps this a hash aggregation.
    headed = F.col("line").rlike('^(?:"")?,')
    in_place = F.col("line_no") == header_line_no
    files = lines.groupBy("file_name").agg(
        F.count(F.when(headed, F.lit(1))).alias("__n_headers"),
        F.collect_list(F.when(headed & in_place, F.col("line"))).alias("__headers"))
    right = (F.col("__n_headers") == 1) & (F.size("__headers") == 1)
    headers = files.where(F.when(~right, F.raise_error(F.concat(
        F.lit("climate file without exactly one header line: "), F.col("file_name")))).otherwise(F.lit(True))).select(
        "file_name", _cells(F.try_element_at("__headers", F.lit(1))).alias("__hdr"))
    data = lines.where((F.col("line_no") > header_line_no) & (F.trim(F.col("line")) != ""))
    # From the files' side, so that a file without data lines is checked too.
    checked = headers.join(data, "file_name", "left")
    cells = checked.select("file_name", "__hdr", csv_cells(F.col("line")).alias("__val"))
    exploded = cells.select(
        "file_name",
        unquote_csv_cell(F.try_element_at(F.col("__val"), F.lit(1))).alias("year"),
        F.try_element_at(F.col("__hdr"), F.lit(2)).alias("country"),
        "__val",
        F.posexplode(F.slice(F.col("__hdr"), 2, F.when(F.col("__val").isNull(), 0).otherwise(
            F.greatest(F.size("__hdr") - 1, F.lit(0))))).alias("__pos", "location"),
    )
    # Data cells are unquoted one at a time as they are picked, with no lambda.
    value = unquote_csv_cell(F.try_element_at(F.col("__val"), (F.col("__pos") + 2).cast("int")))
    return exploded.select("file_name", "year", "country", "location",
                           value.try_cast(DECIMAL_MEASURE).alias("measure_value"))


def label_climate_measures(parsed: DataFrame, labels: Mapping[str, tuple[str, str | None]] = CLIMATE_MEASURES) -> DataFrame:
    """Add ``measure_name`` and ``unit`` chosen by the file-name prefix.

    Files with an unknown prefix keep NULL labels rather than being dropped.
    """
    fn = F.col("file_name")
    return parsed.withColumns({
        "measure_name": _label_by_prefix(fn, {p: v[0] for p, v in labels.items()}),
        "unit": _label_by_prefix(fn, {p: v[1] for p, v in labels.items() if v[1] is not None}),
    })


# ---------------------------------------------------------------------------
# Gridded monthly precipitation: whitespace-separated, 15 numbers per line
# ---------------------------------------------------------------------------

GRID_COLUMNS = ["longitude", "latitude", "jan", "feb", "march", "april", "may", "june", "july",
                "august", "september", "october", "november", "december", "overall"]
GRID_MONTHS = GRID_COLUMNS[2:14]
GRID_MEMBER = r"^precip\.[0-9]{4}$"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
# A grid data line: optional white space, 15 numbers separated by white space.
GRID_LINE = rf"^\s*{_NUMBER}(?:\s+{_NUMBER}){{14}}\s*$"


def member_base_name(member: Column) -> Column:
    """Text after the last ``/`` of an archive member path (no regex needed)."""
    return F.substring_index(member, "/", -1)


def grid_member_lines(lines: DataFrame) -> DataFrame:
    """Lines of yearly grid members (base name ``precip.<YYYY>``), tagged with ``year``.

    Directory entries and other members (such as a README) are skipped. The
    test runs on the member name, so it is pushed above the parse.
    """
    base = member_base_name(F.col("member"))
    return (lines.where(base.rlike(GRID_MEMBER))
            .withColumn("year", F.substring(base, 8, 4).try_cast("int")))


def _grid_tokens(line: Column) -> Column:
    stripped = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.split(stripped, r"\s+")


def parse_grid_lines(lines: DataFrame, decimal_type: str | None = None) -> DataFrame:
    """Parse grid member lines into ``archive, member, line_no, year`` + 15 numbers.

    Adds ``__ok``: true when the trimmed line splits into exactly 15 numbers.
    With ``decimal_type`` the numbers are exact decimals instead of doubles
    (used to compare the annual total with the monthly sum without binary
    rounding).
    """
    members = grid_member_lines(lines)
    toks = _grid_tokens(F.col("line"))
    with_toks = members.withColumn("__tok", toks)
    # One pattern for the whole line keeps validation to a single regex per
    # line, even where the optimizer copies the check into a pushed-down filter.
    ok = F.col("line").rlike(GRID_LINE)
    target = decimal_type or "double"
    return with_toks.select(
        "archive", "member", "line_no", "year",
        *[F.try_element_at(F.col("__tok"), F.lit(i + 1)).try_cast(target).alias(name)
          for i, name in enumerate(GRID_COLUMNS)],
        F.coalesce(ok, F.lit(False)).alias("__ok"),
        "line",
    )


# ---------------------------------------------------------------------------
# Station monthly precipitation: headerless CSV padded with spaces, 11 fields
# ---------------------------------------------------------------------------

STATION_FIELDS = ["gcn_identifier", "station_name", "longitude", "latitude", "elevation_meters",
                  "year_month", "precipitation_value", "measurement_flag", "qc_flag", "source_flag",
                  "source_index"]
_STATION_DECIMALS = ("longitude", "latitude", "elevation_meters")
_STATION_INTEGERS = ("precipitation_value", "source_index")
STATION_MEMBER = r"^[A-Z]{2}[0-9]{9}\.csv$"


def _whole_number(text: Column) -> Column:
    """The text as a bigint, also when written with a fraction of zero or an exponent; NULL if it has no such value."""
    number = text.try_cast("double")
    return F.coalesce(text.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))


def parse_station_lines(lines: DataFrame, station_name: str = "rtrim") -> DataFrame:
    """Parse station CSV lines into the 11 typed fields plus ``year`` and ``__ok``.

    A line splits on every comma into exactly 11 fields; leading spaces of each
    field are removed and a field left empty is NULL. The five numeric fields
    must convert to their type when present and ``year_month`` must be six digits;
    otherwise ``__ok`` is false. ``station_name='rtrim'`` drops trailing padding
    only, ``'nospace'`` removes every space.
    """
    f = F.col("__f")
    # A line with the wrong field count yields NULL fields.
    texts = F.struct(*(F.when(F.size(f) == 11, F.nullif(F.ltrim(F.try_element_at(f, F.lit(i + 1))), F.lit(""))).alias(name)
                       for i, name in enumerate(STATION_FIELDS)))
    numbers = {name: F.rtrim(name).try_cast("double") for name in _STATION_DECIMALS} | {
        name: _whole_number(F.rtrim(name)) for name in _STATION_INTEGERS}
    # As generator output, texts and numbers are computed once; a filter on them would otherwise be
    # copied below the parse and split the line again for every field it reads. Two steps, because
    # the code generated for all at once is longer than what the JVM compiles.
    df = lines.withColumn("__f", F.split(F.col("line"), ",", -1)).select(
        "archive", "member", "line_no", "line", F.inline(F.array(texts)))
    df = df.select("*", F.inline(F.array(F.struct(*(number.alias(f"__{name}") for name, number in numbers.items())))))
    ok = F.col("year_month").rlike("^[0-9]{6}$")
    for name in numbers:
        ok = ok & (F.col(name).isNull() | F.col(f"__{name}").isNotNull())
    name_text = F.replace("station_name", F.lit(" "), F.lit("")) if station_name == "nospace" else F.rtrim("station_name")
    cols = {name: F.col(f"__{name}") for name in numbers} | {"station_name": name_text}
    return df.select(
        "archive", "member", "line_no", "line", *(cols.get(name, F.col(name)).alias(name) for name in STATION_FIELDS),
        F.substring("year_month", 1, 4).try_cast("int").alias("year"), F.coalesce(ok, F.lit(False)).alias("__ok"))


def station_member_lines(lines: DataFrame, prefixes: Sequence[str] | None = None) -> DataFrame:
    """Lines of station members.

    With ``prefixes``: members whose base name starts with one of them (a
    prefix elsewhere in the path does not count). Without: members whose base
    name is two capital letters, nine digits and ``.csv``.
    """
    base = member_base_name(F.col("member"))
    if prefixes is None:
        return lines.where(base.rlike(STATION_MEMBER))
    cond = None
    for p in prefixes:
        term = base.startswith(p)
        cond = term if cond is None else cond | term
    return lines.where(cond if cond is not None else F.lit(False))
