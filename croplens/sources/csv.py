"""CSV sources: headed exports and loading by position with a reject path."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from croplens.functions.text import csv_cells
from croplens.operators.projection import snake_case


def read_csv_header(spark: SparkSession, path: str, schema: StructType | None = None,
                    multiline: bool = False) -> DataFrame:
    """Read quoted CSV with a header line.

    Values are read as text unless ``schema`` is given; cast explicitly
    downstream instead of relying on inference, which costs an extra pass and
    guesses differently per file. ``multiline`` is needed when quoted fields
    hold line breaks (multi-paragraph metadata); it reads each file in one
    task. A byte-order mark and CRLF line ends are handled by the reader.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", multiline).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def _layouts(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """Files by the column names in their first line. The driver holds one line for each file, as it does their listing."""
    lines = spark.read.text(list(paths)).where(F.trim("value") != "").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("n"), "value")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for row in lines.where("start = 0").groupBy("file").agg(F.min_by("value", "n").alias("header")).collect():
        names = tuple(snake_case(name.strip()) for name in next(csv.reader([row.header.lstrip("\ufeff")])))
        layouts.setdefault(names, []).append(unquote(row.file))
    return layouts


def read_csv_by_name(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Read the named columns, as text, from CSV files that may each have another column order.

    Headers are compared in snake case, so letter case does not matter. A file
    without one of the columns, or with two of that name, raises ``ValueError``,
    and a record with too few or too many fields fails the query. Fields may
    hold line breaks, so each file is read by one task.
    """
    tables = []
    for names, files in sorted(_layouts(spark, paths).items()):
        wrong = [c for c in columns if names.count(c) != 1]
        if wrong:
            raise ValueError(f"{files[0]} does not have exactly one column for each of {wrong}")
        schema = StructType([StructField(c if c in columns else f"unused_{i}", StringType()) for i, c in enumerate(names)])
        reader = (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
                  .option("multiLine", True).option("mode", "FAILFAST").option("columnPruning", False)
                  # What an empty field is read as: a text no file holds, which keeps NULL apart from a quoted "".
                  .option("nullValue", "\0"))
        # Names are taken literally, not as patterns.
        tables.append(reader.csv([re.sub(r"([\[\]{}*?\\])", r"\\\1", f) for f in files]).select(*(f"`{c}`" for c in columns)))
    if not tables:
        return spark.createDataFrame([], StructType([StructField(c, StringType()) for c in columns]))
    return reduce(DataFrame.unionByName, tables)


def parse_lines_by_position(lines: DataFrame, schema: StructType, line_col: str = "line") -> DataFrame:
    """Map CSV lines onto ``schema`` by position, flagging lines that do not fit.

    Quoting follows RFC 4180 (double quotes, doubled inside). An empty unquoted
    field is NULL, a quoted empty field is the empty string. A line fits when
    it has exactly as many fields as the schema and every non-NULL field
    converts to its column type; ``__ok`` tells which. Works line by line, so
    records spanning several lines must be read with :func:`read_csv_header`.
    """
    cells = csv_cells(F.col(line_col))
    df = lines.withColumn("__cells", cells)
    n = len(schema.fields)
    ok = F.size("__cells") == n
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.try_element_at(F.col("__cells"), F.lit(i + 1))
        quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
        text = F.when(quoted, F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))) \
            .when(raw == "", F.lit(None).cast("string")).otherwise(raw)
        typed = text if field.dataType.simpleString() == "string" else text.try_cast(field.dataType)
        ok = ok & (text.isNull() | typed.isNotNull())
        cols.append(typed.alias(field.name))
    row = F.struct(*cols, F.coalesce(ok, F.lit(False)).alias("__ok"))
    # The parsed row is emitted as generator output (a one-element inline):
    # a filter on __ok then stays above the parse instead of being copied
    # below it once per referenced field, so each line is split once.
    return df.select(*lines.columns, F.inline(F.array(row)))
