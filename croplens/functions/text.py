"""Text helpers: label decoding, value replacement and CSV cell splitting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a separating comma: either a double-quoted field with
# doubled quotes inside, or a run of non-comma characters (possibly empty).
_CSV_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """``CASE`` with no ``ELSE``: mapped values are replaced, all others become NULL."""
    c = _col(col)
    out = None
    for src, dst in mapping.items():
        out = F.when(c == F.lit(src), F.lit(dst)) if out is None else out.when(c == F.lit(src), F.lit(dst))
    return out if out is not None else F.lit(None).cast("string")


def replace_values(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value replacement: mapped values are replaced, all others kept as they are."""
    c = _col(col)
    out = c
    for src, dst in mapping.items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def remove_spaces(col: Column | str) -> Column:
    """Remove every space character, inner ones included."""
    return F.replace(_col(col), F.lit(" "), F.lit(""))


def regex_strip(col: Column | str, pattern: str = "_.*") -> Column:
    """Delete every match of ``pattern``; the default turns ``1990_[yr1990]`` into ``1990``."""
    return F.regexp_replace(_col(col), pattern, "")


def slice_text(col: Column | str, start: int, stop: int) -> Column:
    """Zero-based, end-exclusive substring, like Python's ``s[start:stop]``."""
    return F.substring(_col(col), start + 1, stop - start)


def unquote_csv_cell(cell: Column) -> Column:
    """Strip the surrounding double quotes of a CSV field and undouble inner quotes."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(cell)


def csv_cells(line: Column | str) -> Column:
    """Split one CSV line into an array of its fields, honouring double quotes.

    Quotes are kept on the fields; apply :func:`unquote_csv_cell` to each.
    A leading comma is prepended so every field, the first included, is
    preceded by one separator; the pattern then scans the line once.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_FIELD), 1)
