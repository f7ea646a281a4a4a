"""Filters and projections shared by the cleaning and precipitation jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_in_list(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Exact, case-sensitive membership; pushed to the Parquet scan as an ``In`` filter."""
    return df.where(F.col(col).isin(list(values)))


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows where every named column equals its value (AND of equalities)."""
    cond: Column | None = None
    for name, value in conditions.items():
        term = F.col(name) == F.lit(value)
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def filter_columns_equal(df: DataFrame, a: str, b: str) -> DataFrame:
    """Keep rows where two columns hold equal, non-NULL values (national rows: country = location)."""
    return df.where(F.col(a) == F.col(b))


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Unanchored regular-expression match, such as ``IN\\d{9}`` anywhere in the text."""
    return df.where(F.col(col).rlike(pattern))


def filter_recent_years(df: DataFrame, year_col: str, as_of_year: int | None, n: int = 13) -> DataFrame:
    """Keep ``as_of_year`` and the ``n - 1`` years before it.

    ``as_of_year=None`` means the current calendar year of the session; pin it
    for reproducible output.
    """
    upper = F.year(F.current_date()) if as_of_year is None else F.lit(as_of_year)
    return df.where(F.col(year_col).between(upper - (n - 1), upper))


def filter_coordinates(df: DataFrame, points: Sequence[tuple[float, float]],
                       lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Keep rows whose (longitude, latitude) equals one of ``points`` exactly.

    A short, fixed list becomes an OR of ANDs that the Parquet reader can push
    down; for a list given as a DataFrame use a ``left_semi`` join instead.
    """
    cond: Column | None = None
    for x, y in points:
        term = (F.col(lon) == F.lit(float(x))) & (F.col(lat) == F.lit(float(y)))
        cond = term if cond is None else cond | term
    return df.where(cond if cond is not None else F.lit(False))


def project_columns(df: DataFrame, keep: Sequence[str] | None = None,
                    drop: Sequence[str] | None = None) -> DataFrame:
    """Select ``keep`` or drop ``drop``; naming a column that is absent is an error.

    Spark's own ``drop`` silently ignores unknown names, which hides schema
    drift in raw exports, so the names are checked first.
    """
    missing = [c for c in list(keep or []) + list(drop or []) if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}; available: {df.columns}")
    if keep is not None:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    return df


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by name."""
    return df.withColumnsRenamed(dict(mapping))


def snake_case(name: str) -> str:
    """Lower-case a header and turn each space into ``_``; brackets survive."""
    return name.lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Apply :func:`snake_case` to every column name."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def project_add_columns(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant tags (``lit`` values) or copies of columns (``Column`` values)."""
    return df.withColumns({k: (v if isinstance(v, Column) else F.lit(v)) for k, v in values.items()})
