"""Grouped aggregates, de-duplication and correlation matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.functions.numbers import guarded_corr


def agg_count_distinct(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Exact count of distinct non-NULL values of ``col`` per group.

    Spark plans this as a two-level aggregation (first on keys plus ``col``),
    so a hot key is spread over the distinct values before the final merge.
    """
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(alias))


def agg_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str], zero_if_empty: bool = False) -> DataFrame:
    """Grouped sums; ``zero_if_empty`` gives 0 instead of NULL for an all-NULL group."""
    aggs = []
    for c in cols:
        s = F.sum(c)
        aggs.append((F.coalesce(s, F.lit(0)) if zero_if_empty else s).alias(c))
    return df.groupBy(*keys).agg(*aggs)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row de-duplication over ``cols`` (default all), NULLs treated as equal."""
    return (df.select(*cols) if cols else df).distinct()


def corr_row(df: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row of guarded Pearson correlations, one column per ``(name, x, y)``.

    All pairs are computed in a single aggregation: each partition keeps only
    partial moments, so the final single-partition merge is tiny whatever the
    input size.
    """
    return df.agg(*[guarded_corr(x, y).alias(name) for name, x, y in pairs])
