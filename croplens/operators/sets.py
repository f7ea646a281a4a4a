"""Set operations and ordering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Stack frames by column name, keeping duplicates; absent columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), dfs)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by position, keeping duplicates (SQL ``UNION ALL``)."""
    return reduce(lambda a, b: a.union(b), dfs)


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """Set union (SQL ``UNION``): one distinct after stacking, not one per branch."""
    return union_all(dfs).distinct()


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending multi-key sort with NULLs last.

    Use only on final, reported results: a global sort is a range shuffle.
    """
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
